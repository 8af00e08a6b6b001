SELECT query_id, unnest(string_split(search, ' ')) AS word
FROM (VALUES (1, 'باغ درخت'), (2, 'سفر قطار'), (3, 'نان تنور'), (4, 'کتاب مدرسه'), (5, 'اجاره همسایه')) s(query_id,
           search)

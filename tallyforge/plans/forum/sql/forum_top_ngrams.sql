WITH variants AS (
    SELECT source, filtered, n, [w FOR w IN words IF NOT (filtered AND w IN ('و', 'در', 'به', 'از', 'که', 'را'))]
        AS kept
    FROM {{worded_texts}}, (VALUES (false, 1), (true, 1), (true, 2), (true, 3)) v(filtered, n)
), counts AS (
    SELECT source, filtered, n, ngram, count(*) AS occurrences
    FROM (SELECT source, filtered, n,
                 unnest([concat_ws(' ', kept[i], if(n > 1, kept[i + 1], NULL), if(n > 2, kept[i + 2], NULL))
                         FOR i IN range(1, len(kept) - n + 2)]) AS ngram
          FROM variants)
    GROUP BY ALL
)
SELECT source, filtered, n,
       row_number() OVER (PARTITION BY source, filtered, n ORDER BY occurrences DESC, ngram)::INT AS rank, ngram,
       occurrences
FROM counts QUALIFY rank <= 20

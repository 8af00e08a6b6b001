WITH examples AS (
    SELECT label, first(concat(sent1, ' ', sent2, ' -> ', [ending0, ending1, ending2, ending3][label + 1], ' [SEP] ')
                        ORDER BY question_id) AS example
    FROM choice_questions WHERE split = 'train' AND label BETWEEN 0 AND 3 GROUP BY label ORDER BY label LIMIT 2
)
SELECT question_id,
       concat('[CLS] Pattern: Context -> Correct Ending [SEP] ',
           (SELECT string_agg(example, '' ORDER BY label) FROM examples),
              sent1, ' ', sent2, ' -> [SEP]') AS few_shot_prompt,
       concat(E'Select the most plausible continuation for the given context.\n',
              E'Choose from the provided options and respond with the number (0-3) of the correct choice.\n\n',
              'Context: ', sent1, E'\nQuestion: ', sent2) AS instruction_prompt,
       [coalesce(ending, '') FOR ending IN [ending0, ending1, ending2, ending3]] AS endings
FROM choice_questions WHERE split = 'validation'

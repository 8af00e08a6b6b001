WITH candidates AS (
    SELECT question_id, label, unnest([0, 1, 2, 3]) AS choice,
           concat(sent1, ' ', sent2, ' ', unnest([ending0, ending1, ending2, ending3])) AS candidate
    FROM choice_questions
), encoded AS (
    SELECT *, [length(word)::INT FOR word IN regexp_extract_all(candidate, '[^\s\v\x{85}\pZ]+')][:512] AS ids
    FROM candidates
), sized AS (
    SELECT *, max(len(ids)) OVER (PARTITION BY question_id) AS longest FROM encoded
)
SELECT question_id, choice, candidate, CASE WHEN label BETWEEN 0 AND 3 THEN choice = label END AS is_right,
       list_resize(ids, longest, 0) AS input_ids, [(place < len(ids))::INT FOR place IN range(longest)]
           AS attention_mask
FROM sized

SELECT qid, c.* FROM (SELECT qid, unnest(comments) AS c FROM forum_questions) WHERE c IS NOT NULL

SELECT qid, size, lower(word) AS word, count(*) AS tf
FROM (SELECT qid, len(words) AS size, unnest(words) AS word FROM {{worded_texts}} WHERE source = 'question')
GROUP BY 1, 2, 3

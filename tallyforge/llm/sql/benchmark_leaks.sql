WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), spaced AS (
    SELECT is_item, id, regexp_replace(lower(text),
        '[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}'
        || '\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]', ' \0 ', 'g') AS text
    FROM texts
), worded AS (
    SELECT is_item, id, regexp_extract_all(text, '[\pL\pM\pN]+') AS words FROM spaced
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN generate_series(0, len(words) - width)]) AS shingle
    FROM worded, widths WHERE len(words) >= width AND (NOT is_item OR width = least(len(words), 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items, max(containment) AS containment,
    first(item_id ORDER BY containment DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id

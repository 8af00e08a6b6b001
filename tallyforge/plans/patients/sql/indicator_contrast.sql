WITH lists AS (
    SELECT id, label, unnest(['drug', 'symptom']) AS kind, unnest([chemotherapy_drugs, symptoms]) AS entries
    FROM patients WHERE label IN (0, 1)
), held AS (
    SELECT DISTINCT id, label, kind, trim(unnest(string_split(entries, ',')), ' ') AS item FROM lists
), items AS (
    SELECT kind, item, count(*) AS patient_count,
           sum(label) / (SELECT nullif(count(*), 0) FROM patients WHERE label = 1) AS prevalence_alive,
           sum(1 - label) / (SELECT nullif(count(*), 0) FROM patients WHERE label = 0) AS prevalence_dead
    FROM held WHERE item <> '' GROUP BY kind, item
)
SELECT *, prevalence_alive - prevalence_dead AS difference
FROM items QUALIFY row_number() OVER (PARTITION BY kind ORDER BY patient_count DESC, item) <= 15

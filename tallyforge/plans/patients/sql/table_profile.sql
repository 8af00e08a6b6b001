WITH cells AS (
    SELECT column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patients) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE patients)
)
SELECT column_name, data_type, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN count(DISTINCT value) <= 1 THEN 'constant'
            WHEN data_type <> 'string' OR count(try_cast(value AS DOUBLE)) = count(value) THEN 'numeric'
            WHEN count(DISTINCT value) < 20 THEN 'categorical' ELSE 'dropped' END AS role
FROM cells JOIN types USING (column_name) GROUP BY column_name, data_type

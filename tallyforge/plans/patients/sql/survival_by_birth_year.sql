WITH cohorts AS (
    SELECT year(try_strptime(birth_date, '%Y-%m-%d'))::INT AS birth_year, count(*) AS n, avg(label) AS survival_rate
    FROM patients WHERE label IN (0, 1) AND birth_year IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER recent = 5 THEN avg(survival_rate) OVER recent END AS smoothed_rate
FROM cohorts WINDOW recent AS (ORDER BY birth_year ROWS 4 PRECEDING)

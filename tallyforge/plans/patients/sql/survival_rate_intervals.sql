WITH levels AS (
    SELECT label, unnest(['stage_at_diagnosis', 'cancer_type', 'occupation', 'insurance_type', 'diagnosis_year',
                          'diagnosis_month']) AS factor,
           unnest([stage_at_diagnosis, cancer_type, occupation, insurance_type, year(diagnosed)::VARCHAR,
                   month(diagnosed)::VARCHAR]) AS level
    FROM (SELECT *, try_strptime(diagnosis_date, '%Y-%m-%d') AS diagnosed FROM patients WHERE label IN (0, 1))
), rates AS (
    SELECT factor, level, count(*) AS n, avg(label) AS p FROM levels WHERE level IS NOT NULL GROUP BY ALL
)
SELECT factor, level, n, n / sum(n) OVER (PARTITION BY factor) AS share, p AS survival_rate,
       p - 1.96 * sqrt(p * (1 - p) / n) AS ci_low, p + 1.96 * sqrt(p * (1 - p) / n) AS ci_high
FROM rates

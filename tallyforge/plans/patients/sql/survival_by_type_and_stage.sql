SELECT cancer_type, avg(label) FILTER (stage_at_diagnosis = 'I') AS stage_1,
       avg(label) FILTER (stage_at_diagnosis = 'II') AS stage_2,
       avg(label) FILTER (stage_at_diagnosis = 'III') AS stage_3,
       avg(label) FILTER (stage_at_diagnosis = 'IV') AS stage_4
FROM patients WHERE label IN (0, 1) AND cancer_type IS NOT NULL GROUP BY ALL

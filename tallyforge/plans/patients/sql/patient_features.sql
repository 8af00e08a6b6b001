WITH parsed AS (
    SELECT *, try_strptime(birth_date, '%Y-%m-%d')::DATE AS born,
           try_strptime(diagnosis_date, '%Y-%m-%d')::DATE AS found,
           try_strptime(surgery_date, '%Y-%m-%d')::DATE AS operated,
           try_cast(replace(replace(height, 'cm', ''), ' ', '') AS DOUBLE) AS centimetres,
           CASE WHEN centimetres > 0 THEN centimetres / 100 END AS height_m,
           CASE WHEN found >= born THEN (strftime(found, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) // 10000 END
               AS years
    FROM patients
)
SELECT id, coalesce(years, (SELECT median(years) FROM parsed WHERE label IS NOT NULL))::DOUBLE AS age,
       CASE WHEN found >= born THEN (found - born) / 365.25 END AS age_years, height_m,
       round((weight / height_m ^ 2)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS bmi,
       (operated - found)::INT AS surgery_delay, operated IS NOT NULL AS had_surgery,
       chemotherapy_drugs IS NOT NULL AS had_chemotherapy,
       coalesce(len(string_split(symptoms, ',')), 0)::INT AS symptom_count,
       coalesce(len(string_split(chemotherapy_drugs, ',')), 0)::INT AS drug_count,
       list_position(['I', 'II', 'III', 'IV'], stage_at_diagnosis) AS stage_ordinal
FROM parsed

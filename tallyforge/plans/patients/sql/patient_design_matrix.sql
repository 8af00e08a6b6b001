WITH numbers AS (
    SELECT id, label IS NOT NULL AS fitted, unnest(['weight', 'tumor_size', 'radiation_sessions']) AS feature,
           unnest([weight, tumor_size, radiation_sessions]) AS given
    FROM patients
), filled AS (
    SELECT *, coalesce(given, median(given) FILTER (fitted) OVER (PARTITION BY feature)) AS x FROM numbers
), flags AS (
    SELECT DISTINCT id, label IS NOT NULL AS fitted, unnest(
        ['cancer_type=' || cancer_type, 'smoking_history=' || smoking_history, 'alcohol_use=' || alcohol_use]
        || ['symptoms=' || trim(s, ' ') FOR s IN string_split(coalesce(symptoms, ''), ',') IF trim(s, ' ') <> '']
        || ['chemotherapy_drugs=' || trim(d, ' ') FOR d IN string_split(coalesce(chemotherapy_drugs, ''), ',')
            IF trim(d, ' ') <> '']) AS feature
    FROM patients
)
SELECT id, feature,
       coalesce((x - avg(x) FILTER (fitted) OVER same) / nullif(stddev_pop(x) FILTER (fitted) OVER same, 0), 0) AS value
FROM filled WINDOW same AS (PARTITION BY feature)
UNION ALL
SELECT id, feature, 1 FROM flags WHERE feature IN (SELECT feature FROM flags WHERE fitted)

WITH outcomes AS (
    SELECT wcm, unnest([home_team, away_team]) AS team, unnest([1, -1]) * (home_goals - away_goals) AS outcome
    FROM football_matches WHERE home_goals + away_goals IS NOT NULL
), per_team AS (
    SELECT wcm, unnest(['total', 'mean']) AS measure, unnest([sum(outcome)::DOUBLE, avg(outcome)]) AS value
    FROM outcomes GROUP BY wcm, team
)
SELECT wcm, measure, count(*) AS teams, if(abs(avg(value)) < 1e-9, 0, avg(value)) AS average, stddev_pop(value) AS std,
       stddev_pop(value) / sqrt(count(*)) AS standard_error, avg((value > 0)::INT) AS share_positive
FROM per_team GROUP BY wcm, measure

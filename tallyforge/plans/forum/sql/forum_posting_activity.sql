WITH counted AS (
    SELECT coalesce(hour(posted), -1)::INT AS hour, histogram(isodow(posted)) AS days, count(*) AS total
    FROM (SELECT try_strptime(cdate, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS posted FROM {{answers}})
    WHERE posted IS NOT NULL GROUP BY ROLLUP (hour(posted))
)
SELECT hour, days[1]::BIGINT AS monday, days[2]::BIGINT AS tuesday, days[3]::BIGINT AS wednesday,
       days[4]::BIGINT AS thursday, days[5]::BIGINT AS friday, days[6]::BIGINT AS saturday, days[7]::BIGINT AS sunday,
       total
FROM counted

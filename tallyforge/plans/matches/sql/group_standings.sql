WITH sides AS (
    SELECT group_id, match_id, status, unnest([home_team, away_team]) AS team, unnest([1, 3]) AS wins_with
    FROM football_matches WHERE group_id IS NOT NULL
), totals AS (
    SELECT group_id, team, count(*) FILTER (status IN (1, 2, 3)) AS played,
           sum(CASE status WHEN wins_with THEN 3 WHEN 2 THEN 1 ELSE 0 END)::BIGINT AS points,
           min([match_id, wins_with]) AS listed
    FROM sides GROUP BY ALL
)
SELECT group_id, team, played, points, row_number() OVER (PARTITION BY group_id ORDER BY points DESC, listed)::INT
    AS rank,
       rank <= 2 AS qualified
FROM totals

WITH teams AS (
    SELECT DISTINCT group_id, unnest([home_team, away_team]) AS team FROM football_matches WHERE group_id IS NOT NULL
)
SELECT a.group_id, a.team AS team_a, b.team AS team_b, match_id, home_team = b.team AS reversed, status
FROM teams a JOIN teams b ON a.group_id = b.group_id AND a.team < b.team
LEFT JOIN football_matches m
  ON m.group_id = a.group_id AND list_sort([home_team, away_team]) = [a.team, b.team]
QUALIFY row_number() OVER (PARTITION BY a.group_id, a.team, b.team ORDER BY match_id) = 1

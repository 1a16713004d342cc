-- Second assists by the role-3 name; no zero filter.
WITH {enriched},
x AS (
  SELECT *, ((event_team = home_team AND away_skaters < 5) OR (event_team = away_team AND home_skaters < 5)) AS up,
    ((event_team = home_team AND home_skaters < 5) OR (event_team = away_team AND away_skaters < 5)) AS down
  FROM kept WHERE name3 IS NOT NULL
)
SELECT game_id, name3 AS player, event_team AS team,
  count(*) FILTER (WHERE play_type = 'Goal') AS A2,
  CASE WHEN bool_or(play_type = 'Goal' AND up IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND up) END AS PPA2,
  CASE WHEN bool_or(play_type = 'Goal' AND down IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND down) END AS SHA2
FROM x GROUP BY game_id, name3, event_team

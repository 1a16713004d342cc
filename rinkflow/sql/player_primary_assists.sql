-- First assists by the role-2 name; rows with all three counts 0 dropped.
WITH {enriched},
x AS (
  SELECT *, ((event_team = home_team AND away_skaters < 5) OR (event_team = away_team AND home_skaters < 5)) AS up,
    ((event_team = home_team AND home_skaters < 5) OR (event_team = away_team AND away_skaters < 5)) AS down
  FROM kept WHERE name2 IS NOT NULL
), a AS (
  SELECT game_id, name2 AS player, event_team AS team,
    count(*) FILTER (WHERE play_type = 'Goal') AS A1,
    CASE WHEN bool_or(play_type = 'Goal' AND up IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND up) END AS PPA1,
    CASE WHEN bool_or(play_type = 'Goal' AND down IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND down) END AS SHA1
  FROM x GROUP BY game_id, name2, event_team
)
SELECT * FROM a WHERE NOT coalesce(A1 = 0 AND PPA1 = 0 AND SHA1 = 0, false)

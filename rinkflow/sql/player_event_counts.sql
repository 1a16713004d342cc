-- Counts by the acting player's name and acting team; PPG/SHG null when a goal's test is unknown.
WITH {enriched},
x AS (
  SELECT *, 
    ((event_team = home_team AND away_skaters < 5) OR (event_team = away_team AND home_skaters < 5)) AS up,
    ((event_team = home_team AND home_skaters < 5) OR (event_team = away_team AND away_skaters < 5)) AS down
  FROM kept WHERE name1 IS NOT NULL
)
SELECT game_id, name1 AS player, event_team AS team,
  count(*) FILTER (WHERE play_type = 'Goal') AS G,
  count(*) FILTER (WHERE play_type IN ('Shot', 'Goal')) AS SOG,
  count(*) FILTER (WHERE play_type = 'Faceoff') AS FOW,
  count(*) FILTER (WHERE play_type = 'BlockedShot') AS Blk,
  count(*) FILTER (WHERE play_type = 'Turnover') AS "TO",
  count(*) FILTER (WHERE play_type = 'Penalty') AS PEN,
  coalesce(sum(TRY_CAST(substr(event_detail, 1, 1) AS DOUBLE)), 0.0) AS PIM,
  CASE WHEN bool_or(play_type = 'Goal' AND up IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND up) END AS PPG,
  CASE WHEN bool_or(play_type = 'Goal' AND down IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND down) END AS SHG
FROM x GROUP BY game_id, name1, event_team

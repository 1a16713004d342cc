-- Faceoffs lost and saves by the role-2 player, relabelled to the acting team's opponent.
WITH {enriched},
a AS (
  SELECT game_id, name2 AS player, event_team, any_value(home_team) AS home_team, any_value(away_team) AS away_team,
    count(*) FILTER (WHERE play_type = 'Faceoff') AS FOL, count(*) FILTER (WHERE play_type = 'Shot') AS SV
  FROM kept WHERE name2 IS NOT NULL GROUP BY game_id, name2, event_team
)
SELECT game_id, player,
  CASE WHEN event_team IS NULL THEN NULL WHEN event_team = away_team THEN home_team ELSE away_team END AS team,
  FOL, SV
FROM a WHERE FOL > 0 OR SV > 0

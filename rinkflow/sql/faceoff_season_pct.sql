-- Faceoffs won (role 1) and lost (role 2, own team) per game season, player and team.
WITH {enriched}, {player_roles},
u AS (
  SELECT e.game_id, player, team, FOW, 0 AS FOL FROM r_events e
  UNION ALL SELECT game_id, player, team, 0, FOL FROM r_fl
), s AS (
  SELECT gs.game_season AS season, player, team, CAST(sum(FOW) AS BIGINT) AS FOW, CAST(sum(FOL) AS BIGINT) AS FOL
  FROM u LEFT JOIN game_season gs USING (game_id) GROUP BY ALL
)
SELECT season, player, team, FOW, FOL, FOW / (FOW + FOL) AS win_pct FROM s WHERE FOW + FOL > 0

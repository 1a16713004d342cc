-- All role tables merged per (game, player, team), roster position, points and game score.
WITH {enriched}, {player_roles},
u AS (
  SELECT game_id, player, team, G, SOG, FOW, PIM, 0 AS A1, 0 AS A2, 0 AS FOL, 0 AS SV, 0 AS GA, 0 AS eGF, 0 AS eGA FROM r_events
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, A1, 0, 0, 0, 0, 0, 0 FROM r_a1
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, 0, A2, 0, 0, 0, 0, 0 FROM r_a2
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, 0, 0, FOL, SV, 0, 0, 0 FROM r_fl
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, 0, 0, 0, 0, GA, 0, 0 FROM r_ga
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, 0, 0, 0, 0, 0, eGF, 0 FROM r_plus
  UNION ALL SELECT game_id, player, team, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, eGA FROM r_minus
), m AS (
  SELECT game_id, player, team, sum(G) AS G, sum(SOG) AS SOG, sum(FOW) AS FOW, sum(PIM) AS PIM, sum(A1) AS A1,
    sum(A2) AS A2, sum(FOL) AS FOL, sum(SV) AS SV, sum(GA) AS GA, sum(eGF) AS eGF, sum(eGA) AS eGA
  FROM u GROUP BY ALL
), p AS (
  SELECT m.*, r.position FROM m LEFT JOIN roster_rows r
    ON r.game_id = m.game_id AND r.player_name = m.player AND r.team IS NOT DISTINCT FROM m.team
)
SELECT game_id, player, team, position, CAST(G + A1 + A2 AS BIGINT) AS PTS, CAST(G + A1 AS BIGINT) AS PrPTS,
  CASE WHEN eGF + eGA = 0 THEN NULL ELSE eGF / (eGF + eGA) END AS GF_pct,
  CASE WHEN position IS NULL THEN NULL WHEN position = 'G' THEN 0.14 * SV - GA
       ELSE G + 0.64 * (A1 + A2) + 0.11 * SOG + 0.12 * (FOW - FOL) - 0.17 * (PIM / 2) END AS GS
FROM p

-- Per game season, roster name, team and position: games listed and G, A1, A2 over those games.
WITH {enriched}, {player_roles},
stats AS (
  SELECT game_id, player, team, sum(G) AS G, sum(A1) AS A1, sum(A2) AS A2 FROM (
    SELECT game_id, player, team, G, 0 AS A1, 0 AS A2 FROM r_events
    UNION ALL SELECT game_id, player, team, 0, A1, 0 FROM r_a1
    UNION ALL SELECT game_id, player, team, 0, 0, A2 FROM r_a2) GROUP BY ALL
), listed AS (
  SELECT DISTINCT r.game_id, r.player_name AS player, r.team, r.position, gs.game_season AS season
  FROM roster_rows r JOIN game_season gs USING (game_id)
)
SELECT l.season, l.player, l.team, l.position, count(DISTINCT l.game_id) AS GP,
  CAST(coalesce(sum(s.G), 0) AS BIGINT) AS G, CAST(coalesce(sum(s.A1), 0) AS BIGINT) AS A1,
  CAST(coalesce(sum(s.A2), 0) AS BIGINT) AS A2
FROM listed l LEFT JOIN stats s ON s.game_id = l.game_id AND s.player = l.player AND s.team IS NOT DISTINCT FROM l.team
WHERE l.season IS NOT NULL
GROUP BY l.season, l.player, l.team, l.position

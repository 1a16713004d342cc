-- Saves and goals against per game season, goalie and team.
WITH {enriched}, {player_roles},
j AS (
  SELECT coalesce(g.game_id, s.game_id) AS game_id, coalesce(g.player, s.player) AS goalie,
    CASE WHEN g.player IS NOT NULL THEN g.team ELSE s.team END AS team, s.SV, g.GA
  FROM r_ga g FULL JOIN r_fl s ON s.game_id = g.game_id AND s.player = g.player AND s.team IS NOT DISTINCT FROM g.team
), k AS (
  SELECT gs.game_season AS season, j.* FROM j LEFT JOIN game_season gs USING (game_id)
  WHERE goalie IN (SELECT player FROM r_ga)
), s AS (
  SELECT season, goalie, team, count(DISTINCT game_id) AS games,
    CAST(coalesce(sum(SV), 0) AS BIGINT) AS SV, CAST(coalesce(sum(GA), 0) AS BIGINT) AS GA
  FROM k GROUP BY ALL
)
SELECT season, goalie, team, games, SV, GA, CASE WHEN SV + GA = 0 THEN NULL ELSE SV / (SV + GA) END AS save_pct FROM s

-- Per game season and team: record and goals from the team-game rows.
WITH {enriched},
sides AS (SELECT 'home' AS side UNION ALL SELECT 'away'),
x AS (
  SELECT k.*, s.side,
    CASE WHEN s.side = 'home' THEN home_id ELSE away_id END AS mine,
    CASE WHEN s.side = 'home' THEN away_id ELSE home_id END AS theirs,
    CASE WHEN s.side = 'home' THEN home_team ELSE away_team END AS team
  FROM kept k CROSS JOIN sides s
), c AS (
  SELECT game_id, side, any_value(game_season) AS season, any_value(team) AS team,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine) END AS GF,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs) END AS GA
  FROM x GROUP BY game_id, side
)
SELECT season, team, count(*) AS GP, count(*) FILTER (WHERE GF > GA) AS W, count(*) FILTER (WHERE GF < GA) AS L,
  count(*) FILTER (WHERE GF = GA) AS T, CAST(coalesce(sum(GF), 0) AS BIGINT) AS GF, CAST(coalesce(sum(GA), 0) AS BIGINT) AS GA
FROM c GROUP BY season, team

-- Power-play / short-handed goals; both rows test from the home side.
WITH {enriched},
sides AS (SELECT 'home' AS side UNION ALL SELECT 'away'),
x AS (
  SELECT k.*, s.side,
    CASE WHEN s.side = 'home' THEN home_id ELSE away_id END AS mine,
    CASE WHEN s.side = 'home' THEN away_id ELSE home_id END AS theirs,
    home_skaters > away_skaters AS pp, home_skaters < away_skaters AS sh
  FROM kept k CROSS JOIN sides s
)
SELECT game_id, side,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = mine AND pp) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine AND pp) END AS GF_pp,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = theirs AND pp) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs AND pp) END AS GA_pp,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = mine AND sh) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine AND sh) END AS GF_sh,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = theirs AND sh) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs AND sh) END AS GA_sh
FROM x GROUP BY game_id, side

-- Shots and goals for and against with five skaters a side; unknown tests make a count null.
WITH {enriched},
sides AS (SELECT 'home' AS side UNION ALL SELECT 'away'),
x AS (
  SELECT k.*, s.side,
    CASE WHEN s.side = 'home' THEN home_id ELSE away_id END AS mine,
    CASE WHEN s.side = 'home' THEN away_id ELSE home_id END AS theirs,
    (home_skaters = 5 AND away_skaters = 5) AS even
  FROM kept k CROSS JOIN sides s
)
SELECT game_id, side,
  CASE WHEN bool_or((play_type = 'Shot' AND team_id = mine AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = mine AND even) END AS SF_5v5,
  CASE WHEN bool_or((play_type = 'Shot' AND team_id = theirs AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = theirs AND even) END AS SA_5v5,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = mine AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine AND even) END AS GF_5v5,
  CASE WHEN bool_or((play_type = 'Goal' AND team_id = theirs AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs AND even) END AS GA_5v5
FROM x GROUP BY game_id, side

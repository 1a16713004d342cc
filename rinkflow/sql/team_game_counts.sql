-- Two rows per game; a count is null when a play of its type has a null team_id.
WITH {enriched},
sides AS (SELECT 'home' AS side UNION ALL SELECT 'away'),
x AS (
  SELECT k.*, s.side,
    CASE WHEN s.side = 'home' THEN home_id ELSE away_id END AS mine,
    CASE WHEN s.side = 'home' THEN away_id ELSE home_id END AS theirs,
    CASE WHEN s.side = 'home' THEN home_team ELSE away_team END AS team
  FROM kept k CROSS JOIN sides s
)
SELECT game_id, side, any_value(team) AS team,
  CAST(CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine) END AS BIGINT) AS GF,
  CAST(CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs) END AS BIGINT) AS GA,
  CAST(CASE WHEN bool_or(play_type = 'Shot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = mine) END AS BIGINT) AS SF,
  CAST(CASE WHEN bool_or(play_type = 'Shot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = theirs) END AS BIGINT) AS SA,
  CAST(CASE WHEN bool_or(play_type = 'BlockedShot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'BlockedShot' AND team_id = mine) END AS BIGINT) AS BlkF,
  CAST(CASE WHEN bool_or(play_type = 'BlockedShot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'BlockedShot' AND team_id = theirs) END AS BIGINT) AS BlkA,
  CAST(CASE WHEN bool_or(play_type = 'Faceoff' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Faceoff' AND team_id = mine) END AS BIGINT) AS FOW,
  CAST(CASE WHEN bool_or(play_type = 'Faceoff' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Faceoff' AND team_id = theirs) END AS BIGINT) AS FOL,
  CAST(CASE WHEN bool_or(period IS NULL) THEN NULL ELSE max(period) END AS INTEGER) AS periods
FROM x GROUP BY game_id, side

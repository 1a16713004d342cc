-- Rounded ratios (half to even on the double) from the team-game counts.
WITH {enriched},
sides AS (SELECT 'home' AS side UNION ALL SELECT 'away'),
x AS (
  SELECT k.*, s.side,
    CASE WHEN s.side = 'home' THEN home_id ELSE away_id END AS mine,
    CASE WHEN s.side = 'home' THEN away_id ELSE home_id END AS theirs,
    (home_skaters = 5 AND away_skaters = 5) AS even
  FROM kept k CROSS JOIN sides s
), c AS (
  SELECT game_id, side,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = mine) END AS GF,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = theirs) END AS GA,
    CASE WHEN bool_or(play_type = 'Shot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = mine) END AS SF,
    CASE WHEN bool_or(play_type = 'Shot' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = theirs) END AS SA,
    CASE WHEN bool_or((play_type = 'Shot' AND team_id = mine AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = mine AND even) END AS SF5,
    CASE WHEN bool_or((play_type = 'Shot' AND team_id = theirs AND even) IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Shot' AND team_id = theirs AND even) END AS SA5
  FROM x GROUP BY game_id, side
), r AS (
  SELECT game_id, side,
    round_even(CAST(GF AS DOUBLE) / nullif(SF, 0) * 100, 0) / 100 AS Sh_pct,
    round_even((1 - CAST(GA AS DOUBLE) / nullif(SA, 0)) * 100, 0) / 100 AS Sv_pct,
    round_even(CAST(SF AS DOUBLE) / nullif(SF + SA, 0) * 100, 0) / 100 AS SF_pct,
    round_even(CAST(SF5 AS DOUBLE) / nullif(SF5 + SA5, 0) * 100, 0) / 100 AS SF_5v5_pct
  FROM c
)
SELECT game_id, side, Sh_pct, Sv_pct, Sh_pct + Sv_pct AS PDO, SF_pct, SF_5v5_pct FROM r

-- Games and wins per game season and pair of teams (byte order), from home rows.
WITH {enriched},
games_g AS (
  SELECT game_id, any_value(game_season) AS season, any_value(home_team) AS home, any_value(away_team) AS away,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = home_id) END AS hg,
    CASE WHEN bool_or(play_type = 'Goal' AND team_id IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND team_id = away_id) END AS ag
  FROM kept GROUP BY game_id
), p AS (
  SELECT season, CASE WHEN home < away THEN home ELSE away END AS team_a, CASE WHEN home < away THEN away ELSE home END AS team_b,
    CASE WHEN home < away THEN hg ELSE ag END AS a_goals, CASE WHEN home < away THEN ag ELSE hg END AS b_goals
  FROM games_g WHERE home IS NOT NULL AND away IS NOT NULL
)
SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_goals > b_goals) AS wins_a,
  count(*) FILTER (WHERE b_goals > a_goals) AS wins_b,
  count(*) - count(*) FILTER (WHERE a_goals > b_goals) - count(*) FILTER (WHERE b_goals > a_goals) AS ties
FROM p GROUP BY ALL

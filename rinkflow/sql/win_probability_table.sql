-- Goal difference at every full minute of every game, and who won in the end.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, game, unnest(plays) AS p FROM cur
), kept AS (
  SELECT game_id, p.play_type AS play_type,
    CASE WHEN p.play_type = 'Goal' THEN
      coalesce(CAST(p.team_id = game.home_team AS INTEGER), 0) - coalesce(CAST(p.team_id = game.away_team AS INTEGER), 0)
      ELSE 0 END AS side,
    CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
         + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60 - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS second
  FROM fp WHERE p.play_type <> ''
), at_minute AS (
  SELECT game_id, m.minute, sum(side) AS result,
    coalesce(sum(side) FILTER (WHERE second <= 60 * m.minute), 0) AS goal_diff
  FROM kept, (SELECT unnest(range(61)) AS minute) m GROUP BY game_id, m.minute
)
SELECT CAST(minute AS INTEGER) AS minute, CAST(goal_diff AS INTEGER) AS goal_diff, count(*) AS games,
  count(*) FILTER (WHERE result > 0) AS home_wins, count(*) FILTER (WHERE result = 0) AS ties,
  count(*) FILTER (WHERE result > 0) / count(*) AS home_win_share
FROM at_minute GROUP BY minute, goal_diff

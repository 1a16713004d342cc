-- Per game in the feed: max scores over current plays, goals, plays, last parsed arrival.
WITH {feed_parsed},
per AS (
  SELECT game_id,
    max(CAST(TRY_CAST(trim(home_team_score) AS DOUBLE) AS INTEGER)) AS home_score,
    max(CAST(TRY_CAST(trim(away_team_score) AS DOUBLE) AS INTEGER)) AS away_score,
    count(*) FILTER (WHERE play_type = 'Goal') AS goals, count(*) AS plays
  FROM current_plays GROUP BY game_id
), last AS (SELECT game_id, max(received_at) AS last_received FROM msgs GROUP BY game_id)
SELECT game_id, home_score, away_score, goals, plays, last_received FROM per LEFT JOIN last USING (game_id)

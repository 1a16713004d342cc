-- Current plays per game in five-minute tumbling windows of send time.
WITH {feed_parsed}
SELECT game_id, time_bucket(INTERVAL 5 MINUTE, sent_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  count(*) AS plays, count(*) FILTER (WHERE play_type = 'Shot') AS shots,
  count(*) FILTER (WHERE play_type = 'Goal') AS goals
FROM current_plays GROUP BY ALL

-- Per game with plays: periods (null if a kept play's period is unreadable), last second, overtime, events.
WITH {enriched},
a AS (
  SELECT game_id,
    max(period) FILTER (WHERE play_type IS NOT NULL AND play_type <> '') AS p,
    bool_or(play_type IS NOT NULL AND play_type <> '' AND period IS NULL) AS bad,
    max(ts) FILTER (WHERE play_type IS NOT NULL AND play_type <> '') AS last_second,
    count(*) FILTER (WHERE play_type IS NOT NULL AND play_type <> '') AS n_events
  FROM enriched GROUP BY game_id
)
SELECT game_id, CAST(CASE WHEN bad THEN NULL ELSE p END AS INTEGER) AS periods,
  CAST(last_second AS INTEGER) AS last_second, CASE WHEN bad THEN NULL ELSE p END > 3 AS overtime, n_events
FROM a

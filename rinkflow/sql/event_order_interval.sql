-- Event order: seconds (nulls last), Shot/Goal first at equal seconds, then array position.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
), t AS (
  SELECT game_id, source_pos, p.play_type AS play_type,
         CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
              + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
              - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS game_seconds
  FROM fp
), o AS (
  SELECT *, row_number() OVER w AS event_seq, lag(game_seconds) OVER w AS prev
  FROM t
  WINDOW w AS (PARTITION BY game_id ORDER BY game_seconds ASC NULLS LAST,
               CASE WHEN play_type IN ('Shot', 'Goal') THEN 0 ELSE 1 END, source_pos)
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos, CAST(event_seq AS INTEGER) AS event_seq,
       game_seconds,
       CAST(CASE WHEN event_seq = 1 THEN 0 ELSE game_seconds - prev END AS INTEGER) AS event_interval
FROM o

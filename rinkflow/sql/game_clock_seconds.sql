-- Elapsed seconds: 1200*(period-1) + (20-min)*60 - sec, every part read from trimmed text.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos,
       CAST(TRY_CAST(trim(p.time_interval) AS DOUBLE) AS INTEGER) AS period,
       CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
            + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
            - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS game_seconds
FROM fp

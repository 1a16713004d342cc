-- Running goals per side; a play with null team_id or null play_type nulls both from there on.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, game, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
), t AS (
  SELECT game_id, source_pos, p.play_type AS play_type, p.team_id AS team_id,
         game.home_team AS home_id, game.away_team AS away_id,
         CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
              + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
              - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS game_seconds
  FROM fp
), o AS (
  SELECT *,
    row_number() OVER w AS event_seq,
    sum(CASE WHEN play_type = 'Goal' AND team_id = home_id THEN 1 ELSE 0 END) OVER w AS hs,
    sum(CASE WHEN play_type = 'Goal' AND team_id = away_id THEN 1 ELSE 0 END) OVER w AS aws,
    max(CASE WHEN team_id IS NULL OR play_type IS NULL THEN 1 ELSE 0 END) OVER w AS bad
  FROM t
  WINDOW w AS (PARTITION BY game_id ORDER BY game_seconds ASC NULLS LAST,
               CASE WHEN play_type IN ('Shot', 'Goal') THEN 0 ELSE 1 END, source_pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos, CAST(event_seq AS INTEGER) AS event_seq,
       CAST(CASE WHEN bad = 1 THEN NULL ELSE hs END AS INTEGER) AS home_score,
       CAST(CASE WHEN bad = 1 THEN NULL ELSE aws END AS INTEGER) AS away_score
FROM o

-- Feet from raw 0-100 values; blocked shots oriented by team side; folded into one half.
WITH {enriched},
c AS (
  SELECT fp.game_id, CAST(fp.source_pos AS INTEGER) AS source_pos,
    TRY_CAST(trim(p.play_summary.x_coord) AS DOUBLE) * 1.98 - 99 AS x,
    TRY_CAST(trim(p.play_summary.y_coord) AS DOUBLE) * 0.85 - 42.5 AS y
  FROM fp
), o AS (
  SELECT c.*, coalesce(e.play_type = 'BlockedShot' AND ((e.event_team = e.home_team AND c.x < 0)
                       OR (e.event_team = e.away_team AND c.x > 0)), false) AS flip
  FROM c JOIN enriched e USING (game_id, source_pos)
), o2 AS (
  SELECT game_id, source_pos, x, y, CASE WHEN flip THEN -x ELSE x END AS x2, CASE WHEN flip THEN -y ELSE y END AS y2 FROM o
)
SELECT game_id, source_pos, x, y, x2, y2,
  CASE WHEN x2 < 0 THEN -x2 ELSE x2 END AS x1, CASE WHEN x2 < 0 THEN -y2 ELSE y2 END AS y1
FROM o2

-- Angle and distance from the nearer net using the oriented location.
WITH {enriched},
c AS (
  SELECT fp.game_id, CAST(fp.source_pos AS INTEGER) AS source_pos,
    TRY_CAST(trim(p.play_summary.x_coord) AS DOUBLE) * 1.98 - 99 AS x,
    TRY_CAST(trim(p.play_summary.y_coord) AS DOUBLE) * 0.85 - 42.5 AS y
  FROM fp
), o AS (
  SELECT c.game_id, c.source_pos,
    CASE WHEN coalesce(e.play_type = 'BlockedShot' AND ((e.event_team = e.home_team AND c.x < 0)
         OR (e.event_team = e.away_team AND c.x > 0)), false) THEN -c.x ELSE c.x END AS x2,
    CASE WHEN coalesce(e.play_type = 'BlockedShot' AND ((e.event_team = e.home_team AND c.x < 0)
         OR (e.event_team = e.away_team AND c.x > 0)), false) THEN -c.y ELSE c.y END AS y2
  FROM c JOIN enriched e USING (game_id, source_pos)
)
SELECT game_id, source_pos,
  CASE WHEN 89 - abs(x2) = 0 THEN CASE WHEN y2 <> 0 THEN 90.0 END
       ELSE abs(degrees(atan(y2 / (89 - abs(x2))))) END AS event_angle,
  sqrt(pow(89 - abs(x2), 2) + pow(y2, 2)) AS event_distance
FROM o

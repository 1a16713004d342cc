-- Shots and goals per game season in ten-foot cells of the folded location.
WITH {enriched},
c AS (
  SELECT fp.game_id, CAST(fp.source_pos AS INTEGER) AS source_pos,
    TRY_CAST(trim(p.play_summary.x_coord) AS DOUBLE) * 1.98 - 99 AS x,
    TRY_CAST(trim(p.play_summary.y_coord) AS DOUBLE) * 0.85 - 42.5 AS y
  FROM fp
), o AS (
  SELECT k.game_season AS season, k.play_type,
    CASE WHEN c.x < 0 THEN -c.x ELSE c.x END AS x1, CASE WHEN c.x < 0 THEN -c.y ELSE c.y END AS y1
  FROM c JOIN kept k USING (game_id, source_pos)
  WHERE k.play_type IN ('Shot', 'Goal')
)
SELECT season, CAST(floor(x1 / 10) AS INTEGER) AS x_bin, CAST(floor(y1 / 10) AS INTEGER) AS y_bin,
  count(*) FILTER (WHERE play_type = 'Shot') AS shots, count(*) FILTER (WHERE play_type = 'Goal') AS goals,
  count(*) FILTER (WHERE play_type = 'Goal') / count(*) AS goal_share
FROM o WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND season IS NOT NULL GROUP BY ALL

-- Present values that do not read as decimal numbers, per game and field.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (SELECT game_id, generate_subscripts(plays, 1) AS pos, unnest(plays) AS p FROM cur),
v AS (
  SELECT game_id, pos, 'min' AS field, p.min AS value FROM fp
  UNION ALL SELECT game_id, pos, 'sec', p.sec FROM fp
  UNION ALL SELECT game_id, pos, 'time_interval', p.time_interval FROM fp
  UNION ALL SELECT game_id, pos, 'play_summary.x_coord', p.play_summary.x_coord FROM fp
  UNION ALL SELECT game_id, pos, 'play_summary.y_coord', p.play_summary.y_coord FROM fp
  UNION ALL SELECT game_id, pos, 'home_team_score', p.home_team_score FROM fp
  UNION ALL SELECT game_id, pos, 'away_team_score', p.away_team_score FROM fp
)
SELECT game_id, field, count(*) AS bad, arg_min(value, pos) AS sample
FROM v WHERE value IS NOT NULL AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
GROUP BY game_id, field

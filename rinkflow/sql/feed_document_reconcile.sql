-- Games in both the feed and the documents whose play counts or matched play types differ.
WITH {feed_parsed},
cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), dp AS (SELECT game_id, generate_subscripts(plays, 1) AS pos, unnest(plays) AS p FROM cur),
di AS (SELECT game_id, p.play_index AS play_index, arg_min(p.play_type, pos) AS doc_type FROM dp GROUP BY ALL),
fc AS (SELECT game_id, count(*) AS feed_plays FROM current_plays GROUP BY game_id),
dc AS (SELECT game_id, CAST(coalesce(len(plays), 0) AS BIGINT) AS doc_plays FROM cur),
m AS (
  SELECT c.game_id, count(*) AS matched, count(*) FILTER (WHERE c.play_type IS DISTINCT FROM di.doc_type) AS type_diff
  FROM current_plays c JOIN di ON di.game_id = c.game_id AND di.play_index = c.play_index GROUP BY c.game_id
)
SELECT game_id, doc_plays, feed_plays, coalesce(matched, 0) AS matched, coalesce(type_diff, 0) AS type_diff
FROM dc JOIN fc USING (game_id) LEFT JOIN m USING (game_id)
WHERE doc_plays <> feed_plays OR coalesce(type_diff, 0) > 0

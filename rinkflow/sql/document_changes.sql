-- Every later version of a game against the one before it: plays paired by equal content.
WITH v AS (
  SELECT game_id, doc_id, landed_at, plays,
    lag(doc_id) OVER w AS prev_doc_id, lag(plays) OVER w AS prev_plays
  FROM game_docs WINDOW w AS (PARTITION BY game_id ORDER BY landed_at, doc_id)
), now_plays AS (
  SELECT doc_id, play, count(*) AS n FROM (SELECT doc_id, unnest(plays)::VARCHAR AS play FROM v WHERE prev_doc_id IS NOT NULL)
  GROUP BY ALL
), old_plays AS (
  SELECT doc_id, play, count(*) AS n FROM (SELECT doc_id, unnest(prev_plays)::VARCHAR AS play FROM v WHERE prev_doc_id IS NOT NULL)
  GROUP BY ALL
), paired AS (
  SELECT doc_id, sum(least(a.n, b.n)) AS n FROM now_plays a JOIN old_plays b USING (doc_id, play) GROUP BY doc_id
)
SELECT game_id, doc_id, prev_doc_id, landed_at,
  CAST(coalesce(len(plays), 0) - coalesce(n, 0) AS BIGINT) AS plays_added,
  CAST(coalesce(len(prev_plays), 0) - coalesce(n, 0) AS BIGINT) AS plays_removed,
  CAST(coalesce(len(list_filter(prev_plays, lambda p: p.play_type = 'Goal')), 0) AS BIGINT) AS goals_before,
  CAST(coalesce(len(list_filter(plays, lambda p: p.play_type = 'Goal')), 0) AS BIGINT) AS goals_after
FROM v LEFT JOIN paired USING (doc_id) WHERE prev_doc_id IS NOT NULL

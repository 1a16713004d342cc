-- Ids on good schedule pages with no landed document.
WITH m AS (
  SELECT page_id, fetched_at, unnest(regexp_extract_all(html, '/([0-9]{8})[?]', 1)) AS game_id
  FROM schedule_pages WHERE http_status = 200
)
SELECT game_id, min(fetched_at) AS first_seen, count(DISTINCT page_id) AS pages
FROM m WHERE game_id NOT IN (SELECT game_id FROM game_docs) GROUP BY game_id

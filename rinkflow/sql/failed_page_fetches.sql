-- Urls whose latest fetch (ties to highest page_id) did not return 200.
WITH a AS (
  SELECT url, arg_max(kind, (fetched_at, page_id)) AS kind, arg_max(http_status, (fetched_at, page_id)) AS last_status,
    max(fetched_at) AS last_fetched, count(*) AS attempts, bool_or(http_status = 200) AS ever_ok
  FROM schedule_pages GROUP BY url
)
SELECT url, kind, last_status, last_fetched, attempts, ever_ok FROM a WHERE last_status <> 200

-- Game ids on each season's team schedule pages (status 200), with distinct page urls.
WITH p AS (
  SELECT DISTINCT s.season, url, html FROM schedule_pages
  JOIN league_seasons s ON s.subseason_id = regexp_extract(url, '[?&]subseason=([^&#]*)', 1)
  WHERE kind = 'team' AND http_status = 200
), m AS (SELECT season, url, unnest(regexp_extract_all(html, '/([0-9]{8})[?]', 1)) AS game_id FROM p)
SELECT season, game_id, count(DISTINCT url) AS pages FROM m GROUP BY season, game_id

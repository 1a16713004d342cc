-- Scheduled games of each season without a landed document, with the document URL.
WITH p AS (
  SELECT DISTINCT s.season, url, html FROM schedule_pages
  JOIN league_seasons s ON s.subseason_id = regexp_extract(url, '[?&]subseason=([^&#]*)', 1)
  WHERE kind = 'team' AND http_status = 200
), m AS (SELECT DISTINCT season, unnest(regexp_extract_all(html, '/([0-9]{8})[?]', 1)) AS game_id FROM p)
SELECT season, game_id, 'https://stats.league.example/game/get_play_by_plays?id=' || game_id AS url
FROM m WHERE game_id NOT IN (SELECT game_id FROM game_docs)

-- Links to eight-digit game ids ("/<8 digits>?") per page, with counts.
WITH m AS (SELECT page_id, unnest(regexp_extract_all(html, '/([0-9]{8})[?]', 1)) AS game_id FROM schedule_pages)
SELECT page_id, game_id, count(*) AS n FROM m GROUP BY ALL

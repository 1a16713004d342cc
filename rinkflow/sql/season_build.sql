-- Every scheduled game of every season: its current document, plays and score.
WITH m AS (
  SELECT DISTINCT s.season, unnest(regexp_extract_all(p.html, '/([0-9]{8})[?]', 1)) AS game_id
  FROM schedule_pages p JOIN league_seasons s ON regexp_extract(p.url, '[?&]subseason=([^&#]*)', 1) = s.subseason_id
  WHERE p.kind = 'team' AND p.http_status = 200
), cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), counts AS ({job:team_game_counts})
SELECT m.season, m.game_id,
  CASE WHEN cur.doc_id IS NULL THEN 'missing' WHEN coalesce(len(cur.plays), 0) = 0 THEN 'no plays' ELSE 'built' END AS status,
  cur.doc_id, CAST(coalesce(len(list_filter(cur.plays, lambda p: p.play_type <> '')), 0) AS BIGINT) AS plays,
  h.team AS home_team, a.team AS away_team, h.GF AS home_goals, h.GA AS away_goals
FROM m LEFT JOIN cur USING (game_id)
LEFT JOIN counts h ON h.game_id = m.game_id AND h.side = 'home'
LEFT JOIN counts a ON a.game_id = m.game_id AND a.side = 'away'

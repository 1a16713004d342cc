-- Per monthly release and season: games and plays, and what changed since the release before.
WITH months AS (
  SELECT release, lag(release) OVER (ORDER BY release) AS previous
  FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS release FROM game_docs)
), labelled AS (
  SELECT d.game_id, d.doc_id, d.landed_at, CAST(date_trunc('month', d.landed_at) AS DATE) AS landed,
    len(list_filter(d.plays, lambda p: p.play_type <> '')) AS plays,
    (SELECT substr(s.season, 1, 4) FROM (SELECT unnest(d.plays) AS p, generate_subscripts(d.plays, 1) AS k) x
     JOIN league_seasons s ON x.p.play_actions.subseason_id = s.subseason_id ORDER BY x.k LIMIT 1) AS season
  FROM game_docs d
), held AS (
  SELECT m.release, m.previous, l.game_id, l.doc_id, l.season, l.plays FROM months m JOIN labelled l ON l.landed <= m.release
  QUALIFY row_number() OVER (PARTITION BY m.release, l.game_id ORDER BY l.landed_at DESC, l.doc_id DESC) = 1
), published AS (SELECT * FROM held WHERE plays > 0 AND season IS NOT NULL
), pairs AS (
  SELECT release, season, game_id, doc_id, plays, NULL AS old FROM published
  UNION ALL
  SELECT m.release, p.season, p.game_id, NULL, 0, p.doc_id FROM published p JOIN months m ON m.previous = p.release
), games AS (
  SELECT release, season, game_id, max(doc_id) AS doc_id, max(old) AS old, sum(plays) AS plays FROM pairs GROUP BY ALL
)
SELECT release, season, count(doc_id) AS games, CAST(sum(plays) AS BIGINT) AS plays,
  count(*) FILTER (WHERE old IS NULL) AS added, count(*) FILTER (WHERE doc_id <> old) AS replaced,
  count(*) FILTER (WHERE doc_id IS NULL) AS removed
FROM games GROUP BY release, season

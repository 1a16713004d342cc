-- The standings after every landed document, counted anew each time; rows that differ from those before.
WITH versions AS (
  SELECT doc_id, game_id, landed_at, plays, game.home_team AS home, game.away_team AS away,
    list_filter(team_instance, lambda t: t.id = game.home_team)[1].abbrev AS home_team,
    list_filter(team_instance, lambda t: t.id = game.away_team)[1].abbrev AS away_team,
    row_number() OVER (ORDER BY landed_at, doc_id) AS step
  FROM game_docs
), spans AS (
  SELECT *, coalesce(lead(step) OVER (PARTITION BY game_id ORDER BY step), 1000000000) AS until FROM versions
), plays AS (
  SELECT doc_id, unnest(plays) AS p, generate_subscripts(plays, 1) AS k FROM game_docs
), season AS (
  SELECT doc_id, arg_min(substr(s.season, 1, 4), k) AS season
  FROM plays JOIN league_seasons s ON p.play_actions.subseason_id = s.subseason_id GROUP BY doc_id
), goals AS (
  SELECT doc_id, bool_or(p.play_type = 'Goal' AND (p.team_id IS NULL OR home IS NULL OR away IS NULL)) AS unknown,
    count(*) FILTER (WHERE p.play_type = 'Goal' AND p.team_id = home) AS h,
    count(*) FILTER (WHERE p.play_type = 'Goal' AND p.team_id = away) AS a
  FROM plays JOIN versions USING (doc_id) WHERE p.play_type <> '' GROUP BY doc_id
), results AS (
  SELECT doc_id, step, until, season, home_team AS team, CASE WHEN unknown THEN NULL ELSE h END AS f, CASE WHEN unknown THEN NULL ELSE a END AS g
  FROM spans JOIN goals USING (doc_id) JOIN season USING (doc_id)
  UNION ALL
  SELECT doc_id, step, until, season, away_team, CASE WHEN unknown THEN NULL ELSE a END, CASE WHEN unknown THEN NULL ELSE h END
  FROM spans JOIN goals USING (doc_id) JOIN season USING (doc_id)
), teams AS (SELECT DISTINCT season, team FROM results WHERE season IS NOT NULL AND team IS NOT NULL
), tables AS (
  SELECT v.step, v.doc_id, v.landed_at, t.season, t.team, count(r.doc_id) AS GP, count(*) FILTER (WHERE f > g) AS W,
    count(*) FILTER (WHERE f < g) AS L, count(*) FILTER (WHERE f = g) AS T,
    CAST(coalesce(sum(f), 0) AS BIGINT) AS GF, CAST(coalesce(sum(g), 0) AS BIGINT) AS GA
  FROM versions v CROSS JOIN teams t
  LEFT JOIN results r ON r.season = t.season AND r.team = t.team AND r.step <= v.step AND v.step < r.until
  GROUP BY ALL
)
SELECT doc_id, landed_at, season, team, GP, W, L, T, GF, GA FROM tables
QUALIFY (GP, W, L, T, GF, GA) <> coalesce(lag((GP, W, L, T, GF, GA)) OVER (PARTITION BY season, team ORDER BY step), (0, 0, 0, 0, 0, 0))

-- Shooting, save and faceoff shares per season, player and team, drawn towards the season's average.
WITH counts AS ({job:player_event_counts}), saves AS ({job:goalie_season_save_pct}), faceoffs AS ({job:faceoff_season_pct}),
labels AS (
  SELECT game_id, arg_min(substr(s.season, 1, 4), k) AS season
  FROM (SELECT game_id, unnest(plays).play_actions.subseason_id AS sub, generate_subscripts(plays, 1) AS k FROM game_docs
        QUALIFY dense_rank() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1) p
  JOIN league_seasons s ON p.sub = s.subseason_id GROUP BY game_id
), x AS (
  SELECT season, 'shooting' AS measure, player, team, sum(G) AS w, sum(SOG) AS n FROM counts JOIN labels USING (game_id) GROUP BY ALL
  UNION ALL SELECT season, 'saves', goalie, team, SV, SV + GA FROM saves
  UNION ALL SELECT season, 'faceoffs', player, team, FOW, FOW + FOL FROM faceoffs
), kept AS (
  SELECT season, measure, player, team, CAST(w AS BIGINT) AS w, CAST(n AS BIGINT) AS n FROM x
  WHERE season IS NOT NULL AND player IS NOT NULL AND team IS NOT NULL AND n > 0
), averages AS (SELECT season, measure, count(*) AS k, sum(n) AS total, sum(n * n) AS squares, sum(w) / sum(n) AS p FROM kept GROUP BY ALL
), parts AS (
  SELECT season, measure, p, sum(n * (w / n - p) ** 2) / nullif(any_value(k) - 1, 0) AS a,
    sum(w * (1 - w / n)) / nullif(any_value(total) - any_value(k), 0) AS b,
    (any_value(total) - any_value(squares) / any_value(total)) / nullif(any_value(k) - 1, 0) AS c
  FROM kept JOIN averages USING (season, measure) GROUP BY season, measure, p
), weights AS (SELECT season, measure, p, (a - b) / nullif(a + (c - 1) * b, 0) AS r FROM parts)
SELECT season, measure, player, team, w AS made, n AS tries, w / n AS raw_share,
  CASE WHEN r > 0 THEN (w + (1 - r) / r * p) / (n + (1 - r) / r) ELSE p END AS estimate
FROM kept JOIN weights USING (season, measure)

-- Skaters per side by counting, for each play, the side's penalties whose window
-- s < t <= least(s + 60*minutes, end - 1) covers the play's second (end = 1200 * last period).
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, game, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
), t AS (
  SELECT game_id, source_pos, p.play_type AS play_type, p.team_id AS team_id,
         game.home_team AS home_id, game.away_team AS away_id,
         p.play_actions.home_team_goalie AS hg, p.play_actions.away_team_goalie AS ag,
         CASE p.play_summary.penalty_type WHEN 'Minor' THEN 2 WHEN 'Major' THEN 4 WHEN '1' THEN 2 ELSE 0 END AS pm,
         TRY_CAST(trim(p.time_interval) AS DOUBLE) AS per,
         CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
              + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
              - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS ts
  FROM fp
), g AS (
  SELECT game_id, CAST(max(CAST(per AS INTEGER)) * 1200 AS INTEGER) AS game_end FROM t GROUP BY game_id
), pen AS (
  SELECT t.game_id, CASE WHEN team_id = home_id THEN 'home' ELSE 'away' END AS side,
         ts AS s, least(ts + 60 * pm, g.game_end - 1) AS e
  FROM t JOIN g USING (game_id)
  WHERE play_type = 'Penalty' AND ts IS NOT NULL AND pm > 0
    AND (team_id = home_id OR team_id = away_id)
), cnt AS (
  SELECT t.game_id, t.source_pos,
    count(*) FILTER (WHERE pen.side = 'home') AS h,
    count(*) FILTER (WHERE pen.side = 'away') AS a
  FROM t LEFT JOIN pen ON pen.game_id = t.game_id AND pen.s < t.ts AND t.ts <= pen.e
  GROUP BY t.game_id, t.source_pos
), n AS (
  SELECT t.game_id, t.source_pos, t.ts, g.game_end,
    CASE WHEN hg IS NULL THEN NULL WHEN hg = '' THEN 6 - h ELSE 5 - h END AS hn,
    CASE WHEN ag IS NULL THEN NULL WHEN ag = '' THEN 6 - a ELSE 5 - a END AS an
  FROM t JOIN cnt USING (game_id, source_pos) JOIN g USING (game_id)
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos,
  CAST(CASE WHEN ts IS NULL OR ts >= game_end THEN NULL ELSE CASE WHEN hn < 3 THEN 3 ELSE hn END END AS INTEGER) AS home_skaters,
  CAST(CASE WHEN ts IS NULL OR ts >= game_end THEN NULL ELSE CASE WHEN an < 3 THEN 3 ELSE an END END AS INTEGER) AS away_skaters
FROM n

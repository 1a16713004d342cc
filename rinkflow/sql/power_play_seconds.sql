-- Brute force over every second 1 .. end-1: count open windows per side (5 minus, floor 3)
-- and classify each second.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, game, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
), t AS (
  SELECT game_id, p.play_type AS play_type, p.team_id AS team_id,
         game.home_team AS home_id, game.away_team AS away_id,
         CASE p.play_summary.penalty_type WHEN 'Minor' THEN 2 WHEN 'Major' THEN 4 WHEN '1' THEN 2 ELSE 0 END AS pm,
         TRY_CAST(trim(p.time_interval) AS DOUBLE) AS per,
         CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
              + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
              - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS ts
  FROM fp
), g AS (
  SELECT game_id, any_value(home_id) AS home_id, any_value(away_id) AS away_id,
         CAST(max(CAST(per AS INTEGER)) * 1200 AS INTEGER) AS game_end
  FROM t GROUP BY game_id HAVING max(per) IS NOT NULL
), pen AS (
  SELECT t.game_id, CASE WHEN team_id = t.home_id THEN 'home' ELSE 'away' END AS side,
         ts AS s, least(ts + 60 * pm, g.game_end - 1) AS e
  FROM t JOIN g USING (game_id)
  WHERE play_type = 'Penalty' AND ts IS NOT NULL AND pm > 0
    AND (team_id = t.home_id OR team_id = t.away_id)
), sec AS (
  SELECT game_id, home_id, away_id, game_end, unnest(range(1, game_end)) AS sec FROM g
), c AS (
  SELECT sec.game_id, sec.home_id, sec.away_id, sec.sec,
    greatest(5 - count(*) FILTER (WHERE pen.side = 'home'), 3) AS hn,
    greatest(5 - count(*) FILTER (WHERE pen.side = 'away'), 3) AS an
  FROM sec LEFT JOIN pen ON pen.game_id = sec.game_id AND pen.s < sec.sec AND sec.sec <= pen.e
  GROUP BY sec.game_id, sec.home_id, sec.away_id, sec.sec
)
SELECT game_id, home_id AS team_id,
       CAST(count(*) FILTER (WHERE hn > an) AS INTEGER) AS seconds_pp,
       CAST(count(*) FILTER (WHERE hn < an) AS INTEGER) AS seconds_short,
       CAST(count(*) FILTER (WHERE hn = an) AS INTEGER) AS seconds_even
FROM c GROUP BY game_id, home_id
UNION ALL
SELECT game_id, away_id AS team_id,
       CAST(count(*) FILTER (WHERE an > hn) AS INTEGER),
       CAST(count(*) FILTER (WHERE an < hn) AS INTEGER),
       CAST(count(*) FILTER (WHERE hn = an) AS INTEGER)
FROM c GROUP BY game_id, away_id

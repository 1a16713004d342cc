-- Brute force over every second of the feed's games: who is short, then unbroken stretches and their shots.
WITH {feed_parsed},
t AS (
  SELECT c.game_id, c.play_type, c.team_id,
    CASE json_extract_string(p.payload, '$.play_summary.penalty_type') WHEN 'Minor' THEN 2 WHEN 'Major' THEN 4 WHEN '1' THEN 2 ELSE 0 END AS pm,
    CAST(TRY_CAST(trim(json_extract_string(p.payload, '$.time_interval')) AS DOUBLE) AS INTEGER) AS per,
    CAST(1200 * (TRY_CAST(trim(json_extract_string(p.payload, '$.time_interval')) AS DOUBLE) - 1)
      + (20 - TRY_CAST(trim(json_extract_string(p.payload, '$.min')) AS DOUBLE)) * 60
      - TRY_CAST(trim(json_extract_string(p.payload, '$.sec')) AS DOUBLE) AS INTEGER) AS ts
  FROM current_plays c JOIN (SELECT msg_id, any_value(payload) AS payload FROM play_feed GROUP BY msg_id) p USING (msg_id)
), g AS (
  SELECT game_id, min(team_id) AS x, CASE WHEN count(DISTINCT team_id) = 2 THEN max(team_id) END AS y, max(per) * 1200 AS game_end
  FROM t GROUP BY game_id HAVING count(DISTINCT team_id) <= 2 AND max(per) IS NOT NULL
), pen AS (
  SELECT game_id, team_id, ts AS s, least(ts + 60 * pm, game_end - 1) AS e FROM t JOIN g USING (game_id)
  WHERE play_type = 'Penalty' AND team_id IS NOT NULL AND ts IS NOT NULL AND pm > 0
), seconds AS (SELECT game_id, x, y, unnest(range(1, game_end)) AS sec FROM g
), short AS (
  SELECT game_id, sec, x, y, greatest(5 - count(*) FILTER (WHERE team_id = x), 3) AS a, greatest(5 - count(*) FILTER (WHERE team_id = y), 3) AS b
  FROM seconds JOIN pen USING (game_id) WHERE s < sec AND sec <= e GROUP BY game_id, sec, x, y
), runs AS (
  SELECT game_id, CASE WHEN a < b THEN x ELSE y END AS team, sec,
    sec - row_number() OVER (PARTITION BY game_id, a < b ORDER BY sec) AS run
  FROM short WHERE a <> b
), stretches AS (
  SELECT game_id, team, CAST(min(sec) AS INTEGER) AS start_second, CAST(max(sec) AS INTEGER) AS end_second FROM runs GROUP BY game_id, team, run
)
SELECT s.game_id, s.team AS short_team_id, start_second, end_second, count(*) FILTER (WHERE t.team_id <> s.team) AS shots,
  count(*) FILTER (WHERE t.team_id <> s.team AND play_type = 'Goal') AS goals,
  count(*) FILTER (WHERE t.team_id = s.team AND play_type = 'Goal') AS short_goals
FROM stretches s LEFT JOIN t ON t.game_id = s.game_id AND t.play_type IN ('Shot', 'Goal') AND t.ts BETWEEN start_second AND end_second
GROUP BY ALL

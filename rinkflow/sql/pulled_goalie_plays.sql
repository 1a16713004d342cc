-- Plays where a side's goalie id is blank, with the running score (unknown plays count as no goal).
WITH {enriched},
o AS (
  SELECT game_id, source_pos, ts, play_type, hg, ag,
    sum(CASE WHEN play_type = 'Goal' AND team_id = home_id THEN 1 ELSE 0 END) OVER w AS hs,
    sum(CASE WHEN play_type = 'Goal' AND team_id = away_id THEN 1 ELSE 0 END) OVER w AS aws
  FROM t0
  WINDOW w AS (PARTITION BY game_id ORDER BY ts ASC NULLS LAST,
               CASE WHEN play_type IN ('Shot', 'Goal') THEN 0 ELSE 1 END, source_pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT game_id, source_pos, 'home' AS side, ts AS game_seconds, play_type, CAST(hs AS INTEGER) AS home_score, CAST(aws AS INTEGER) AS away_score FROM o WHERE hg = ''
UNION ALL
SELECT game_id, source_pos, 'away', ts, play_type, CAST(hs AS INTEGER), CAST(aws AS INTEGER) FROM o WHERE ag = ''

-- Shots and goals by score state just before the play (unknown plays count as no goal).
WITH {enriched},
o AS (
  SELECT game_id, source_pos, play_type, team_id, home_id, away_id,
    coalesce(sum(CASE WHEN play_type = 'Goal' AND team_id = home_id THEN 1 ELSE 0 END) OVER w, 0) AS hb,
    coalesce(sum(CASE WHEN play_type = 'Goal' AND team_id = away_id THEN 1 ELSE 0 END) OVER w, 0) AS ab
  FROM t0
  WINDOW w AS (PARTITION BY game_id ORDER BY ts ASC NULLS LAST,
               CASE WHEN play_type IN ('Shot', 'Goal') THEN 0 ELSE 1 END, source_pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT game_id, team_id,
    CASE WHEN team_id = home_id THEN hb - ab WHEN team_id = away_id THEN ab - hb END AS diff
  FROM o WHERE play_type IN ('Shot', 'Goal')
)
SELECT game_id, team_id, count(*) FILTER (WHERE diff > 0) AS shots_leading,
  count(*) FILTER (WHERE diff = 0) AS shots_tied, count(*) FILTER (WHERE diff < 0) AS shots_trailing
FROM d WHERE diff IS NOT NULL GROUP BY game_id, team_id

-- Local date of the creation epoch of the play at array position k-1, where k is the
-- event rank of the first play with a type; Chicago for home team VAL, else Indianapolis.
WITH {enriched},
o AS (
  SELECT game_id, source_pos, play_type, home_team,
    row_number() OVER (PARTITION BY game_id ORDER BY ts ASC NULLS LAST,
                       CASE WHEN play_type IN ('Shot', 'Goal') THEN 0 ELSE 1 END, source_pos) AS seq
  FROM t0
), k AS (
  SELECT game_id, min(seq) FILTER (WHERE play_type IS NOT NULL AND play_type <> '') AS k,
    any_value(home_team) AS home_team
  FROM o GROUP BY game_id
), e AS (SELECT game_id, source_pos, p.created_at_integer AS epoch FROM fp)
SELECT k.game_id,
  CAST(timezone(CASE WHEN k.home_team = 'VAL' THEN 'America/Chicago' ELSE 'America/Indianapolis' END,
                to_timestamp(e.epoch)) AS DATE) AS game_date
FROM k LEFT JOIN e ON e.game_id = k.game_id AND e.source_pos = k.k - 1

-- Per roster player id: games and seasons listed, goals, assists, penalty minutes.
WITH {enriched},
listed AS (
  SELECT DISTINCT c.game_id, x.id AS player_id
  FROM (SELECT game_id, unnest(roster_player) AS x FROM cur) c WHERE x.roster_type = 'player'
), per AS (
  SELECT player_id, count(DISTINCT l.game_id) AS games, count(DISTINCT gs.game_season) AS seasons
  FROM listed l LEFT JOIN game_season gs USING (game_id) GROUP BY player_id
), k AS (
  SELECT t0.* FROM t0 WHERE play_type IS NOT NULL AND play_type <> ''
), goals_g AS (
  SELECT id1 AS id, count(*) FILTER (WHERE play_type = 'Goal') AS goals,
    sum(CASE WHEN play_type = 'Penalty' THEN pm ELSE 0 END) AS pim FROM k GROUP BY id1
), a AS (
  SELECT id, count(*) AS assists FROM (
    SELECT fp.game_id, fp.source_pos, unnest(list_distinct([fp.p.play_summary.assist_1_id, fp.p.play_summary.assist_2_id])) AS id
    FROM fp WHERE fp.p.play_type = 'Goal') WHERE id IS NOT NULL GROUP BY id
)
SELECT per.player_id, games, seasons, CAST(coalesce(goals, 0) AS BIGINT) AS goals,
  CAST(coalesce(assists, 0) AS BIGINT) AS assists, CAST(coalesce(pim, 0) AS BIGINT) AS pim
FROM per LEFT JOIN goals_g g ON g.id = per.player_id LEFT JOIN a ON a.id = per.player_id

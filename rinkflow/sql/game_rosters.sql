-- Dressed players of each current document with name, position, status and team.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), r AS (
  SELECT game_id, team_instance, generate_subscripts(roster_player, 1) - 1 AS source_pos,
         unnest(roster_player) AS x FROM cur
), m AS (
  SELECT r.*, list_transform(list_filter(team_instance, lambda t: t.roster_id = x.roster_id), lambda t: t.abbrev) AS abbrevs
  FROM r WHERE x.roster_type = 'player'
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos, x.id AS player_id,
  coalesce(x.first_name, 'NA') || ' ' || coalesce(x.last_name, 'NA') AS player_name,
  x.position AS position, x.status AS status,
  CASE WHEN len(list_distinct(abbrevs)) + CASE WHEN list_contains(abbrevs, NULL) OR len(list_filter(abbrevs, lambda a: a IS NULL)) > 0 THEN 1 ELSE 0 END <= 1
       THEN abbrevs[1] END AS team
FROM m

-- Latest listing per player id over all landed documents.
WITH r AS (
  SELECT game_id, doc_id, landed_at, pos, x.id AS player_id,
    coalesce(x.first_name, 'NA') || ' ' || coalesce(x.last_name, 'NA') AS player_name, x.position
  FROM (SELECT game_id, doc_id, landed_at, generate_subscripts(roster_player, 1) AS pos,
               unnest(roster_player) AS x FROM game_docs)
  WHERE x.roster_type = 'player'
)
SELECT player_id,
  arg_max(player_name, (landed_at, doc_id, -pos)) AS player_name,
  arg_max(position, (landed_at, doc_id, -pos)) AS position,
  arg_max(game_id, (landed_at, doc_id, -pos)) AS last_game_id,
  max(landed_at) AS last_seen, count(DISTINCT game_id) AS games
FROM r GROUP BY player_id

-- The team_instance elements of each current document, with side.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), t AS (SELECT game_id, game, unnest(team_instance) AS ti FROM cur)
SELECT game_id, ti.id AS team_id, ti.abbrev, ti.roster_id,
  CASE WHEN ti.id = game.home_team THEN 'home' WHEN ti.id = game.away_team THEN 'away' END AS side
FROM t

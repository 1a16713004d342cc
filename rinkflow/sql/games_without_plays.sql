-- Games whose current document has a null or empty plays array.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
)
SELECT game_id, doc_id, plays IS NULL AS plays_null, game.home_team AS home_team_id, game.away_team AS away_team_id
FROM cur WHERE plays IS NULL OR len(plays) = 0

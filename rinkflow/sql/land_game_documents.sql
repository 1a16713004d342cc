-- Per game: current document, versions, plays in it and team ids.
WITH v AS (SELECT game_id, count(*) AS versions FROM game_docs GROUP BY game_id),
cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
)
SELECT game_id, doc_id, landed_at, versions, CAST(coalesce(len(plays), 0) AS INTEGER) AS n_plays,
  game.home_team AS home_team_id, game.away_team AS away_team_id, coalesce(len(plays), 0) > 0 AS has_plays
FROM cur JOIN v USING (game_id)

-- One row per play of each game's current document, nested fields as columns.
WITH cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
)
SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos, p.play_index, p.min, p.sec,
       p.time_interval AS period, p.team_id, p.play_type, p.primary_player_id,
       p.play_summary.x_coord AS x_raw, p.play_summary.y_coord AS y_raw,
       p.play_summary.loser_id, p.play_summary.goalie_id, p.play_summary.assist_1_id,
       p.play_summary.assist_2_id, p.play_summary.served_by_id, p.play_summary.penalty_type,
       p.play_summary.infraction_type, p.play_actions.subseason_id,
       p.play_actions.home_team_goalie AS home_goalie, p.play_actions.away_team_goalie AS away_goalie,
       p.created_at_integer AS created_epoch
FROM fp

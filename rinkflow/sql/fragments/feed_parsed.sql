-- Shared CTEs: parsed feed messages (complete JSON objects), one row per msg_id,
-- and the current version of each play. Queries use {feed_parsed}.
msgs AS (
  SELECT DISTINCT msg_id, game_id, seq, sent_at, received_at,
    json_extract_string(payload, '$.play_index') AS play_index,
    json_extract_string(payload, '$.play_type') AS play_type,
    json_extract_string(payload, '$.team_id') AS team_id,
    json_extract_string(payload, '$.primary_player_id') AS primary_player_id,
    json_extract_string(payload, '$.home_team_score') AS home_team_score,
    json_extract_string(payload, '$.away_team_score') AS away_team_score,
    TRY_CAST(json_extract(payload, '$.revision') AS INTEGER) AS revision,
    TRY_CAST(json_extract(payload, '$.created_at_integer') AS BIGINT) AS created_at_integer
  FROM play_feed WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), state AS (
  SELECT game_id, play_index,
    arg_max(msg_id, (coalesce(revision, -2147483648), -epoch_us(received_at), -msg_id)) AS msg_id,
    count(*) AS messages
  FROM msgs WHERE play_index IS NOT NULL GROUP BY game_id, play_index
), current_plays AS (
  SELECT s.game_id, s.play_index, s.messages, m.* EXCLUDE (game_id, play_index)
  FROM state s JOIN msgs m USING (msg_id)
)

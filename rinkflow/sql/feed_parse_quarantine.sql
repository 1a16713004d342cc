-- Parsed messages: payloads that are complete JSON objects, one row per msg_id.
WITH {feed_parsed}
SELECT msg_id, game_id, seq, received_at, play_index, play_type, team_id, primary_player_id,
  home_team_score, away_team_score, revision, created_at_integer
FROM msgs

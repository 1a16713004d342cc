-- Current version of every feed play: highest revision, earliest arrival, lowest msg_id.
WITH {feed_parsed}
SELECT game_id, play_index, msg_id, revision, play_type, team_id, primary_player_id, received_at, messages
FROM current_plays

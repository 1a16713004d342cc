-- Up to three player ids per play by its type.
WITH {enriched}
SELECT game_id, source_pos, play_type AS event_type, id1 AS event_player_1, id2 AS event_player_2,
       id3 AS event_player_3
FROM t0

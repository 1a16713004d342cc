-- Penalty plays: minutes by type and the detail text (NA for a null part).
WITH {enriched}
SELECT game_id, source_pos, penalty_type, CAST(pm AS INTEGER) AS penalty_minutes, event_detail
FROM enriched WHERE play_type = 'Penalty'

-- Home, away and acting team abbreviations from the same document's team list.
WITH {enriched}
SELECT game_id, source_pos, home_team, away_team, event_team FROM enriched

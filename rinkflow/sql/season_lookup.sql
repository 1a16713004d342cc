-- Season and phase of each play by its sub-season id.
WITH {enriched}
SELECT game_id, source_pos, t0.subseason_id, s.season, s.phase, s.season_label
FROM t0 JOIN seasons s USING (game_id, source_pos)

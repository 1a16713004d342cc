-- Team schedule URL per season team and regular-phase sub-season.
SELECT t.season, t.team, t.team_id, s.subseason_id,
  'https://www.league.example/schedule/team_instance/' || CAST(t.team_id AS VARCHAR) || '?subseason=' || s.subseason_id AS url
FROM season_teams t JOIN league_seasons s ON s.season = t.season AND s.phase = 'regular'

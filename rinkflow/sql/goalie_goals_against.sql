-- Goals against per goalie in net, credited to the goalie's own team.
WITH {enriched}
SELECT game_id, home_goalie AS goalie, home_team AS team, count(*) FILTER (WHERE play_type = 'Goal') AS GA
FROM kept WHERE event_team = away_team AND home_goalie IS NOT NULL GROUP BY ALL
UNION ALL
SELECT game_id, away_goalie AS goalie, away_team AS team, count(*) FILTER (WHERE play_type = 'Goal') AS GA
FROM kept WHERE event_team = home_team AND away_goalie IS NOT NULL GROUP BY ALL

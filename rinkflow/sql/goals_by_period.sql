-- Per game season and period: games, goals, shots, penalties.
WITH {enriched}
SELECT game_season AS season, period, count(DISTINCT game_id) AS games,
  count(*) FILTER (WHERE play_type = 'Goal') AS goals,
  count(*) FILTER (WHERE play_type = 'Shot') AS shots,
  count(*) FILTER (WHERE play_type = 'Penalty') AS penalties
FROM kept WHERE period IS NOT NULL AND game_season IS NOT NULL GROUP BY ALL

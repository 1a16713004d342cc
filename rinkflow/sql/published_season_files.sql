-- The player-season totals in published order.
SELECT row_number() OVER (ORDER BY season NULLS LAST, player NULLS LAST, team NULLS LAST, position NULLS LAST) AS line, *
FROM ({job:player_season_totals})

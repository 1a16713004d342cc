-- Top ten of each season's player totals by points, goals, player and team.
SELECT season, CAST(rank AS INTEGER) AS rank, player, team, GP, G, A1, A2, PTS FROM (
  SELECT t.*, CAST(G + A1 + A2 AS BIGINT) AS PTS,
    row_number() OVER (PARTITION BY season ORDER BY G + A1 + A2 DESC, G DESC, player ASC, team ASC NULLS LAST) AS rank
  FROM ({job:player_season_totals}
  ) t
) WHERE rank <= 10

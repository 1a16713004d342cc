-- Every non-null minus-column name counts once for the team opposite the acting team.
WITH {enriched},
x AS (
  SELECT game_id,
    CASE WHEN event_team IS NULL THEN NULL WHEN event_team = away_team THEN home_team ELSE away_team END AS team,
    unnest(minus_names) AS player
  FROM kept)
SELECT game_id, team, player, count(*) AS eGA FROM x WHERE player IS NOT NULL GROUP BY ALL

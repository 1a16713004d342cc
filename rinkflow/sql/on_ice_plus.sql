-- Every non-null plus-column name counts once for (game, acting team, name).
WITH {enriched},
x AS (SELECT game_id, event_team AS team, unnest(plus_names) AS player FROM kept)
SELECT game_id, team, player, count(*) AS eGF FROM x WHERE player IS NOT NULL GROUP BY ALL

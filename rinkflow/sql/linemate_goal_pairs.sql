-- Unordered pairs of distinct plus-column names per goal, counted per game season and team.
WITH {enriched},
goal_rows AS (
  SELECT row_number() OVER () AS goal, game_season AS season, event_team AS team,
         list_distinct(list_filter(plus_names, lambda x: x IS NOT NULL)) AS names
  FROM kept WHERE play_type = 'Goal' AND event_team IS NOT NULL
), u AS (SELECT goal, season, team, unnest(names) AS player FROM goal_rows)
SELECT a.season, a.team, a.player AS player_a, b.player AS player_b, count(*) AS goals
FROM u a JOIN u b ON a.goal = b.goal AND a.player < b.player
GROUP BY ALL

-- Per-game role tables keyed by (game_id, player, team); needs {enriched} first.
-- Queries use {player_roles}.
roles_x AS (
  SELECT *, ((event_team = home_team AND away_skaters < 5) OR (event_team = away_team AND home_skaters < 5)) AS up,
    ((event_team = home_team AND home_skaters < 5) OR (event_team = away_team AND away_skaters < 5)) AS down
  FROM kept
), r_events AS (
  SELECT game_id, name1 AS player, event_team AS team,
    count(*) FILTER (WHERE play_type = 'Goal') AS G, count(*) FILTER (WHERE play_type IN ('Shot', 'Goal')) AS SOG,
    count(*) FILTER (WHERE play_type = 'Faceoff') AS FOW,
    coalesce(sum(TRY_CAST(substr(event_detail, 1, 1) AS DOUBLE)), 0.0) AS PIM
  FROM roles_x WHERE name1 IS NOT NULL GROUP BY ALL
), r_a1 AS (
  SELECT * FROM (
    SELECT game_id, name2 AS player, event_team AS team, count(*) FILTER (WHERE play_type = 'Goal') AS A1,
      CASE WHEN bool_or(play_type = 'Goal' AND up IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND up) END AS PPA1,
      CASE WHEN bool_or(play_type = 'Goal' AND down IS NULL) THEN NULL ELSE count(*) FILTER (WHERE play_type = 'Goal' AND down) END AS SHA1
    FROM roles_x WHERE name2 IS NOT NULL GROUP BY ALL)
  WHERE NOT coalesce(A1 = 0 AND PPA1 = 0 AND SHA1 = 0, false)
), r_a2 AS (
  SELECT game_id, name3 AS player, event_team AS team, count(*) FILTER (WHERE play_type = 'Goal') AS A2
  FROM roles_x WHERE name3 IS NOT NULL GROUP BY ALL
), r_fl0 AS (
  SELECT game_id, name2 AS player, event_team, any_value(home_team) AS home_team, any_value(away_team) AS away_team,
    count(*) FILTER (WHERE play_type = 'Faceoff') AS FOL, count(*) FILTER (WHERE play_type = 'Shot') AS SV
  FROM roles_x WHERE name2 IS NOT NULL GROUP BY game_id, name2, event_team
), r_fl AS (
  SELECT game_id, player,
    CASE WHEN event_team IS NULL THEN NULL WHEN event_team = away_team THEN home_team ELSE away_team END AS team, FOL, SV
  FROM r_fl0 WHERE FOL > 0 OR SV > 0
), r_ga AS (
  SELECT game_id, home_goalie AS player, home_team AS team, count(*) FILTER (WHERE play_type = 'Goal') AS GA
  FROM kept WHERE event_team = away_team AND home_goalie IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT game_id, away_goalie, away_team, count(*) FILTER (WHERE play_type = 'Goal')
  FROM kept WHERE event_team = home_team AND away_goalie IS NOT NULL GROUP BY ALL
), r_plus AS (
  SELECT game_id, team, player, count(*) AS eGF FROM
    (SELECT game_id, event_team AS team, unnest(plus_names) AS player FROM kept) WHERE player IS NOT NULL GROUP BY ALL
), r_minus AS (
  SELECT game_id, team, player, count(*) AS eGA FROM
    (SELECT game_id, CASE WHEN event_team IS NULL THEN NULL WHEN event_team = away_team THEN home_team ELSE away_team END AS team,
            unnest(minus_names) AS player FROM kept) WHERE player IS NOT NULL GROUP BY ALL
), roster_rows AS (
  SELECT game_id, coalesce(x.first_name, 'NA') || ' ' || coalesce(x.last_name, 'NA') AS player_name,
    x.position AS position,
    CASE WHEN len(list_distinct(list_transform(list_filter(team_instance, lambda t: t.roster_id = x.roster_id), lambda t: coalesce(t.abbrev, chr(1))))) <= 1
         THEN list_filter(team_instance, lambda t: t.roster_id = x.roster_id)[1].abbrev END AS team
  FROM (SELECT game_id, team_instance, unnest(roster_player) AS x FROM cur) WHERE x.roster_type = 'player'
)

-- Shared CTEs: current documents, typed plays with team abbreviations, player names,
-- skater counts (direct interval count) and season labels. Queries use {enriched}.
cur AS (
  SELECT * FROM game_docs
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, doc_id DESC) = 1
), fp AS (
  SELECT game_id, game, team_instance, roster_player,
         generate_subscripts(plays, 1) - 1 AS source_pos, unnest(plays) AS p FROM cur
), t0 AS (
  SELECT game_id, CAST(source_pos AS INTEGER) AS source_pos, p.play_type AS play_type,
         p.team_id AS team_id, game.home_team AS home_id, game.away_team AS away_id,
         list_filter(team_instance, lambda x: x.id = game.home_team)[1].abbrev AS home_team,
         list_filter(team_instance, lambda x: x.id = game.away_team)[1].abbrev AS away_team,
         list_filter(team_instance, lambda x: x.id = p.team_id)[1].abbrev AS event_team,
         p.play_actions.home_team_goalie AS hg, p.play_actions.away_team_goalie AS ag,
         p.play_actions.subseason_id AS subseason_id, p.play_summary.penalty_type AS penalty_type,
         p.play_summary.infraction_type AS infraction_type,
         CASE p.play_summary.penalty_type WHEN 'Minor' THEN 2 WHEN 'Major' THEN 4 WHEN '1' THEN 2 ELSE 0 END AS pm,
         CAST(TRY_CAST(trim(p.time_interval) AS DOUBLE) AS INTEGER) AS period,
         CAST(1200 * (TRY_CAST(trim(p.time_interval) AS DOUBLE) - 1)
              + (20 - TRY_CAST(trim(p.min) AS DOUBLE)) * 60
              - TRY_CAST(trim(p.sec) AS DOUBLE) AS INTEGER) AS ts,
         p.primary_player_id AS id1,
         CASE p.play_type WHEN 'Faceoff' THEN p.play_summary.loser_id WHEN 'Shot' THEN p.play_summary.goalie_id
              WHEN 'Penalty' THEN p.play_summary.served_by_id WHEN 'Goal' THEN p.play_summary.assist_1_id END AS id2,
         p.play_summary.assist_2_id AS id3,
         [p.play_actions.plus_player_1, p.play_actions.plus_player_2, p.play_actions.plus_player_3,
          p.play_actions.plus_player_4, p.play_actions.plus_player_5, p.play_actions.plus_player_6] AS plus_ids,
         [p.play_actions.minus_player_1, p.play_actions.minus_player_2, p.play_actions.minus_player_3,
          p.play_actions.minus_player_4, p.play_actions.minus_player_5, p.play_actions.minus_player_6] AS minus_ids,
         roster_player
  FROM fp
), names AS (
  SELECT game_id, r.id AS id, arg_min(coalesce(r.first_name, 'NA') || ' ' || coalesce(r.last_name, 'NA'), pos) AS name
  FROM (SELECT game_id, generate_subscripts(roster_player, 1) AS pos, unnest(roster_player) AS r FROM cur)
  WHERE r.id IS NOT NULL AND r.id <> '' GROUP BY game_id, r.id
), onice AS (
  SELECT game_id, source_pos, 'plus' AS kind, generate_subscripts(plus_ids, 1) AS k, unnest(plus_ids) AS id FROM t0
  UNION ALL
  SELECT game_id, source_pos, 'minus' AS kind, generate_subscripts(minus_ids, 1) AS k, unnest(minus_ids) AS id FROM t0
), onice_names AS (
  SELECT o.game_id, o.source_pos,
    list(n.name ORDER BY o.k) FILTER (WHERE o.kind = 'plus') AS plus_names,
    list(n.name ORDER BY o.k) FILTER (WHERE o.kind = 'minus') AS minus_names
  FROM onice o LEFT JOIN names n ON n.game_id = o.game_id AND n.id = o.id
  GROUP BY o.game_id, o.source_pos
), t1 AS (
  SELECT t0.* EXCLUDE (roster_player, plus_ids, minus_ids),
    n1.name AS name1, n2.name AS name2, n3.name AS name3, nh.name AS home_goalie, na.name AS away_goalie,
    oi.plus_names, oi.minus_names
  FROM t0
  LEFT JOIN names n1 ON n1.game_id = t0.game_id AND n1.id = t0.id1
  LEFT JOIN names n2 ON n2.game_id = t0.game_id AND n2.id = t0.id2
  LEFT JOIN names n3 ON n3.game_id = t0.game_id AND n3.id = t0.id3
  LEFT JOIN names nh ON nh.game_id = t0.game_id AND nh.id = t0.hg
  LEFT JOIN names na ON na.game_id = t0.game_id AND na.id = t0.ag
  LEFT JOIN onice_names oi ON oi.game_id = t0.game_id AND oi.source_pos = t0.source_pos
), g AS (
  SELECT game_id, CAST(max(period) * 1200 AS INTEGER) AS game_end FROM t0 GROUP BY game_id
), pen AS (
  SELECT t0.game_id, CASE WHEN team_id = home_id THEN 'home' ELSE 'away' END AS side,
         ts AS s, least(ts + 60 * pm, g.game_end - 1) AS e
  FROM t0 JOIN g USING (game_id)
  WHERE play_type = 'Penalty' AND ts IS NOT NULL AND pm > 0 AND (team_id = home_id OR team_id = away_id)
), cnt AS (
  SELECT t0.game_id, t0.source_pos,
    count(pen.s) FILTER (WHERE pen.side = 'home') AS h, count(pen.s) FILTER (WHERE pen.side = 'away') AS a
  FROM t0 LEFT JOIN pen ON pen.game_id = t0.game_id AND pen.s < t0.ts AND t0.ts <= pen.e
  GROUP BY t0.game_id, t0.source_pos
), seasons AS (
  SELECT t0.game_id, t0.source_pos, ls.season, ls.phase, substr(ls.season, 1, 4) AS season_label
  FROM t0 LEFT JOIN league_seasons ls ON ls.subseason_id = t0.subseason_id
), game_season AS (
  SELECT game_id, arg_min(season_label, source_pos) AS game_season
  FROM seasons WHERE season_label IS NOT NULL GROUP BY game_id
), enriched AS (
  SELECT t1.*, g.game_end, s.season_label, gs.game_season,
    CASE WHEN t1.play_type = 'Penalty' THEN CAST(t1.pm AS VARCHAR) || ' ' || coalesce(t1.infraction_type, 'NA')
         || ' ' || coalesce(t1.penalty_type, 'NA') END AS event_detail,
    CASE WHEN ts IS NULL OR ts >= g.game_end THEN NULL ELSE
      (SELECT CASE WHEN v < 3 THEN 3 ELSE v END FROM
        (SELECT CASE WHEN hg IS NULL THEN NULL WHEN hg = '' THEN 6 - cnt.h ELSE 5 - cnt.h END AS v)) END AS home_skaters,
    CASE WHEN ts IS NULL OR ts >= g.game_end THEN NULL ELSE
      (SELECT CASE WHEN v < 3 THEN 3 ELSE v END FROM
        (SELECT CASE WHEN ag IS NULL THEN NULL WHEN ag = '' THEN 6 - cnt.a ELSE 5 - cnt.a END AS v)) END AS away_skaters
  FROM t1 JOIN g USING (game_id) JOIN cnt USING (game_id, source_pos)
  JOIN seasons s USING (game_id, source_pos) LEFT JOIN game_season gs USING (game_id)
), kept AS (
  SELECT * FROM enriched WHERE play_type IS NOT NULL AND play_type <> ''
)

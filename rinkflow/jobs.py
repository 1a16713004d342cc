"""Jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landed tables as ``<name>.parquet``. Every
job reads the whole tables it needs and expresses its work as one lazy
Spark plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions.columns import count_if, kept_type
from rinkflow.operators import (documents, feed, geometry, players, plays,
                                schedule, strength, teams)
from rinkflow.plans.games import GamePlan
from rinkflow.sources.tables import Tables



def _plan(spark: SparkSession, root: str, only: DataFrame | None = None, **kw) -> GamePlan:
    """The play build over the tables below root; ``only`` holds the game ids to build."""
    return GamePlan(Tables(spark, root, only), **kw)


# ---------------------------------------------------------------- documents

def land_game_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land current documents (by season) and quarantine games without plays.

    Writes to ``out`` (by default a new folder under the session's scratch
    folder) and returns, from what was written, each game's current document,
    its number of versions, play count and team ids.
    """
    from rinkflow.plans.landing import land_documents
    from rinkflow.session import run_folder
    t = Tables(spark, root)
    out = out or run_folder(spark, "land_game_documents")
    land_documents(t.game_docs, t.league_seasons, out)
    return documents.land_summary(spark.read.parquet(f"{out}/current"))


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    """One row per play of every current document, nested fields as columns."""
    return documents.flatten_plays(_plan(spark, root).current_split)


def games_without_plays(spark: SparkSession, root: str) -> DataFrame:
    """Games whose current document has no plays."""
    docs = Tables(spark, root).game_docs
    # Only whether there are plays takes part in choosing the version.
    first = F.when(F.size("plays") > 0, F.array(F.lit(1))).when(F.col("plays").isNotNull(), F.array())
    return documents.games_without_plays(documents.current_documents(
        docs.select("game_id", "doc_id", "landed_at", "game", first.alias("plays"))))


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    """Per game: the two teams with abbreviation, roster id and side."""
    return documents.game_teams(_plan(spark, root).current)


def game_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Per game: dressed players with name, position, status and team."""
    return _plan(spark, root).rosters


def roster_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per player id from the most recently landed listing."""
    return documents.roster_latest(Tables(spark, root).game_docs)


def active_roster(spark: SparkSession, root: str) -> DataFrame:
    """Per season: its active players, each once, with their latest name, position and team."""
    t = Tables(spark, root)
    return documents.active_roster(documents.current_documents(t.game_docs.drop("plays")), t.season_teams)


def document_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per re-landed document: plays added and removed and goals before and after."""
    return documents.document_changes(Tables(spark, root).game_docs)


def numeric_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per game and field: present values that do not read as numbers."""
    return documents.numeric_text_audit(_plan(spark, root).current_split)


# ---------------------------------------------------------------- per play

def season_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Season and phase of every play by its sub-season id."""
    p = plays.with_season(_plan(spark, root).frame, Tables(spark, root).league_seasons)
    return p.select("game_id", "source_pos", "subseason_id", "season", "phase",
                    "season_label")


def team_abbrev_join(spark: SparkSession, root: str) -> DataFrame:
    """Home, away and acting team abbreviations of every play."""
    return _plan(spark, root).frame.select(
        "game_id", "source_pos", "home_team", "away_team", "event_team")


def event_players(spark: SparkSession, root: str) -> DataFrame:
    """Up to three player ids per play by its type."""
    return _plan(spark, root).frame.select(
        "game_id", "source_pos", F.col("play_type").alias("event_type"),
        F.col("event_player_1_id").alias("event_player_1"),
        F.col("event_player_2_id").alias("event_player_2"),
        F.col("event_player_3_id").alias("event_player_3"))


def penalty_minutes_detail(spark: SparkSession, root: str) -> DataFrame:
    """Penalty plays with minutes and the detail text."""
    return plays.penalty_detail(_plan(spark, root).frame)


def game_clock_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed game seconds of every play from period and countdown clock."""
    return _plan(spark, root).frame.select("game_id", "source_pos", "period",
                                           "game_seconds")


def event_order_interval(spark: SparkSession, root: str) -> DataFrame:
    """Event rank and seconds since the previous play."""
    return _plan(spark, root).ordered.select(
        "game_id", "source_pos", "event_seq", "game_seconds", "event_interval")


def running_score(spark: SparkSession, root: str) -> DataFrame:
    """Running goals; a play of unknown team or type makes the score unknown."""
    return _plan(spark, root).ordered.select(
        "game_id", "source_pos", "event_seq", "home_score", "away_score")


def running_score_skip(spark: SparkSession, root: str) -> DataFrame:
    """Running goals counting plays of unknown team or type as no goal."""
    return _plan(spark, root).ordered.select(
        "game_id", "source_pos", "event_seq",
        F.col("home_score_skip").alias("home_score"),
        F.col("away_score_skip").alias("away_score"))


def rink_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Play locations in feet, oriented blocked shots and folded halves."""
    return geometry.rink_coordinates(_plan(spark, root).frame).select(
        "game_id", "source_pos", "x", "y", "x2", "y2", "x1", "y1")


def shot_angle_distance(spark: SparkSession, root: str) -> DataFrame:
    """Angle and distance of every located play from the nearer net."""
    return geometry.with_shot_geometry(_plan(spark, root).frame).select(
        "game_id", "source_pos", "event_angle", "event_distance")


def local_game_date(spark: SparkSession, root: str) -> DataFrame:
    """Local calendar date of each game from record creation times."""
    return plays.local_game_date(_plan(spark, root).ordered)


def name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The 17 player id columns of every play replaced by roster names."""
    return _plan(spark, root).frame.select("game_id", "source_pos",
                                           *plays.NAME_COLUMNS)


def skater_strength(spark: SparkSession, root: str) -> DataFrame:
    """Skaters on ice per side at every play."""
    return _plan(spark, root).with_strength.select(
        "game_id", "source_pos", "home_skaters", "away_skaters")


def skater_strength_release(spark: SparkSession, root: str) -> DataFrame:
    """Skaters on ice where a goal against ends the penalty that caused it."""
    return _plan(spark, root, release_on_goal=True).with_strength.select(
        "game_id", "source_pos", "home_skaters", "away_skaters")


def power_play_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each team had more, fewer or equal skaters per game."""
    return strength.power_play_seconds(_plan(spark, root).ordered)


def pulled_goalie_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays where a side's goalie field is blank, with the score."""
    o = _plan(spark, root).ordered
    side = F.explode(F.array(
        F.when(F.col("home_goalie_id") == "", F.lit("home")),
        F.when(F.col("away_goalie_id") == "", F.lit("away"))))
    rows = o.select("*", side.alias("side")).where(F.col("side").isNotNull())
    return rows.select("game_id", "source_pos", "side", "game_seconds",
                       "play_type", F.col("home_score_skip").alias("home_score"),
                       F.col("away_score_skip").alias("away_score"))


def game_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per game: periods played, last event second, overtime, event count."""
    f = _plan(spark, root).frame
    k = kept_type("play_type")
    g = f.groupBy("game_id").agg(
        F.max(F.when(k, F.col("period"))).alias("_p"),
        F.max((k & F.col("period").isNull()).cast("int")).alias("_bad"),
        F.max(F.when(k, F.col("game_seconds"))).alias("last_second"),
        count_if(k).alias("n_events"))
    periods = F.when(F.col("_bad") == 1, None).otherwise(F.col("_p")).cast("int")
    return g.select("game_id", periods.alias("periods"),
                    F.col("last_second").cast("int").alias("last_second"),
                    (periods > 3).alias("overtime"), "n_events")


def play_by_play(spark: SparkSession, root: str) -> DataFrame:
    """The enriched play-by-play table (43 columns), plays with a type."""
    from rinkflow.plans.pbp import play_by_play as build
    return build(_plan(spark, root))


# ---------------------------------------------------------------- players

def player_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per game, player and team: counts by the acting player."""
    return players.player_event_counts(_plan(spark, root).kept)


def player_primary_assists(spark: SparkSession, root: str) -> DataFrame:
    """Per game, player and team: first assists (role 2)."""
    return players.player_primary_assists(_plan(spark, root).kept)


def player_secondary_assists(spark: SparkSession, root: str) -> DataFrame:
    """Per game, player and team: second assists (role 3)."""
    return players.player_secondary_assists(_plan(spark, root).kept)


def player_faceoff_losses_saves(spark: SparkSession, root: str) -> DataFrame:
    """Per game and player: faceoffs lost and saves, for the player's team."""
    return players.player_faceoff_losses_saves(_plan(spark, root).simple_kept)


def goalie_goals_against(spark: SparkSession, root: str) -> DataFrame:
    """Per game and goalie: goals allowed while in net."""
    return players.goalie_goals_against(_plan(spark, root).simple_kept)


def on_ice_plus(spark: SparkSession, root: str) -> DataFrame:
    """Per game, team and player: on ice for a goal for."""
    return players.on_ice_plus(_plan(spark, root).simple_kept)


def on_ice_minus(spark: SparkSession, root: str) -> DataFrame:
    """Per game, team and player: on ice for a goal against."""
    return players.on_ice_minus(_plan(spark, root).simple_kept)


def player_game_score(spark: SparkSession, root: str) -> DataFrame:
    """Per game, player and team: points, goal share and game score."""
    plan = _plan(spark, root)
    merged = players.merged_roles(plan.kept)
    placed = players.with_positions(merged, players.roster_lookup(plan.current))
    scored = players.derived_metrics(placed)
    return scored.select("game_id", "player", "team", "position", "PTS",
                         "PrPTS", "GF_pct", "GS")


def player_game_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player and game: the 31-column summary (on-ice rows apart)."""
    from rinkflow.plans.summaries import player_game_summary as build
    return build(_plan(spark, root), merge_on_ice=False)


def player_game_merged(spark: SparkSession, root: str) -> DataFrame:
    """Per player and game: the summary with on-ice rows merged in."""
    from rinkflow.plans.summaries import player_game_summary as build
    return build(_plan(spark, root), merge_on_ice=True)


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per season, player, team and position: GP, G, A1, A2."""
    from rinkflow.plans.summaries import player_season_totals as build
    return build(_plan(spark, root))


def player_point_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per season, player, team and position: shares of the team's standings points."""
    from rinkflow.operators.seasons import point_shares
    return point_shares(player_season_totals(spark, root), team_season_standings(spark, root))


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per player id across seasons: games, seasons, goals, assists, PIM."""
    from rinkflow.plans.summaries import player_career_totals as build
    return build(_plan(spark, root))


# ---------------------------------------------------------------- teams

def team_game_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: goals, shots, blocks, faceoffs and periods."""
    return teams.team_game_counts(_plan(spark, root).simple_kept)


def team_game_5v5(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: shots and goals with five skaters a side."""
    return teams.team_game_5v5(_plan(spark, root).kept)


def team_game_special_teams(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: pp/sh goals tested from the home side."""
    return teams.team_game_special_teams(_plan(spark, root).kept)


def team_game_special_teams_own_view(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: pp/sh goals tested from each row's own team."""
    return teams.team_game_special_teams(_plan(spark, root).kept, own_view=True)


def team_game_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: rounded shooting, save and shot-share ratios."""
    return teams.team_game_ratios(_plan(spark, root).kept)


def team_game_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per game, one row per team: the full team-game table."""
    from rinkflow.plans.summaries import team_game_summary as build
    return build(_plan(spark, root))


def team_mirror_check(spark: SparkSession, root: str) -> DataFrame:
    """Games whose home figures for differ from the away figures against."""
    return teams.team_mirror_check(teams.team_game_table(_plan(spark, root).kept))


def _counts_with_season(plan: GamePlan) -> DataFrame:
    counts = teams.team_game_counts(plan.simple_kept, keys=("game_id", "game_season"))
    return counts.withColumnRenamed("game_season", "season")


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: record and goals from the team-game rows."""
    return teams.team_season_standings(_counts_with_season(_plan(spark, root)))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Per season and pair of teams: games and wins of each."""
    return teams.head_to_head(teams.game_results(_plan(spark, root).simple_kept))


def team_rating_iterative(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: rating from goal differential and opponents."""
    from rinkflow.operators.ratings import team_ratings
    return team_ratings(teams.game_results(_plan(spark, root).simple_kept))


# ---------------------------------------------------------------- seasons

def season_scoring_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top ten point scorers of each season."""
    from rinkflow.plans.summaries import player_season_totals as build
    from rinkflow.operators.seasons import scoring_leaders
    return scoring_leaders(build(_plan(spark, root)))


def goalie_season_save_pct(spark: SparkSession, root: str) -> DataFrame:
    """Per season, goalie and team: saves, goals against and save share."""
    from rinkflow.operators.seasons import goalie_save_pct
    return goalie_save_pct(_plan(spark, root))


def faceoff_season_pct(spark: SparkSession, root: str) -> DataFrame:
    """Per season, player and team: faceoffs won, lost and win share."""
    from rinkflow.operators.seasons import faceoff_pct
    return faceoff_pct(_plan(spark, root))


def goals_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per season and period: games, goals, shots and penalties."""
    from rinkflow.operators.seasons import goals_by_period as build
    return build(_plan(spark, root).simple_kept)


def shot_location_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per season: shots and goals in ten-foot cells of the folded half."""
    from rinkflow.operators.seasons import shot_location_grid as build
    return build(geometry.rink_coordinates(_plan(spark, root).simple_kept))


def penalty_infraction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season and normalised infraction: penalties, minutes, majors."""
    from rinkflow.operators.seasons import penalty_infractions
    return penalty_infractions(_plan(spark, root).simple_kept)


def linemate_goal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: pairs of players on ice together for goals."""
    from rinkflow.operators.seasons import linemate_pairs
    return linemate_pairs(_plan(spark, root).simple_kept)


def score_state_shots(spark: SparkSession, root: str) -> DataFrame:
    """Per game and team: shots while leading, tied and trailing."""
    from rinkflow.operators.seasons import score_state_shots as build
    return build(_plan(spark, root).ordered)


def distinct_players_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team id: approximate distinct players and plays."""
    k = _plan(spark, root).simple_kept
    return k.groupBy(F.col("game_season").alias("season"), "team_id").agg(
        F.approx_count_distinct("primary_player_id", 0.01).alias("players"),
        F.count(F.lit(1)).alias("plays"))


def event_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per season: approximate quartiles and 90th percentile of intervals."""
    s = _plan(spark, root).simple.where(F.col("event_interval").isNotNull())
    q = F.percentile_approx("event_interval", [0.25, 0.5, 0.75, 0.9], 10_000)
    g = s.groupBy(F.col("game_season").alias("season")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("season", "n", *[F.col("q")[i].cast("double").alias(n)
                                     for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def expected_goals_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic goal probability of unblocked shots from distance and angle."""
    from rinkflow.operators.models import expected_goals
    return expected_goals(geometry.with_shot_geometry(_plan(spark, root).simple_kept))


def goalie_expected_goals(spark: SparkSession, root: str) -> DataFrame:
    """Per season and goalie: goals allowed against the goals expected from the shots faced."""
    from rinkflow.operators import models
    return models.goalie_expected_goals(expected_goals_model(spark, root), _plan(spark, root).simple_kept,
                                        roster_latest(spark, root))


def win_probability_table(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and goal difference: how often the home team went on to win."""
    return teams.win_probability_table(_plan(spark, root).frame)


def player_share_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Per season, measure, player and team: the share made, and an estimate of the true one."""
    from rinkflow.operators.estimates import player_shares, shrunken_shares
    return shrunken_shares(player_shares(_plan(spark, root).kept))


def team_ratio_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and ratio: its value and how certain it is (95% interval)."""
    from rinkflow.operators.estimates import team_ratio_intervals as build
    return build(_plan(spark, root).kept)


def adjusted_plus_minus(spark: SparkSession, root: str) -> DataFrame:
    """Per season and player: goals on the ice and a rating adjusted for team-mates and opponents."""
    from rinkflow.operators.ratings import adjusted_plus_minus as build
    return build(_plan(spark, root).simple, roster_latest(spark, root))


def goal_play_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Patterns of plays after a faceoff, how frequent they are and the goals that followed."""
    from rinkflow.operators.patterns import faceoff_sequences, goal_patterns
    return goal_patterns(faceoff_sequences(_plan(spark, root).ordered.where(kept_type("play_type"))))


# ---------------------------------------------------------------- schedule

def page_game_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched page: game ids its links point to, with counts."""
    return schedule.page_game_ids(Tables(spark, root).schedule_pages)


def season_schedule_ids(spark: SparkSession, root: str,
                        season: str | None = None) -> DataFrame:
    """Per season: distinct game ids on its team schedule pages."""
    t = Tables(spark, root)
    return schedule.season_schedule_ids(t.schedule_pages, t.league_seasons, season)


def day_schedule_ids(spark: SparkSession, root: str, league_id: str | None = None,
                     year: int | None = None, month: int | None = None,
                     day: int | None = None) -> DataFrame:
    """Per day schedule page: its game ids in page order."""
    return schedule.day_schedule_ids(Tables(spark, root).schedule_pages,
                                     league_id, year, month, day)


def schedule_crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Team schedule URLs for every season team and regular sub-season."""
    t = Tables(spark, root)
    return schedule.schedule_crawl_frontier(t.season_teams, t.league_seasons)


def day_crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Day schedule URLs still to fetch, for every day of every season."""
    t = Tables(spark, root)
    return schedule.day_crawl_frontier(t.league_seasons, t.schedule_pages)


def team_schedules(spark: SparkSession, root: str, season: str | None = None,
                   teams: list[str] | None = None) -> DataFrame:
    """Per season and team: the game ids on the team's own schedule pages."""
    t = Tables(spark, root)
    return schedule.team_schedules(t.schedule_pages, t.season_teams, t.league_seasons, season, teams)


def failed_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Schedule URLs whose latest fetch failed."""
    return schedule.failed_page_fetches(Tables(spark, root).schedule_pages)


def unlanded_scheduled_games(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled game ids without any landed document."""
    t = Tables(spark, root)
    return schedule.unlanded_scheduled_games(t.schedule_pages, t.game_docs)


def document_fetch_list(spark: SparkSession, root: str,
                        season: str | None = None) -> DataFrame:
    """Per season: document URLs to fetch for its unlanded games."""
    t = Tables(spark, root)
    return schedule.document_fetch_list(t.schedule_pages, t.league_seasons,
                                        t.game_docs, season)


# ---------------------------------------------------------------- live feed

def _feed_state(t: Tables) -> DataFrame:
    return feed.play_state(feed.parsed_messages(t.play_feed, distinct=False))


def feed_play_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every feed play, computed in one batch."""
    return feed.play_state_columns(_feed_state(Tables(spark, root)))


def live_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Current score, goals and plays of every game in the feed."""
    return feed.live_scoreboard(feed.parsed_messages(Tables(spark, root).play_feed,
                                                     distinct=False))


def feed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages received more than ten minutes after sending."""
    return feed.feed_late_arrivals(Tables(spark, root).play_feed)


def feed_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day: message count and approximate delay percentiles."""
    return feed.feed_delay_quantiles(Tables(spark, root).play_feed)


def feed_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current plays, shots and goals per game in five-minute windows."""
    return feed.feed_window_counts(_feed_state(Tables(spark, root)))


def feed_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per game: how much the feed repeated itself."""
    return feed.feed_duplicate_report(Tables(spark, root).play_feed)


def feed_document_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Games where the live feed and the current document disagree."""
    t = Tables(spark, root)
    state = _feed_state(t)
    docs = t.game_docs.select("game_id", "doc_id", "landed_at", F.transform("plays", lambda p: F.struct(
        p["play_index"].alias("play_index"), p["play_type"].alias("play_type"))).alias("plays"))
    return feed.feed_document_reconcile(state, documents.current_documents(docs))


# ---------------------------------------------------------------- writing and streaming

def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def feed_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed, keep parsed messages, quarantine the rest.

    Runs the stream to the end of the available input (checkpointed under
    the session's scratch folder) and returns the parsed messages.
    """
    from rinkflow.session import run_folder
    from rinkflow.streaming import feed as stream
    base = run_folder(spark, "feed_parse_quarantine")
    stream.run_parse_quarantine(spark, _source(root, "play_feed"), f"{base}/out",
                                f"{base}/checkpoint")
    return stream.read_parsed(spark, f"{base}/out").select(
        "msg_id", "game_id", "seq", "received_at", *feed.PARSED_FIELDS)


def feed_play_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the current-play table and return it."""
    from rinkflow.session import run_folder
    from rinkflow.streaming import feed as stream
    base = run_folder(spark, "feed_play_state")
    stream.run_play_state(spark, _source(root, "play_feed"), f"{base}/table",
                          f"{base}/checkpoint")
    return feed.play_state_columns(stream.read_play_state(spark, f"{base}/table"))


def live_play_by_play(spark: SparkSession, root: str) -> DataFrame:
    """Enriched play-by-play of the live feed's current plays."""
    from rinkflow.session import run_folder
    from rinkflow.streaming import live
    base = run_folder(spark, "live_play_by_play")
    t = Tables(spark, root)
    live.run_live_pbp(spark, _source(root, "play_feed"), t.game_docs, t.league_seasons,
                      f"{base}/state", f"{base}/pbp", f"{base}/checkpoint")
    return live.read_live_pbp(spark, f"{base}/pbp")


def live_power_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every power play of the live feed with its seconds, shots and goals."""
    from rinkflow.session import run_folder
    from rinkflow.streaming import power_plays
    base = run_folder(spark, "live_power_plays")
    power_plays.run_power_plays(spark, _source(root, "play_feed"), f"{base}/out", f"{base}/checkpoint")
    return power_plays.read_power_plays(spark, f"{base}/out")


def play_table_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge documents into the flat play table below ``out`` batch by batch; final table."""
    from rinkflow.plans.landing import run_merge
    from rinkflow.session import run_folder
    return run_merge(spark, Tables(spark, root).game_docs, out or run_folder(spark, "play_table_merge"))


def season_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write per-season CSV files of plays, team games and player games; list them.

    Files lie below ``out`` (by default a new folder); a rerun replaces what its
    readers see (``plans.landing.latest_folder``).
    """
    from rinkflow.plans import landing, pbp, summaries
    folder, commit = landing.new_version(spark, out, "season_csv_export")
    plan = _plan(spark, root).store(f"{folder}/enriched")
    listed = landing.season_csv_export({
        "play_by_play": pbp.play_by_play(plan),
        "team_games": summaries.team_game_summary(plan),
        "player_games": summaries.player_game_summary(plan),
    }, folder)
    commit()
    return listed


def season_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build all scheduled games of every season and report what became of each.

    Writes play-by-play, player games and team games by season below ``out`` (by
    default a new folder); a rerun replaces the tables for their readers
    (``plans.landing.latest_folder``).
    """
    from rinkflow.plans import landing, pbp, summaries
    t = Tables(spark, root)
    scheduled = schedule.scheduled_games(t.schedule_pages, t.league_seasons).drop("pages")
    folder, commit = landing.new_version(spark, out, "season_build")
    plan = _plan(spark, root, only=scheduled).store(f"{folder}/enriched")
    landing.write_seasons({
        "play_by_play": pbp.play_by_play(plan),
        "player_games": summaries.player_game_summary(plan),
        "team_games": summaries.team_game_summary(plan),
    }, folder)
    commit()
    counts = teams.team_game_counts(plan.simple_kept, ("game_id", "home_team", "away_team"))
    return landing.build_report(scheduled, t.game_docs, counts)


def published_season_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish play-by-play per season and the player-season table as CSV; the latter's lines.

    Files lie below ``out`` (by default a new folder); a rerun replaces them for
    their readers (``plans.landing.latest_folder``).
    """
    from rinkflow.plans import landing, pbp
    from rinkflow.plans.summaries import player_season_totals as totals
    folder, commit = landing.new_version(spark, out, "published_season_files")
    plan = _plan(spark, root).store(f"{folder}/enriched")
    landing.season_csv_export({"play_by_play": pbp.play_by_play(plan)}, folder)
    lines = landing.publish_player_seasons(totals(plan), f"{folder}/player_seasons")
    commit()
    return lines


def season_releases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the season files month by month as documents land; what every release changed.

    Releases lie below ``out`` (by default a new folder), where a later run goes
    on with the months that have come since (``plans.releases``).
    """
    from rinkflow.plans.releases import publish_releases
    from rinkflow.session import run_folder
    t = Tables(spark, root)
    return publish_releases(spark, t.game_docs, t.league_seasons, out or run_folder(spark, "season_releases"))


def standings_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How each landed document changed the standings: the figures of its teams after it.

    The standings lie below ``out`` (by default a new folder), where a later run
    goes on with the documents that have landed since (``plans.standings``).
    """
    from rinkflow.plans.standings import Standings
    from rinkflow.session import run_folder
    t = Tables(spark, root)
    standings = Standings(spark, out or run_folder(spark, "standings_history"))
    standings.apply(t.game_docs, t.league_seasons)
    return standings.history()

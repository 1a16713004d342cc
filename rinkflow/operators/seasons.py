"""Season-level roll-ups over kept plays and per-game player tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions.columns import count_if, div
from rinkflow.operators import players
from rinkflow.sources.schemas import ON_ICE


def scoring_leaders(totals: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` point scorers per season (a top-k report).

    Rank by points, then goals (both descending), then player and team by
    byte order. The rank filter is planned as a per-partition group limit
    before the shuffle.
    """
    pts = F.col("G") + F.col("A1") + F.col("A2")
    df = totals.withColumn("PTS", pts.cast("bigint"))
    w = Window.partitionBy("season").orderBy(
        F.col("PTS").desc(), F.col("G").desc(), F.col("player").asc(),
        F.col("team").asc_nulls_last())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "season", "rank", "player", "team", "GP", "G", "A1", "A2", "PTS")


def goalie_save_pct(plan) -> DataFrame:
    """Per season, goalie and team: games, saves, goals against, save share.

    Per game a name's goals-against row and its saves row (same name and
    team) are matched, a missing side counting 0; only names that appear as
    a goalie somewhere are kept. Both rows come from one pass of per-play
    credits; the goalie-name test depends on the name alone, so it is applied
    after the season roll-up, on the small result.
    """
    credits = players.role_credits(plan.kept, ("game_id", "game_season"))
    ga_row = F.col("GA_row") == 1
    role = F.col("role")
    per = credits.groupBy("game_id", "game_season", "player", "team").agg(
        F.max((role == players.GOALIE).cast("int")).alias("GA_row"),
        F.max((role == players.COUNTERPART).cast("int")).alias("SV_row"),
        players.credit_sum("SV"), players.credit_sum("GA"))
    per = per.where(ga_row | (F.col("SV_row") == 1))
    g = per.groupBy(F.col("game_season").alias("season"), F.col("player").alias("goalie"),
                    "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.max("GA_row").alias("_goalie"),
        F.coalesce(F.sum("SV"), F.lit(0)).cast("bigint").alias("SV"),
        F.coalesce(F.sum("GA"), F.lit(0)).cast("bigint").alias("GA"))
    named = F.max("_goalie").over(Window.partitionBy("goalie"))
    g = g.withColumn("_named", named).where(F.col("_named") == 1).drop("_goalie", "_named")
    return g.withColumn("save_pct", div(F.col("SV"), F.col("SV") + F.col("GA")))


def faceoff_pct(plan) -> DataFrame:
    """Per season, player and team: faceoffs won and lost and win share."""
    credits = players.role_credits(plan.kept, ("game_id", "game_season"))
    g = credits.groupBy(F.col("game_season").alias("season"), "player", "team").agg(
        players.credit_sum("FOW"), players.credit_sum("FOL"))
    g = g.where(F.col("FOW") + F.col("FOL") > 0)
    return g.withColumn("win_pct", div(F.col("FOW"), F.col("FOW") + F.col("FOL")))


def goals_by_period(kept: DataFrame) -> DataFrame:
    """Per season and period: games, goals, shots and penalties."""
    rows = kept.where(F.col("period").isNotNull() & F.col("game_season").isNotNull())
    return rows.groupBy(F.col("game_season").alias("season"), "period").agg(
        F.count_distinct("game_id").alias("games"),
        count_if(F.col("play_type") == "Goal").alias("goals"),
        count_if(F.col("play_type") == "Shot").alias("shots"),
        count_if(F.col("play_type") == "Penalty").alias("penalties"))


def shot_location_grid(located: DataFrame, cell_feet: int = 10) -> DataFrame:
    """Per season: shot and goal counts in square cells of the folded half."""
    rows = located.where(F.col("play_type").isin("Shot", "Goal")
                         & F.col("x1").isNotNull() & F.col("y1").isNotNull()
                         & F.col("game_season").isNotNull())
    g = rows.groupBy(F.col("game_season").alias("season"),
                     F.floor(F.col("x1") / cell_feet).cast("int").alias("x_bin"),
                     F.floor(F.col("y1") / cell_feet).cast("int").alias("y_bin")).agg(
        count_if(F.col("play_type") == "Shot").alias("shots"),
        count_if(F.col("play_type") == "Goal").alias("goals"))
    return g.withColumn("goal_share", div(F.col("goals"), F.col("shots") + F.col("goals")))


def normalised_infraction(c) -> F.Column:
    """Trimmed, inner white space collapsed, lower case; else 'unknown'."""
    t = F.regexp_replace(F.regexp_replace(F.col(c), r"(?U)\s+", " "), r"^ | $", "")
    t = F.lower(t)
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def penalty_infractions(kept: DataFrame) -> DataFrame:
    """Per season and infraction: penalties, minutes and majors."""
    pen = kept.where(F.col("play_type") == "Penalty")
    return pen.groupBy(F.col("game_season").alias("season"),
                       normalised_infraction("infraction_type").alias("infraction")).agg(
        F.count(F.lit(1)).alias("penalties"),
        F.sum("penalty_minutes").cast("bigint").alias("minutes"),
        count_if(F.col("penalty_type") == "Major").alias("majors"))


def linemate_pairs(kept: DataFrame) -> DataFrame:
    """Per season and team: unordered pairs of players on ice for a goal.

    A goal has at most six plus players, so each goal yields at most 15
    pairs; pairs are built inside the row with array functions.
    """
    goals = kept.where((F.col("play_type") == "Goal") & F.col("event_team").isNotNull())
    names = F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.col(c) for c in ON_ICE if c.startswith("plus")]),
        lambda x: x.isNotNull())))
    g = goals.select(F.col("game_season").alias("season"),
                     F.col("event_team").alias("team"), names.alias("names"))
    n = F.size("names")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.slice("names", i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.try_element_at("names", i).alias("a"),
                                                 b.alias("b")))))
    pairs = F.filter(pairs, lambda p: p["a"] < p["b"])
    ex = g.select("season", "team", F.explode(pairs).alias("p"))
    return ex.groupBy("season", "team", F.col("p.a").alias("player_a"),
                      F.col("p.b").alias("player_b")).agg(
        F.count(F.lit(1)).alias("goals"))


def score_state_shots(ordered: DataFrame) -> DataFrame:
    """Per game and team: shots while leading, tied and trailing.

    The state of a play is the score just before it in event order, so a
    goal does not change its own state.
    """
    is_goal = F.col("play_type") == "Goal"
    hg = F.coalesce(is_goal & (F.col("team_id") == F.col("home_team_id")), F.lit(False)).cast("int")
    ag = F.coalesce(is_goal & (F.col("team_id") == F.col("away_team_id")), F.lit(False)).cast("int")
    home_before = F.col("home_score_skip") - hg
    away_before = F.col("away_score_skip") - ag
    side_diff = (F.when(F.col("team_id") == F.col("home_team_id"), home_before - away_before)
                 .when(F.col("team_id") == F.col("away_team_id"), away_before - home_before))
    shots = ordered.where(F.col("play_type").isin("Shot", "Goal")).select(
        "game_id", "team_id", side_diff.alias("d")).where(F.col("d").isNotNull())
    return shots.groupBy("game_id", "team_id").agg(
        count_if(F.col("d") > 0).alias("shots_leading"),
        count_if(F.col("d") == 0).alias("shots_tied"),
        count_if(F.col("d") < 0).alias("shots_trailing"))


# What one game played weighs in a team's defence, by position.
DEFENCE_WEIGHTS = {"F": 1.0, "D": 2.0, "G": 6.0}


def point_shares(totals: DataFrame, standings: DataFrame) -> DataFrame:
    """Share out each team's standings points (two a win, one a tie) among its players.

    A team's points split into offence and defence by how its goals for and
    against compare with the season's average team. Offensive points go to
    players by goals and half their assists, defensive ones by games played,
    weighted by position. The shares of a team's players add up to its points; a
    team whose goals have no known scorer shares its offence by games played.
    """
    season = Window.partitionBy("season")
    attack = F.try_divide(F.col("GF") / F.col("GP"), F.sum("GF").over(season) / F.sum("GP").over(season))
    leaks = F.try_divide(F.col("GA") / F.col("GP"), F.sum("GA").over(season) / F.sum("GP").over(season))
    # Goals kept out count like goals scored: an average team splits evenly.
    defence = F.greatest(2 - F.coalesce(leaks, F.lit(1.0)), F.lit(0.1))
    attack = F.greatest(F.coalesce(attack, F.lit(1.0)), F.lit(0.1))
    teams = standings.select("season", "team", (2 * F.col("W") + F.col("T")).alias("_points"),
                             (attack / (attack + defence)).alias("_attack"))
    team = Window.partitionBy("season", "team")
    created = F.col("G") + (F.col("A1") + F.col("A2")) / 2
    guarded = F.col("GP") * F.coalesce(*[F.when(F.col("position") == p, w) for p, w in DEFENCE_WEIGHTS.items()],
                                       F.lit(1.0))
    offensive = F.col("_points") * F.col("_attack") * F.coalesce(
        F.try_divide(created, F.sum(created).over(team)), F.col("GP") / F.sum("GP").over(team))
    defensive = F.col("_points") * (1 - F.col("_attack")) * guarded / F.sum(guarded).over(team)
    return totals.join(teams, ["season", "team"]).select(
        "season", "player", "team", "position", "GP", "G", "A1", "A2",
        offensive.alias("OPS"), defensive.alias("DPS"), (offensive + defensive).alias("PS"))

"""Skaters on ice from penalty windows: a sweep line per game.

A penalty for a side at second ``s`` of ``m`` minutes covers the seconds
``s < t <= min(s + 60m, end - 1)``, where ``end`` is 1200 times the game's
last period. Instead of a per-second grid, every penalty becomes two delta
rows (-1 at ``s``, +1 at its last covered second) merged into the plays of
the same game; a running sum over ``(t, kind)`` with plays before deltas at
equal ``t`` gives the number of open windows at each play. The sweep is
O(n log n) per game and uses the same ``game_id`` partitioning as the event
order windows, so no extra exchange is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.operators.plays import event_window

FULL_STRENGTH = 5
STRENGTH_FLOOR = 3


def _penalty_side(side: str) -> Column:
    return ((F.col("play_type") == "Penalty")
            & (F.col("team_id") == F.col(f"{side}_team_id"))
            & F.col("game_seconds").isNotNull()
            & (F.col("penalty_minutes") > 0))


def _goal_against(side: str) -> Column:
    other = "away" if side == "home" else "home"
    return ((F.col("play_type") == "Goal")
            & (F.col("team_id") == F.col(f"{other}_team_id")))


def penalty_windows(ordered: DataFrame, release_on_goal: bool = False) -> DataFrame:
    """Add ``home_pen_end`` / ``away_pen_end``: last covered second.

    Null on rows that are not a penalty for that side, or whose window is
    empty. With ``release_on_goal`` a goal against the penalised side that is
    the side's next state change (own penalty or goal by the other team) and
    falls inside the window ends it at the goal's second.
    """
    cols = {}
    for side in ("home", "away"):
        is_pen = F.coalesce(_penalty_side(side), F.lit(False))
        s = F.col("game_seconds")
        full = s + 60 * F.col("penalty_minutes")
        stop = full
        if release_on_goal:
            own_pen = ((F.col("play_type") == "Penalty")
                       & (F.col("team_id") == F.col(f"{side}_team_id")))
            change = F.coalesce(own_pen | _goal_against(side), F.lit(False))
            after = event_window().rowsBetween(1, Window.unboundedFollowing)
            nxt = F.first(F.when(change, F.struct(
                F.col("play_type").alias("type"),
                F.col("game_seconds").alias("t"))), ignorenulls=True).over(after)
            released = ((nxt["type"] == "Goal") & (nxt["t"] > s) & (nxt["t"] <= full))
            stop = F.when(F.coalesce(released, F.lit(False)), nxt["t"]).otherwise(full)
        last = F.least(stop, F.col("clock_end") - 1)
        cols[f"{side}_pen_end"] = F.when(is_pen & (last > s), last)
    return ordered.withColumns(cols)


def sweep_counts(windows: DataFrame) -> DataFrame:
    """Open windows per side at each play: ``home_open`` / ``away_open``.

    Rows are exploded into the play itself (kind 0) plus, for a penalty, a
    start delta at ``s`` and an end delta at its last covered second
    (kind 1). The running sum at a play counts deltas strictly before it.
    """
    s = F.col("game_seconds")
    entry = lambda t, k, h, a: F.struct(t.alias("t"), F.lit(k).alias("k"),
                                       F.lit(h).alias("h"), F.lit(a).alias("a"))
    items = F.array(entry(s, 0, 0, 0))
    items = F.when(F.col("home_pen_end").isNotNull(), F.concat(
        items, F.array(entry(s, 1, 1, 0), entry(F.col("home_pen_end"), 1, -1, 0)))
    ).otherwise(items)
    items = F.when(F.col("away_pen_end").isNotNull(), F.concat(
        items, F.array(entry(s, 1, 0, 1), entry(F.col("away_pen_end"), 1, 0, -1)))
    ).otherwise(items)
    ex = windows.select("*", F.explode(items).alias("_d"))
    w = (Window.partitionBy("game_id")
         .orderBy(F.col("_d.t").asc_nulls_last(), F.col("_d.k"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ex = ex.select("*", F.sum("_d.h").over(w).alias("home_open"),
                   F.sum("_d.a").over(w).alias("away_open"))
    return ex.where(F.col("_d.k") == 0).drop("_d")


def _skaters(open_col: str, goalie: Column | None) -> Column:
    n = FULL_STRENGTH - F.col(open_col)
    if goalie is not None:
        n = (F.when(goalie.isNull(), None)
             .when(goalie == "", n + 1).otherwise(n))
    n = F.when(n < STRENGTH_FLOOR, STRENGTH_FLOOR).otherwise(n)
    t = F.col("game_seconds")
    return F.when(t.isNull() | (t >= F.col("clock_end")), None).otherwise(n).cast("int")


def skater_strength(ordered: DataFrame, release_on_goal: bool = False,
                    goalies: bool = True) -> DataFrame:
    """Add ``home_skaters`` / ``away_skaters`` to every play.

    5 minus the side's open penalty windows; a blank goalie id adds one, a
    null goalie id makes the count null; values below 3 become 3; plays with
    null time or at/after the clock end get null.
    """
    counted = sweep_counts(penalty_windows(ordered, release_on_goal))
    hg = F.col("home_goalie_id") if goalies else None
    ag = F.col("away_goalie_id") if goalies else None
    return counted.withColumns({
        "home_skaters": _skaters("home_open", hg),
        "away_skaters": _skaters("away_open", ag),
    }).drop("home_open", "away_open", "home_pen_end", "away_pen_end")


def power_play_seconds(ordered: DataFrame) -> DataFrame:
    """Per game and team: seconds with more, fewer and equal skaters.

    Seconds ``1 .. end-1`` are split into segments between consecutive
    change points of either side's penalty count, so the work grows with the
    number of penalties, not with the length of the game.
    """
    w = penalty_windows(ordered).where(F.col("clock_end").isNotNull())
    s = F.col("game_seconds")
    pt = lambda t, h, a: F.struct(t.alias("c"), F.lit(h).alias("h"), F.lit(a).alias("a"))
    # The game's first play in event order also marks second 1, so games
    # without penalties get their segment from the same single pass.
    points = w.select("game_id", "home_team_id", "away_team_id", "clock_end", F.explode(F.array(
        F.when(F.col("event_seq") == 1, pt(F.lit(1), 0, 0)),
        F.when(F.col("home_pen_end").isNotNull(), pt(s + 1, 1, 0)),
        F.when(F.col("home_pen_end").isNotNull(), pt(F.col("home_pen_end") + 1, -1, 0)),
        F.when(F.col("away_pen_end").isNotNull(), pt(s + 1, 0, 1)),
        F.when(F.col("away_pen_end").isNotNull(), pt(F.col("away_pen_end") + 1, 0, -1)),
    )).alias("d")).where(F.col("d").isNotNull())
    points = points.groupBy("game_id", "home_team_id", "away_team_id", "clock_end",
                            F.col("d.c").alias("c")).agg(
        F.sum("d.h").alias("h"), F.sum("d.a").alias("a"))
    order = Window.partitionBy("game_id").orderBy("c")
    seg = points.select(
        "game_id", "home_team_id", "away_team_id", "clock_end", "c",
        F.sum("h").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("ho"),
        F.sum("a").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("ao"),
        F.lead("c").over(order).alias("nxt"))
    top = F.col("clock_end")
    length = F.greatest(F.least(F.coalesce("nxt", top), top)
                        - F.greatest(F.col("c"), F.lit(1)), F.lit(0))
    hn = F.greatest(FULL_STRENGTH - F.col("ho"), F.lit(STRENGTH_FLOOR))
    an = F.greatest(FULL_STRENGTH - F.col("ao"), F.lit(STRENGTH_FLOOR))
    per = seg.groupBy("game_id", "home_team_id", "away_team_id", "clock_end").agg(
        F.sum(F.when(hn > an, length).otherwise(0)).alias("home_more"),
        F.sum(F.when(hn < an, length).otherwise(0)).alias("home_fewer"))
    total = F.col("clock_end") - 1
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_more").alias("pp"),
                 F.col("home_fewer").alias("sh")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_fewer").alias("pp"),
                 F.col("home_more").alias("sh")))
    both = per.select("game_id", total.alias("_t"), F.explode(sides).alias("r"))
    return both.select(
        "game_id", F.col("r.team_id").alias("team_id"),
        F.col("r.pp").cast("int").alias("seconds_pp"),
        F.col("r.sh").cast("int").alias("seconds_short"),
        (F.col("_t") - F.col("r.pp") - F.col("r.sh")).cast("int").alias("seconds_even"))

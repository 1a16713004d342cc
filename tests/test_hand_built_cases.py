"""More small hand-built games: clock edges, orientation, roll-up quirks, links.

Every id, name, time and page here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rinkflow.functions.columns import round2
from rinkflow.operators import geometry, schedule
from rinkflow.plans import summaries
from rinkflow.plans.games import GamePlan
from rinkflow.plans.pbp import play_by_play
from tests.games import AWAY, HOME, FrameTables, doc, play


def _plan(spark, plays, **kw):
    return GamePlan(FrameTables(spark, [doc(plays, **kw)]))


def _by_pos(df, *cols):
    return {r.source_pos: tuple(r[c] for c in cols) for r in df.collect()}


def test_penalty_near_the_end_and_the_last_second(spark):
    plays = [play(3590, "Penalty", HOME, penalty="Minor"), play(3599, "Shot", AWAY),
             play(3600, "Shot", AWAY, period=3)]
    got = _by_pos(_plan(spark, plays).with_strength, "home_skaters", "away_skaters")
    assert got[1] == (4, 5)
    assert got[2] == (None, None)


def test_zero_length_penalty_and_no_state_changes(spark):
    plays = [play(100, "Penalty", HOME, penalty="Misconduct"), play(101, "Shot", AWAY),
             play(200, "Shot", HOME)]
    got = _by_pos(_plan(spark, plays).with_strength, "home_skaters", "away_skaters")
    assert set(got.values()) == {(5, 5)}


def test_shot_sorts_before_a_faceoff_at_the_same_second(spark):
    plays = [play(50, "Faceoff"), play(50, "Shot", AWAY), play(50, "Hit"), play(20, "Hit")]
    got = _by_pos(_plan(spark, plays).ordered, "event_seq", "event_interval")
    assert got[3] == (1, 0)
    assert got[1] == (2, 30)
    assert got[0] == (3, 0) and got[2] == (4, 0)


def test_blank_type_counts_for_order_then_is_dropped(spark):
    plays = [play(10, "Goal", HOME), play(20, ""), play(35, "Shot", AWAY)]
    rows = play_by_play(_plan(spark, plays)).orderBy("game_seconds").collect()
    assert [r.event_type for r in rows] == ["Goal", "Shot"]
    assert rows[1].event_interval == 15
    assert (rows[1].home_score, rows[1].away_score) == (1, 0)


def test_only_blocked_shots_are_flipped(spark):
    plays = [play(10, "Shot", HOME, x="80", y="20"), play(20, "BlockedShot", HOME, x="20", y="20")]
    got = _by_pos(geometry.rink_coordinates(_plan(spark, plays).frame), "x", "x2", "x1")
    x_shot = 80 * 1.98 - 99
    x_block = 20 * 1.98 - 99
    assert got[0] == (x_shot, x_shot, x_shot)
    assert got[1][0] == x_block and got[1][1] == -x_block


def test_shots_are_oriented_when_asked(spark):
    plays = [play(10, "Shot", HOME, x="80", y="20"), play(20, "Goal", AWAY, x="20", y="20"),
             play(30, "BlockedShot", HOME, x="20", y="20")]
    frame = _plan(spark, plays).frame
    got = _by_pos(geometry.rink_coordinates(frame, orient_shots=True), "x", "x2")
    assert all(x2 == -x for x, x2 in got.values())
    kept = _by_pos(geometry.rink_coordinates(frame), "x", "x2")
    assert kept[0][1] == kept[0][0] and kept[1][1] == kept[1][0]


def test_angle_at_the_goal_line(spark):
    rows = spark.createDataFrame([(89.0, 10.0), (-89.0, 0.0), (60.0, 0.0)], "x double, y double")
    got = rows.select(geometry.shot_angle(F.col("x"), F.col("y")).alias("a")).collect()
    assert [r.a for r in got] == [90.0, None, 0.0]


def test_ratio_rounding_keeps_the_double_ties(spark):
    # Halves go to even on the double: 4/32, 21/40 and 25/40 are exact ties,
    # 23/40 is just below 0.575 as a double.
    df = spark.createDataFrame([(4, 32), (21, 40), (25, 40), (23, 40)], "a int, b int")
    got = [r.r for r in df.select(round2(F.col("a") / F.col("b")).alias("r")).collect()]
    assert got == [0.12, 0.52, 0.62, 0.57]


def test_on_ice_rows_stay_apart_unless_merged(spark):
    plays = [play(10, "Goal", HOME, player="p1", plus=["p1", "p2"], minus=["g2"]),
             play(3500, "Faceoff", period=3)]
    plan = _plan(spark, plays)
    apart = summaries.player_game_summary(plan).where("Player = 'Ann One'").collect()
    merged = summaries.player_game_summary(plan, merge_on_ice=True) \
        .where("Player = 'Ann One'").collect()
    assert sorted((r.G, r.eGF) for r in apart) == [(0, 1), (1, 0)]
    assert [(r.G, r.eGF) for r in merged] == [(1, 1)]


def test_four_on_four_goal_is_both_power_play_and_short_handed(spark):
    plays = [play(100, "Penalty", HOME, penalty="Minor"),
             play(100, "Penalty", AWAY, penalty="Minor"),
             play(150, "Goal", HOME, player="p1"), play(3500, "Faceoff", period=3)]
    rows = summaries.player_game_summary(_plan(spark, plays)).where(
        "Player = 'Ann One' AND G = 1").collect()
    assert [(r.PPG, r.SHG) for r in rows] == [(1, 1)]


def test_null_skaters_make_only_that_sides_five_on_five_unknown(spark):
    plays = [play(10, "Shot", HOME, home_goalie=None), play(20, "Shot", AWAY),
             play(3500, "Faceoff", period=3)]
    rows = {r.side: r for r in summaries.team_game_summary(_plan(spark, plays))
            .select("Team", "SF_5v5", "SA_5v5",
                    F.when(F.col("Team") == "HOM", "home").otherwise("away").alias("side"))
            .collect()}
    assert rows["home"].SF_5v5 is None and rows["home"].SA_5v5 == 1
    assert rows["away"].SF_5v5 == 1 and rows["away"].SA_5v5 is None


def test_unknown_id_has_no_name(spark):
    plays = [play(10, "Shot", HOME, player="nobody")]
    assert _plan(spark, plays).frame.first().event_player_1 is None


def test_local_date_by_zone_of_the_home_team(spark):
    plays = [play(10, "Shot", HOME, epoch=1509854400)]
    central = _plan(spark, plays, home_abbrev="VAL").ordered.first().game_date
    eastern = _plan(spark, plays).ordered.first().game_date
    assert (central, eastern) == (dt.date(2017, 11, 4), dt.date(2017, 11, 5))


def test_overtime_clock(spark):
    plays = [play(4500, "Shot", HOME, period=4)]
    row = _plan(spark, plays).ordered.first()
    assert (row.period, row.game_seconds, row.clock_end) == (4, 4500, 4800)


def test_only_eight_digit_ids_between_slash_and_query(spark):
    html = ('<a href="/game/show/10000077?subseason=1">a</a>'
            '<a href="/game/show/123456789?subseason=1">b</a>'
            '<a href="/game/show/12345678/x">c</a>')
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.game_id, r.n) for r in schedule.page_game_ids(pages).collect()]
    assert got == [("10000077", 1)]


def test_period_length_and_penalty_lengths_are_parameters(spark):
    # Fifteen-minute periods: 10:00 left in the second period is second 1200.
    shot = dict(play(0, "Shot", AWAY), min="10", sec="0", time_interval="2")
    pen = dict(play(0, "Penalty", HOME, penalty="Minor"), min="11", sec="0", time_interval="2")
    late = dict(play(0, "Shot", AWAY), min="8", sec="30", time_interval="2")
    plan = GamePlan(FrameTables(spark, [doc([pen, shot, late])]), period_seconds=900,
                    penalty_minutes={"Minor": 3})
    got = _by_pos(plan.with_strength, "game_seconds", "clock_end", "home_skaters")
    assert got[0] == (1140, 1800, 5)
    assert got[1] == (1200, 1800, 4)
    assert got[2] == (1290, 1800, 4)     # inside 1140 < t <= 1140 + 180


def test_team_counts_can_skip_unknown_teams(spark):
    from rinkflow.operators import teams
    plays = [play(10, "Shot", HOME), play(20, "Shot", None), play(3500, "Faceoff", period=3)]
    kept = _plan(spark, plays).kept
    strict = {r.side: r.SF for r in teams.team_game_counts(kept).collect()}
    loose = {r.side: r.SF for r in teams.team_game_counts(kept, strict=False).collect()}
    assert strict == {"home": None, "away": None}
    assert loose == {"home": 1, "away": 0}

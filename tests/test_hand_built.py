"""Small games, documents and feed messages built by hand.

Every id, name, time and payload here is made up for the tests, including
the truncated payload that stands for a corrupted feed message.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from rinkflow.operators import strength
from rinkflow.plans.games import GamePlan
from rinkflow.plans.landing import PlayTable
from rinkflow.sources.schemas import PLAY_FEED
from tests.games import AWAY, HOME, FrameTables, doc, docs_frame, play

UTC = dt.timezone.utc


def _skaters(spark, plays, release=False):
    plan = GamePlan(FrameTables(spark, [doc(plays)]), release_on_goal=release)
    rows = plan.with_strength.select("source_pos", "home_skaters", "away_skaters").collect()
    return {r.source_pos: (r.home_skaters, r.away_skaters) for r in rows}


def test_penalty_window_is_open_after_the_call_and_closed_at_its_end(spark):
    plays = [
        play(10, "Faceoff"),
        play(100, "Penalty", HOME, penalty="Minor"),
        play(100, "Shot", AWAY),          # same second as the call: not yet short
        play(101, "Shot", AWAY),
        play(220, "Shot", AWAY),          # last covered second (100 + 120)
        play(221, "Shot", AWAY),
        play(3500, "Faceoff", period=3),
    ]
    got = _skaters(spark, plays)
    assert got[1] == (5, 5) and got[2] == (5, 5)
    assert got[3] == (4, 5) and got[4] == (4, 5)
    assert got[5] == (5, 5)


def test_goal_against_ends_the_penalty_only_when_asked(spark):
    plays = [
        play(100, "Penalty", HOME, penalty="Minor"),
        play(150, "Goal", AWAY),
        play(151, "Shot", AWAY),
        play(3500, "Faceoff", period=3),
    ]
    assert _skaters(spark, plays)[2] == (4, 5)
    assert _skaters(spark, plays, release=True)[2] == (5, 5)


def test_pulled_goalie_floor_and_unknown_goalie(spark):
    plays = [
        play(100, "Penalty", HOME, penalty="Minor"),
        play(101, "Penalty", HOME, penalty="Minor"),
        play(102, "Penalty", HOME, penalty="Major"),
        play(103, "Shot", AWAY),                        # 5 - 3 = 2, floor 3
        play(104, "Shot", HOME, away_goalie=""),        # pulled: 5 + 1 = 6
        play(105, "Shot", HOME, away_goalie=None),      # unknown goalie
        play(3500, "Faceoff", period=3),
    ]
    got = _skaters(spark, plays)
    assert got[3] == (3, 5)
    assert got[4] == (3, 6)
    assert got[5] == (3, None)


def test_power_play_seconds_split_the_game(spark):
    plays = [play(100, "Penalty", AWAY, penalty="Minor"), play(3500, "Faceoff", period=3)]
    plan = GamePlan(FrameTables(spark, [doc(plays)]))
    rows = {r.team_id: r for r in strength.power_play_seconds(plan.ordered).collect()}
    assert rows[HOME].seconds_pp == 120 and rows[HOME].seconds_short == 0
    assert rows[AWAY].seconds_short == 120
    assert rows[HOME].seconds_even == 3600 - 1 - 120


def test_running_score_strict_and_skipping(spark):
    plays = [play(10, "Goal", HOME), play(20, "Goal", None), play(30, "Goal", AWAY)]
    plan = GamePlan(FrameTables(spark, [doc(plays)]))
    rows = {r.source_pos: r for r in plan.ordered.collect()}
    assert (rows[0].home_score, rows[0].away_score) == (1, 0)
    assert rows[1].home_score is None and rows[2].home_score is None
    assert (rows[2].home_score_skip, rows[2].away_score_skip) == (1, 1)


def test_duplicate_roster_ids_take_the_first_listing_name(spark):
    plan = GamePlan(FrameTables(spark, [doc([play(10, "Shot", HOME, player="p1")])]))
    row = plan.frame.select("event_player_1").first()
    assert row.event_player_1 == "Ann One"


# ---------------------------------------------------------------- play table merge

def _version(spark, game_id, doc_id, day, n):
    plays = [play(10 * (i + 1), "Shot", index=str(i)) for i in range(n)] if n else []
    return doc(plays, game_id=game_id, doc_id=doc_id, landed=dt.datetime(2018, 1, day, tzinfo=UTC))


def _table(df):
    return sorted((r.game_id, r.source_pos, r.doc_id) for r in df.collect())


def test_merge_replaces_a_game_with_its_newer_version(spark):
    a1 = _version(spark, "10000001", 1, 1, 3)
    b1 = _version(spark, "10000002", 2, 1, 1)
    a2 = _version(spark, "10000001", 3, 5, 2)
    table = PlayTable(spark, tempfile.mkdtemp(prefix="plays-") + "/table")
    table.apply(docs_frame(spark, [a1, b1]))
    assert _table(table.plays()) == [("10000001", 0, 1), ("10000001", 1, 1), ("10000001", 2, 1),
                                     ("10000002", 0, 2)]
    for batch in ([a2], [a1], [a2], [a1, b1, a2]):  # older and repeated batches change nothing
        table.apply(docs_frame(spark, batch))
        assert _table(table.plays()) == [("10000001", 0, 3), ("10000001", 1, 3), ("10000002", 0, 2)]


def test_merge_remembers_a_newer_version_without_plays(spark):
    a1 = _version(spark, "10000001", 1, 1, 2)
    empty = _version(spark, "10000001", 2, 3, 0)
    table = PlayTable(spark, tempfile.mkdtemp(prefix="plays-") + "/table")
    for batch in (a1, empty, a1):
        table.apply(docs_frame(spark, [batch]))
    assert _table(table.plays()) == []


# ---------------------------------------------------------------- feed streams

def _msg(msg_id, play_index, ptype, revision=1, minute=0, payload=None):
    sent = dt.datetime(2018, 1, 1, 20, minute, tzinfo=UTC)
    body = payload if payload is not None else json.dumps({
        "play_index": play_index, "play_type": ptype, "team_id": HOME,
        "primary_player_id": "p1", "revision": revision, "extra": {"unknown": 1}})
    return (msg_id, "10000001", int(play_index or 0), sent, sent + dt.timedelta(seconds=5), body)


def _write(spark, folder, rows, name):
    spark.createDataFrame(rows, PLAY_FEED).coalesce(1).write.parquet(f"{folder}/{name}")


# ---------------------------------------------------------------- live play-by-play

def _feed_rows(plays, start_id, revision=1):
    rows = []
    sent = dt.datetime(2018, 1, 1, 20, 0, tzinfo=UTC)
    for i, p in enumerate(plays):
        body = dict(p, game_id="10000001", revision=revision, description="made up")
        rows.append((start_id + i, "10000001", i, sent, sent + dt.timedelta(seconds=i),
                     json.dumps(body)))
    return rows


def test_document_changes_pairs_equal_plays(spark):
    from rinkflow.operators.documents import document_changes
    shot, goal, hit = play(10, "Shot"), play(20, "Goal"), play(30, "Hit")
    day = lambda d: dt.datetime(2018, 1, d, tzinfo=dt.timezone.utc)
    landed = [doc([shot, shot, hit], doc_id=5, landed=day(1)), doc([hit, goal, shot], doc_id=3, landed=day(2)),
              doc(None, doc_id=8, landed=day(3)), doc([], doc_id=9, landed=day(4)),
              doc([shot], game_id="10000002", doc_id=1)]
    rows = document_changes(docs_frame(spark, landed)).orderBy("landed_at").collect()
    assert [(r.doc_id, r.prev_doc_id, r.plays_added, r.plays_removed, r.goals_before, r.goals_after)
            for r in rows] == [(3, 5, 1, 1, 0, 1), (8, 3, 0, 3, 1, 0), (9, 8, 0, 0, 0, 0)]

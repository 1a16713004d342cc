"""Property checks: the penalty sweep against a per-second count, and plan shape.

The games are random but made up for the tests; the sweep result must equal
counting, second by second, the penalties whose window covers each play.
"""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rinkflow import jobs
from rinkflow.plans.games import GamePlan
from tests.games import AWAY, HOME, FrameTables, doc, play

penalties = st.lists(st.tuples(st.integers(0, 3599), st.sampled_from([HOME, AWAY]),
                               st.sampled_from(["Minor", "Major", "1", "Misconduct", None])),
                     max_size=8)
shots = st.lists(st.tuples(st.integers(0, 3599), st.sampled_from([HOME, AWAY])),
                 min_size=1, max_size=12)


def _dense(pens, t, side, end):
    minutes = {"Minor": 2, "Major": 4, "1": 2}
    n = sum(1 for s, team, kind in pens
            if team == side and minutes.get(kind, 0) > 0
            and s < t <= min(s + 60 * minutes[kind], end - 1))
    return max(5 - n, 3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pens=penalties, shot_rows=shots)
def test_sweep_equals_per_second_count(spark, pens, shot_rows):
    plays = [play(s, "Penalty", team, penalty=kind) for s, team, kind in pens]
    plays += [play(s, "Shot", team) for s, team in shot_rows]
    plays.append(play(3599, "Faceoff", period=3))
    plan = GamePlan(FrameTables(spark, [doc(plays)]))
    end = 3600
    for r in plan.with_strength.select("source_pos", "game_seconds", "home_skaters",
                                       "away_skaters").collect():
        assert r.home_skaters == _dense(pens, r.game_seconds, HOME, end), r
        assert r.away_skaters == _dense(pens, r.game_seconds, AWAY, end), r


def _hash_exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_play_build_shuffles_once_on_game_id(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.play_by_play, jobs.team_game_summary, jobs.skater_strength,
                jobs.team_game_ratios):
        found = _hash_exchanges(job(spark, root))
        assert len(found) == 1 and found[0].startswith("game_id"), (job.__name__, found)


def test_player_summary_adds_no_shuffle_beyond_the_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = _hash_exchanges(jobs.player_game_summary(spark, root))
    assert found and all(f.startswith("game_id") for f in found), found

"""Estimates and patterns against direct solutions and brute force; all plays are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkflow.operators.estimates import RATIOS, shrunken_shares, team_ratio_intervals
from rinkflow.operators.patterns import faceoff_sequences, goal_patterns
from rinkflow.operators.ratings import adjusted_plus_minus
from rinkflow.plans.games import GamePlan
from tests.games import AWAY, HOME, FrameTables, doc, play


def goals(seed: int = 5) -> list[tuple[list, list]]:
    rng = random.Random(seed)
    ids = [f"p{k}" for k in range(14)]
    picked = [rng.sample(ids, 11) for _ in range(60)]
    return [(p[:5], p[5:]) for p in picked] + [(["p1", "p1", "", None], ["p2", "p3"]), (["p4", "p5"], ["p5"]), ([], [])]


def ratings(spark, found: list[tuple[list, list]]) -> dict[str, tuple]:
    plays = [play(k + 1, "Goal", HOME, plus=plus, minus=minus) for k, (plus, minus) in enumerate(found)]
    plan = GamePlan(FrameTables(spark, [doc(plays), doc([play(3, "Shot")], game_id="10000002", doc_id=2)]))
    names = spark.createDataFrame([("p1", "Ann One")], "player_id string, player_name string")
    return {r.player_id: r for r in adjusted_plus_minus(plan.simple, names).collect()}


def test_adjusted_plus_minus_equals_a_direct_solution(spark):
    found = ratings(spark, goals())
    ids = sorted(found)
    rows = []
    for plus, minus in goals():
        plus, minus = ({i for i in side if i} for side in (plus, minus))
        rows.append([(i in plus - minus) - (i in minus - plus) for i in ids])
    held = np.vstack([np.array(rows, float), np.sqrt(10) * np.eye(len(ids))])
    expected = np.linalg.lstsq(held, np.append(np.ones(len(rows)), np.zeros(len(ids))), rcond=None)[0]
    assert np.allclose([found[i].rating for i in ids], expected, atol=1e-12)
    assert found["p1"].player == "Ann One" and found["p2"].player is None and "" not in found
    swapped = ratings(spark, [(minus, plus) for plus, minus in goals()])
    assert np.allclose([swapped[i].rating for i in ids], -expected, atol=1e-12)
    assert [swapped[i].goals_for for i in ids] == [found[i].goals_against for i in ids]


def test_estimates_foretell_better_than_raw_shares(spark):
    rng = np.random.default_rng(3)
    skill, tries = rng.beta(20, 180, 300), rng.integers(3, 120, 300)
    rows = [("2017", "shooting", f"player {k}", "HOM", int(rng.binomial(n, p)), int(n)) for k, (p, n) in enumerate(zip(skill, tries))]
    rows += [("2017", "saves", "alone", "HOM", 3, 4), ("2016", "saves", "a", "HOM", 1, 2), ("2016", "saves", "b", "HOM", 1, 2)]
    shares = spark.createDataFrame(rows, "season string, measure string, player string, team string, made long, tries long")
    found = {r.player: r for r in shrunken_shares(shares).collect()}
    assert found["alone"].estimate == 0.75 and found["a"].estimate == 0.5
    error = lambda column: sum((found[f"player {k}"][column] - p) ** 2 for k, p in enumerate(skill))
    assert error("estimate") < 0.5 * error("raw_share")


def team_games(spark, number: int, seed: int = 1) -> GamePlan:
    rng = random.Random(seed)
    docs = [doc([play(k + 1, "Goal" if rng.random() < 0.15 else "Shot", rng.choice((HOME, AWAY))) for k in range(60)],
                game_id=str(10_000_000 + g), doc_id=g) for g in range(number)]
    return GamePlan(FrameTables(spark, docs))


def test_intervals_lie_where_the_bootstrap_puts_them(spark):
    plan = team_games(spark, 25)
    found = {(r.team, r.ratio): r for r in team_ratio_intervals(plan.kept).collect()}
    assert len(found) == 2 * len(RATIOS)
    held = plan.kept.groupBy("game_id").agg(
        F.count_if((F.col("play_type") == "Goal") & (F.col("team_id") == HOME)).alias("GF"),
        F.count_if((F.col("play_type") == "Shot") & (F.col("team_id") == HOME)).alias("SF")).toPandas()
    weights = np.random.default_rng(9).poisson(1.0, (20_000, 25))
    drawn = (weights @ held["GF"]) / (weights @ held["SF"])
    row = found["HOM", "Sh_pct"]
    assert row.games == 25 and row.value == held["GF"].sum() / held["SF"].sum()
    assert 0.01 <= (drawn <= row.low).mean() and (drawn < row.low).mean() <= 0.05
    assert 0.01 <= (drawn >= row.high).mean() and (drawn > row.high).mean() <= 0.05


def test_one_game_is_certain_of_itself(spark):
    rows = team_ratio_intervals(team_games(spark, 1, seed=4).kept).collect()
    assert rows and all(r.games == 1 and r.low == r.value == r.high for r in rows)


@pytest.mark.parametrize(("least", "share"), [(3, 0.0), (2, 0.2)])
def test_patterns_equal_all_subsequences(spark, least, share):
    rng = random.Random(7)
    kinds = ["Shot", "Hit", "Goal", "Faceoff", "Turnover", ""]
    docs, sequences = [], []
    for g in range(12):
        plays = [(rng.choice(kinds), rng.choice([HOME, AWAY, HOME, AWAY, None])) for _ in range(40)]
        docs.append(doc([play(10 * k, *p) for k, p in enumerate(plays)], game_id=str(10_000_000 + g), doc_id=g))
        opened = None
        for kind, team in [p for p in plays if p[0]] + [("Faceoff", None)]:
            if kind == "Faceoff":
                if opened:
                    sequences.append((opened[1], None))
                opened = (team, []) if team else None
            elif opened and kind == "Goal":
                sequences.append((opened[1], None if team is None else team == opened[0]))
                opened = None
            elif opened and team:
                opened[1].append(kind + ("+" if team == opened[0] else "-"))
    expected: dict[tuple, list[int]] = {}
    for items, own in sequences:
        for pattern in {c for size in range(len(items) + 1) for c in itertools.combinations(items, size)}:
            held = expected.setdefault(pattern, [0, 0, 0])
            held[0] += 1
            held[1] += own is True
            held[2] += own is False
    kept = GamePlan(FrameTables(spark, docs)).ordered.where("play_type != ''")
    found = {r.pattern: (r["items"], r.sequences, r.goals_for, r.goals_against)
             for r in goal_patterns(faceoff_sequences(kept), least, share).collect()}
    assert found == {" > ".join(p): (len(p), *n) for p, n in expected.items() if n[0] >= max(least, share * len(sequences))}

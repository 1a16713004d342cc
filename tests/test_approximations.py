"""Approximate, fitted and iterated jobs against brute-force versions.

Approximate counts and percentiles are checked against exact values within
the error each job promises; the goal model against a Newton fit of the same
likelihood in NumPy; the team ratings against the same fixed-point
iteration run in NumPy.
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from rinkflow import jobs
from rinkflow.plans.games import GamePlan
from rinkflow.sources.tables import Tables
from rinkflow.sql import _fragments

TABLES = ["game_docs", "league_seasons", "season_teams", "play_feed", "schedule_pages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rank_ok(values: np.ndarray, v: float, q: float, slack: float = 0.01) -> bool:
    """``v`` occupies a rank within ``slack * n`` of the exact rank ceil(q*n)."""
    s = np.sort(values)
    n = len(s)
    target = math.ceil(q * n)
    eps = 1e-9 * max(1.0, abs(v))
    lo = np.searchsorted(s, v - eps, side="left") + 1
    hi = np.searchsorted(s, v + eps, side="right")
    if lo > hi:
        return False
    return lo - slack * n <= target <= hi + slack * n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_players_within_five_percent(spark, root):
    enriched = _fragments()["enriched"]
    exact = duck(root).execute(f"""
        WITH {enriched}
        SELECT game_season AS season, team_id, count(DISTINCT id1) AS exact_players,
               count(*) AS exact_plays
        FROM kept GROUP BY ALL""").df()
    got = jobs.distinct_players_per_season(spark, root).toPandas()
    assert list(got.columns) == ["season", "team_id", "players", "plays"]
    m = got.merge(exact, on=["season", "team_id"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"]
    assert (m["plays"] == m["exact_plays"]).all()
    rel = (m["players"] - m["exact_players"]).abs() / m["exact_players"].clip(lower=1)
    assert (rel <= 0.05).all(), m[rel > 0.05]


def test_event_interval_quantiles_by_rank(spark, root):
    plan = GamePlan(Tables(spark, root))
    exact = plan.seasoned.select("game_season", "event_interval").toPandas()
    exact = exact[exact["event_interval"].notna()]
    got = jobs.event_interval_quantiles(spark, root).toPandas()
    assert list(got.columns) == ["season", "n", "q25", "q50", "q75", "q90"]
    groups = {k: g["event_interval"].to_numpy(dtype=float)
              for k, g in exact.groupby("game_season", dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        key = row.season if row.season is not None else next(
            k for k in groups if not isinstance(k, str))
        values = groups[key]
        assert row.n == len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)):
            assert rank_ok(values, v, q), (row.season, q, v)


def test_feed_delay_quantiles_by_rank(spark, root):
    exact = duck(root).execute("""
        SELECT CAST(sent_at AS DATE) AS day,
               (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay
        FROM (SELECT DISTINCT ON (msg_id) * FROM play_feed)""").df()
    got = jobs.feed_delay_quantiles(spark, root).toPandas()
    assert list(got.columns) == ["day", "n", "p50", "p95", "p99"]
    groups = {pd.Timestamp(k).date(): g["delay"].to_numpy()
              for k, g in exact.groupby("day")}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[pd.Timestamp(row.day).date()]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert rank_ok(values, v, q), (row.day, q, v)


def _newton_logit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    X = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(X.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-X @ b))


def test_expected_goals_matches_newton_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    geo = jobs.shot_angle_distance(spark, root)
    types = jobs.event_players(spark, root).select("game_id", "source_pos", "event_type")
    train = (geo.join(types, ["game_id", "source_pos"])
             .where("event_type IN ('Shot', 'Goal') AND event_distance IS NOT NULL"
                    " AND event_angle IS NOT NULL")).toPandas()
    got = jobs.expected_goals_model(spark, root).toPandas()
    assert list(got.columns) == ["game_id", "source_pos", "label", "xg"]
    m = train.merge(got, on=["game_id", "source_pos"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m["event_type"] == "Goal").astype(int) == m["label"]).all()
    xg = _newton_logit(m[["event_distance", "event_angle"]].to_numpy(float),
                       m["label"].to_numpy(float))
    np.testing.assert_allclose(m["xg"].to_numpy(), xg, rtol=1e-3)


def test_team_ratings_solve_their_equation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counts = jobs.team_game_counts(spark, root).toPandas()
    plan = GamePlan(Tables(spark, root))
    season_of = plan.game_seasons.toPandas().set_index("game_id")["season"]
    home = counts[counts.side == "home"].set_index("game_id")
    away = counts[counts.side == "away"].set_index("game_id")
    g = home[["team", "GF", "GA"]].join(away[["team"]].rename(columns={"team": "opp"}))
    g["season"] = season_of.reindex(g.index)
    g = g.dropna(subset=["team", "opp", "GF", "GA", "season"])
    rows = pd.concat([
        pd.DataFrame({"season": g.season, "team": g.team, "opp": g.opp, "diff": g.GF - g.GA}),
        pd.DataFrame({"season": g.season, "team": g.opp, "opp": g.team, "diff": g.GA - g.GF})])
    got = jobs.team_rating_iterative(spark, root).toPandas()
    assert list(got.columns) == ["season", "team", "games", "goal_diff_per_game",
                                 "schedule_strength", "rating"]
    rating = got.set_index(["season", "team"])
    assert len(rows) and set(rating.index) == set(zip(rows.season, rows.team))
    _check_ratings(rating, rows)


def _check_ratings(rating: pd.DataFrame, rows: pd.DataFrame) -> None:
    """A rating is the mean difference plus the mean rating of the opponents, centred per season."""
    for season, s in rows.groupby("season"):
        own = rating.loc[season]
        faced = s["opp"].map(own["rating"]).groupby(s["team"]).mean().reindex(own.index)
        mean = s.groupby("team")["diff"].mean().reindex(own.index)
        np.testing.assert_allclose(own["schedule_strength"], faced, atol=1e-8)
        np.testing.assert_allclose(own["goal_diff_per_game"], mean, atol=1e-9)
        gap = own["rating"] - mean - faced
        np.testing.assert_allclose(gap, gap.mean(), atol=1e-8)
        assert abs(own["rating"].mean()) < 1e-9


def test_two_teams_get_opposite_ratings(spark):
    from rinkflow.operators.ratings import team_ratings
    games = [("2017", "AAA", "BBB", 3, 1), ("2017", "BBB", "AAA", 0, 2)]
    frame = spark.createDataFrame(games, "game_season string, home string, away string, GF long, GA long")
    found = {r.team: r.rating for r in team_ratings(frame).collect()}
    assert found == pytest.approx({"AAA": 1.0, "BBB": -1.0})


def test_ratings_settle_in_long_chains_and_apart_groups(spark):
    from rinkflow.operators.ratings import team_ratings
    games = [("2017", f"t{k:02}", f"t{k + 1:02}", 1 + k % 2, 0) for k in range(39)] + [("2017", "x", "y", 4, 0)]
    frame = spark.createDataFrame(games, "game_season string, home string, away string, GF long, GA long")
    found = {r.team: r for r in team_ratings(frame).collect()}
    gap = [r.rating - r.goal_diff_per_game - r.schedule_strength for r in found.values()]
    assert gap == pytest.approx([gap[0]] * 42, abs=1e-9) and sum(r.rating for r in found.values()) == pytest.approx(0)


def test_goalies_against_shots_counted_one_by_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    xg = {(r.game_id, r.source_pos): r for r in jobs.expected_goals_model(spark, root).collect()}
    plan = GamePlan(Tables(spark, root))
    expected: dict = {}
    for p in plan.simple_kept.select("game_id", "source_pos", "team_id", "home_team_id", "away_team_id",
                                     "home_goalie_id", "away_goalie_id", "game_season").collect():
        shot = xg.get((p.game_id, p.source_pos))
        goalie = {p.home_team_id: p.away_goalie_id, p.away_team_id: p.home_goalie_id}.get(p.team_id)
        if shot and p.game_season and goalie and goalie.strip():
            sums = expected.setdefault((p.game_season, goalie), [0, 0, 0.0])
            sums[:] = sums[0] + 1, sums[1] + shot.label, sums[2] + shot.xg
    got = {(r.season, r.goalie_id): r for r in jobs.goalie_expected_goals(spark, root).collect()}
    assert expected and got.keys() == expected.keys()
    for key, (shots, goals, chance) in expected.items():
        row = got[key]
        assert (row.shots, row.goals_against) == (shots, goals)
        assert row.xg_against == pytest.approx(chance, rel=1e-6)
        assert row.goals_per_xg == pytest.approx(goals / chance, rel=1e-6)


def test_point_shares_add_up_to_the_standings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    table = jobs.team_season_standings(spark, root).toPandas().set_index(["season", "team"])
    shares = jobs.player_point_shares(spark, root).toPandas()
    assert len(shares) and (shares[["OPS", "DPS"]] >= 0).all().all()
    sums = shares.groupby(["season", "team"])["PS"].sum()
    np.testing.assert_allclose(sums, (2 * table["W"] + table["T"]).reindex(sums.index))


def test_point_shares_follow_goals_and_games(spark):
    from rinkflow.operators.seasons import point_shares
    totals = spark.createDataFrame(
        [("2017", "Ann", "HOM", "F", 4, 3, 0, 0), ("2017", "Bea", "HOM", "D", 4, 0, 1, 1),
         ("2017", "Cal", "AWY", None, 4, 0, 0, 0)],
        "season string, player string, team string, position string, GP long, G long, A1 long, A2 long")
    standings = spark.createDataFrame([("2017", "HOM", 4, 2, 0, 2, 4, 4), ("2017", "AWY", 4, 0, 2, 2, 4, 4)],
                                      "season string, team string, GP long, W long, L long, T long, GF long, GA long")
    found = {r.player: (r.OPS, r.DPS) for r in point_shares(totals, standings).collect()}
    assert found == {"Ann": pytest.approx((2.25, 1.0)), "Bea": pytest.approx((0.75, 2.0)),
                     "Cal": pytest.approx((1.0, 1.0))}

"""The wide summary tables against the checked per-part jobs.

The team-game and player-game tables have no fixed published layout beyond
their columns, so they are checked to be exactly what their parts say: each
part is a job compared with reference SQL elsewhere, and here the parts are
merged again in pandas and compared row for row with the summary.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from rinkflow import jobs
from rinkflow.plans.games import GamePlan
from rinkflow.plans.summaries import PLAYER_GAME_COLUMNS, TEAM_GAME_COLUMNS, player_game_summary
from rinkflow.sources.tables import Tables
from tests.compare import assert_same
from tests.games import ROSTER, FrameTables, doc, play


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _game_keys(spark, root) -> pd.DataFrame:
    plan = GamePlan(Tables(spark, root))
    seasons = plan.game_seasons.toPandas()
    teams = jobs.team_abbrev_join(spark, root).toPandas()[["game_id", "home_team", "away_team"]]
    teams = teams.drop_duplicates("game_id")
    dates = jobs.local_game_date(spark, root).toPandas()
    keys = seasons.merge(teams, on="game_id").merge(dates, on="game_id", how="left")
    keys["Season"] = pd.to_numeric(keys["season"], errors="coerce").astype("Int64")
    return keys[["game_id", "Season", "game_date", "home_team", "away_team"]]


def _sum(df: pd.DataFrame, keys: list[str], cols: list[str]) -> pd.DataFrame:
    return df.groupby(keys, dropna=False, as_index=False)[cols].sum(min_count=0)


def test_team_game_summary_is_its_parts(spark, root):
    k = ["game_id", "side"]
    parts = jobs.team_game_counts(spark, root).toPandas()
    for job in (jobs.team_game_5v5, jobs.team_game_special_teams, jobs.team_game_ratios):
        parts = parts.merge(job(spark, root).toPandas(), on=k)
    expected = parts.merge(_game_keys(spark, root), on="game_id").rename(columns={"team": "Team"})
    got = jobs.team_game_summary(spark, root).toPandas()
    assert list(got.columns) == TEAM_GAME_COLUMNS
    assert_same(got, expected[TEAM_GAME_COLUMNS])


ROLE_COLUMNS = ["G", "A1", "A2", "SOG", "eGF", "eGA", "PPG", "PPA1", "PPA2", "SHG",
                "SHA1", "SHA2", "FOW", "FOL", "PIM", "Blk", "TO", "SV", "GA"]


def _expected_players(spark, root) -> pd.DataFrame:
    """Every count per game, player name and team, from the per-role jobs."""
    parts = [jobs.player_event_counts(spark, root), jobs.player_primary_assists(spark, root),
             jobs.player_secondary_assists(spark, root), jobs.player_faceoff_losses_saves(spark, root),
             jobs.goalie_goals_against(spark, root).withColumnRenamed("goalie", "player"),
             jobs.on_ice_plus(spark, root), jobs.on_ice_minus(spark, root)]
    rows = pd.concat([part.toPandas() for part in parts], ignore_index=True)
    return _sum(rows, ["game_id", "player", "team"], ROLE_COLUMNS).rename(
        columns={"player": "Player", "team": "Team"})


@pytest.mark.parametrize("merge_on_ice", [False, True])
def test_player_counts_add_up_to_the_role_counts(spark, root, merge_on_ice):
    job = jobs.player_game_merged if merge_on_ice else jobs.player_game_summary
    got = job(spark, root).toPandas()
    assert list(got.columns) == PLAYER_GAME_COLUMNS
    for c in ROLE_COLUMNS:
        got[c] = got[c].astype(float)
    expected = _expected_players(spark, root)
    known = ["G", "A1", "A2", "SOG", "eGF", "eGA", "FOW", "FOL", "PIM", "Blk", "TO", "SV", "GA"]
    keys = ["game_id", "Player", "Team"]
    assert_same(_sum(got, keys, known), expected[keys + known])
    skater = (got.G + 0.64 * (got.A1 + got.A2) + 0.11 * got.SOG + 0.12 * (got.FOW - got.FOL) - 0.17 * got.PIM / 2)
    score = np.where(got.position.isna(), np.nan, np.where(got.position == "G", 0.14 * got.SV - got.GA, skater))
    np.testing.assert_allclose(got.GS.astype(float), score)
    assert (got.PTS == got.G + got.A1 + got.A2).all() and (got.PrPTS == got.G + got.A1).all()


def test_each_player_counts_once_whatever_the_roster_repeats(spark):
    # Made up: p1 is listed twice under one name, and p3 shares that name.
    game = doc([play(10, "Goal", player="p1", plus=["p1", "p3"]), play(20, "Goal", player="p3"),
                play(30, "Goal", player="p3", assist1="p1")])
    one = dict(ROSTER[0])
    game["roster_player"] = [one, dict(one), dict(one, id="p3", position="D"), *ROSTER[1:4]]
    plan = GamePlan(FrameTables(spark, [game]))
    rows = player_game_summary(plan, merge_on_ice=True).where("Player = 'Ann One'").collect()
    assert sorted((r.position, r.G, r.A1, r.eGF) for r in rows) == [("D", 2, 0, 1), ("F", 1, 1, 1)]


def test_merged_summary_has_one_row_per_player_game(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = jobs.player_game_merged(spark, root).toPandas()
    roster = jobs.game_rosters(spark, root).toPandas()
    ids = roster.groupby(["game_id", "player_name"])["player_id"].nunique()
    shared = set(ids[ids > 1].index.get_level_values(0))
    sizes = got[~got.game_id.isin(shared)].groupby(["game_id", "Player", "Team"], dropna=False).size()
    assert len(sizes) and (sizes == 1).all()


def test_summaries_from_a_stored_play_by_play(spark, data_dir):
    import tempfile

    from pyspark.sql import functions as F

    from rinkflow.plans import summaries
    from rinkflow.plans.pbp import play_by_play
    root = os.path.join(data_dir, "sf0.01")
    plan = GamePlan(Tables(spark, root))
    folder = tempfile.mkdtemp(prefix="pbp-")
    play_by_play(plan).write.partitionBy("Season").parquet(f"{folder}/pbp")
    stored = spark.read.parquet(f"{folder}/pbp")
    rosters = jobs.game_rosters(spark, root)
    # Names stand in for ids: compare games where no two players share one.
    named = rosters.groupBy("game_id").agg(
        F.count_distinct("player_name").alias("n"), F.count_distinct("player_id").alias("k")).where("n = k")
    got = summaries.player_game_summary_from_pbp(stored, rosters).join(named, "game_id", "left_semi").toPandas()
    want = summaries.player_game_summary(plan).join(named, "game_id", "left_semi").toPandas()
    assert_same(got[PLAYER_GAME_COLUMNS], want[PLAYER_GAME_COLUMNS])
    # Abbreviations stand in for team ids: compare games where they are known and distinct.
    teams = jobs.game_teams(spark, root).groupBy("game_id").agg(
        F.count_distinct("abbrev").alias("k"), F.count(F.lit(1)).alias("n"),
        F.count("abbrev").alias("named"))
    good = teams.where("k = 2 AND n = 2 AND named = 2").select("game_id")
    got_t = summaries.team_game_summary_from_pbp(stored).join(good, "game_id", "left_semi")
    want_t = summaries.team_game_summary(plan).join(good, "game_id", "left_semi")
    assert_same(got_t.toPandas(), want_t.toPandas())

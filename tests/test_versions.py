"""Tables and files that live from one run to the next: reruns, reopening, runs that die halfway.

All documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rinkflow import jobs
from rinkflow.operators import teams
from rinkflow.plans import games as game_plans, landing, releases
from rinkflow.plans.games import GamePlan
from rinkflow.plans.landing import PlayTable
from rinkflow.plans.standings import FIGURES, Standings
from rinkflow.sources.versions import Versions
from tests.games import AWAY, HOME, FrameTables, doc, docs_frame, play, seasons_frame

UTC = dt.timezone.utc


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="versions-") + "/table"


def landed(game: int, doc_id: int, month: int, day: int, goals: int, away: int = 0, **kw) -> dict:
    plays = [play(10, "Faceoff")] + [play(60 * k + 20, "Goal", HOME) for k in range(goals)] + [
        play(60 * k + 30, "Goal", AWAY) for k in range(away)]
    return doc(plays if goals >= 0 else None, game_id=str(10_000_000 + game), doc_id=doc_id,
               landed=dt.datetime(2018, month, day, tzinfo=UTC), **kw)


def test_readers_follow_the_latest_complete_run(spark):
    store = Versions(spark, new_folder())
    assert store.latest() is None
    store.commit({"at": 1})
    os.makedirs(f"{store.path}/manifests/00000002-dead/_temporary")
    assert Versions(spark, store.path).latest() == {"at": 1}
    store.commit({"at": 2})
    assert Versions(spark, store.path).latest() == {"at": 2}


def test_play_table_is_reopened_and_compacted(spark):
    path = new_folder()
    rows = lambda: sorted((r.game_id, r.source_pos, r.doc_id) for r in PlayTable(spark, path).plays().collect())
    PlayTable(spark, path).apply(docs_frame(spark, [landed(1, 1, 1, 1, 2), landed(2, 2, 1, 1, 0)]))
    first = rows()
    assert len(first) == 4
    PlayTable(spark, path).apply(docs_frame(spark, [landed(1, 3, 1, 5, 0)]))
    second = rows()
    assert second == [("10000001", 0, 3), ("10000002", 0, 2)]
    PlayTable(spark, path).compact()
    assert rows() == second and len(PlayTable(spark, path).batches()) == 1
    PlayTable(spark, path).apply(docs_frame(spark, [landed(1, 1, 1, 1, 2), landed(3, 4, 1, 1, 0)]))
    assert rows() == [*second, ("10000003", 0, 4)]


def test_a_dead_batch_leaves_the_play_table_as_it_was(spark):
    path = new_folder()
    PlayTable(spark, path).apply(docs_frame(spark, [landed(1, 1, 1, 1, 2)]))
    broken = docs_frame(spark, [landed(1, 2, 1, 3, 0)]).withColumn(
        "plays", F.when(F.raise_error(F.lit("lost")).isNull(), F.col("plays")))
    with pytest.raises(Exception, match="lost"):
        PlayTable(spark, path).apply(broken)
    assert PlayTable(spark, path).plays().count() == 3


@pytest.mark.parametrize("seed", [1, 2])
def test_standings_equal_a_full_count_after_any_order_of_landings(spark, seed):
    rng = random.Random(seed)
    docs = [landed(rng.randint(1, 5), k, 1 + k % 3, rng.randint(1, 28), rng.randint(-1, 3), rng.randint(0, 3),
                   home_abbrev=rng.choice(["HOM", "HOM", "NEW"])) for k in range(1, 15)]
    rng.shuffle(docs)
    path = new_folder()
    for start in (0, 3, 8):
        batch = docs_frame(spark, docs[start:{0: 3, 3: 8, 8: 14}[start]])
        Standings(spark, path).apply(batch, seasons_frame(spark))
    found = {(r.season, r.team): tuple(r[c] for c in FIGURES) for r in Standings(spark, path).standings().collect()}
    kept = GamePlan(FrameTables(spark, docs)).simple_kept
    counts = teams.team_game_counts(kept, ("game_id", "game_season")).withColumnRenamed("game_season", "season")
    expected = {(r.season, r.team): tuple(r[c] for c in FIGURES) for r in teams.team_season_standings(counts).collect()}
    assert {k: v for k, v in found.items() if any(v)} == expected
    before = Standings(spark, path).history().count()
    Standings(spark, path).apply(docs_frame(spark, docs), seasons_frame(spark))
    assert Standings(spark, path).history().count() == before


def test_releases_go_on_where_the_last_run_stopped(spark):
    docs = [landed(1, 1, 1, 3, 1), landed(2, 2, 1, 9, 2), landed(1, 3, 2, 1, 3), landed(3, 4, 3, 1, 0),
            landed(2, 5, 3, 2, -1), landed(4, 6, 3, 9, 1), landed(4, 7, 3, 10, 2)]
    path, seasons = new_folder(), seasons_frame(spark)
    games = lambda release=None: sorted(
        (r.game_id, r["count"]) for r in releases.read_release(spark, path, "play_by_play", release).groupBy("game_id").count().collect())
    with pytest.raises(FileNotFoundError):
        releases.read_release(spark, path, "play_by_play")
    releases.publish_releases(spark, docs_frame(spark, docs[:2]), seasons, path)
    assert games() == [("10000001", 2), ("10000002", 3)]
    changes = releases.publish_releases(spark, docs_frame(spark, docs), seasons, path)
    assert sorted((r.release.month, r.season, r.games, r.plays, r.added, r.replaced, r.removed) for r in changes.collect()) == [
        (1, "2017", 2, 5, 2, 0, 0), (2, "2017", 2, 7, 0, 1, 0), (3, "2017", 3, 8, 2, 0, 1)]
    assert games() == [("10000001", 4), ("10000003", 1), ("10000004", 3)]
    assert games("2018-01-01") == [("10000001", 2), ("10000002", 3)]
    assert games("2018-02-01") == [("10000001", 4), ("10000002", 3)]
    team_rows = releases.read_release(spark, path, "team_games")
    assert team_rows.count() == 6 and "Sh." in team_rows.columns
    # A release made again from corrected documents replaces the old one and those after it.
    releases.publish_releases(spark, docs_frame(spark, docs[1:]), seasons, path, dt.date(2018, 1, 1))
    assert games("2018-01-01") == [("10000002", 3)]


def test_a_dead_run_leaves_the_release_before(spark):
    path, seasons = new_folder(), seasons_frame(spark)
    releases.publish_releases(spark, docs_frame(spark, [landed(1, 1, 1, 3, 1)]), seasons, path)
    broken = docs_frame(spark, [landed(1, 1, 1, 3, 1), landed(1, 2, 2, 3, 5)]).withColumn(
        "roster_player", F.when(F.raise_error(F.lit("lost")).isNull(), F.col("roster_player")))
    with pytest.raises(Exception, match="lost"):
        releases.publish_releases(spark, broken, seasons, path)
    assert releases.read_release(spark, path, "play_by_play").count() == 2


def test_reruns_replace_season_tables(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), new_folder()
    folders = []
    for _ in range(2):
        jobs.published_season_files(spark, root, out)
        folders.append(landing.latest_folder(spark, out))
        assert spark.read.options(**landing.CSV).csv(f"{folders[-1]}/player_seasons").count() == jobs.player_season_totals(spark, root).count()
    assert folders[0] != folders[1]


def test_listed_rows_hold_with_line_breaks_in_texts(spark):
    rows = [(2017, "10000001", "a\nb"), (2017, "10000002", 'say "x",\n\n'), (None, "10000003", None)]
    listed = landing.season_csv_export({"notes": spark.createDataFrame(rows, "Season int, game_id string, note string")}, new_folder())
    assert sorted((r.season, r.rows) for r in listed.collect()) == [("2017", 2), ("NA", 1)]


@pytest.mark.parametrize("job", [jobs.published_season_files, jobs.season_csv_export])
def test_tasks_of_a_season_build_follow_its_documents(spark, monkeypatch, job):
    monkeypatch.setattr(game_plans, "DOCUMENTS_PER_TASK", 1, raising=False)
    plays = [play(10, "Faceoff"), play(30, "Penalty", penalty="Minor"), play(50, "Goal", AWAY), play(None, "Hit")]
    tables = FrameTables(spark, [doc(plays, game_id=str(10_000_000 + k), doc_id=k) for k in range(20)])
    root, out = new_folder(), new_folder()
    for name in ("game_docs", "league_seasons"):
        getattr(tables, name).write.parquet(f"{root}/{name}.parquet")
    job(spark, root, out)
    folder = f"{landing.latest_folder(spark, out)}/enriched"
    # The session of the tests has four shuffle partitions.
    assert len(spark.read.parquet(folder).inputFiles()) > 4
    expected = GamePlan(tables).seasoned
    stored = spark.read.schema(expected.schema).parquet(folder)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_files_of_a_release_are_written_by_more_tasks_for_more_games(spark, monkeypatch):
    monkeypatch.setattr(releases, "DOCUMENTS_PER_TASK", 1, raising=False)
    path = new_folder()
    releases.publish_releases(spark, docs_frame(spark, [landed(k, k, 1, 3, 1) for k in range(20)]), seasons_frame(spark), path)
    rows = releases.read_release(spark, path, "play_by_play")
    assert rows.count() == 40 and len(rows.inputFiles()) > 4

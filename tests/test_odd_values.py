"""Values that real feeds, documents and pages hold now and then; all made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rinkflow import jobs
from rinkflow.operators import documents, schedule, teams
from rinkflow.plans.games import GamePlan
from rinkflow.plans.landing import land_documents, run_merge
from rinkflow.sources.schemas import LEAGUE_SEASONS, SCHEDULE_PAGES, SEASON_TEAMS
from rinkflow.sources.tables import Tables
from tests.games import FrameTables, doc, docs_frame, play, seasons_frame

NOW = dt.datetime(2018, 1, 1, 20, tzinfo=dt.timezone.utc)

PAYLOADS = {
    '{"play_index": "1", "revision": 2}': ("1", 2),
    '{"play_index": "1", "revision": "2"}': ("1", 2),
    '{"play_index": 1, "revision": 2.0}': ("1", 2),
    '{"play_index": "1", "created_at_integer": "soon", "play_summary": "none"}': ("1", None),
    ' {"play_index": "1", "revision": 99999999999, "new": {"a": [1]}} ': ("1", None),
    '{}': (None, None),
    '{"play_index": "1"} x': None,
    '{"play_index": "1"}, {"play_index": "2"}': None,
    '{"play_index": "1", "revi': None,
    '["1"]': None, "": None, None: None,
}


@pytest.mark.parametrize("text", ["NaN", "Infinity", "5d", "1e3", "99999999999", "", " ", "n/a"])
def test_unreadable_numbers_are_null_everywhere(spark, text):
    odd = dict(play(10, "Shot", x=text, y="40"), sec=text, home_team_score=text)
    plan = GamePlan(FrameTables(spark, [doc([play(5, "Faceoff"), odd])]))
    row = plan.kept.where("source_pos = 1").select("game_seconds").first()
    assert row.game_seconds is None
    audit = {r.field for r in documents.numeric_text_audit(plan.current_split).collect()}
    assert ("sec" in audit) == (text != "99999999999")


def test_merged_plays_equal_the_flattened_documents(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    merged = run_merge(spark, Tables(spark, root).game_docs, str(tmp_path / "plays"))
    columns = ["game_id", "source_pos", "play_index", "play_type", "team_id"]
    flat = jobs.flatten_plays(spark, root).select(*columns)
    assert merged.count() == flat.count()
    assert merged.select(*columns).exceptAll(flat).count() == 0


def test_landed_documents_are_written_by_season_with_their_quarantine(spark, tmp_path):
    later = dict(doc([], game_id="10000002", doc_id=3))
    table = docs_frame(spark, [doc([play(10, "Shot")]), later, doc(None, game_id="10000003", doc_id=4)])
    for run in ("first", "again"):
        land_documents(table, seasons_frame(spark), str(tmp_path / run))
        current = spark.read.parquet(str(tmp_path / run / "current"))
        assert {(r.game_id, str(r.season)) for r in current.collect()} == {
            ("10000001", "2017"), ("10000002", "unknown"), ("10000003", "unknown")}
        reasons = spark.read.parquet(str(tmp_path / run / "quarantine")).collect()
        assert {(r.game_id, r.reason) for r in reasons} == {
            ("10000002", "plays array is empty"), ("10000003", "plays array is null")}


def test_a_team_has_no_record_against_itself(spark):
    games = [("2017", "AAA", "AAA", 3, 1), ("2017", "BBB", "AAA", 0, 2)]
    frame = spark.createDataFrame(games, "game_season string, home string, away string, GF long, GA long")
    assert [tuple(r) for r in teams.head_to_head(frame).collect()] == [("2017", "AAA", "BBB", 1, 1, 0, 0)]


def test_mirror_check_reports_an_altered_row(spark):
    plan = GamePlan(FrameTables(spark, [doc([play(10, "Shot"), play(20, "Goal")])]))
    rows = teams.team_game_table(plan.kept)
    assert teams.team_mirror_check(rows).count() == 0
    altered = rows.withColumn("GF", F.when(F.col("side") == "home", F.col("GF") + 1).otherwise(F.col("GF")))
    assert [tuple(r) for r in teams.team_mirror_check(altered).collect()] == [("10000001", 1)]


def _pages(spark, rows):
    links = lambda ids: "".join(f'<a href="/game/show/{i}?subseason=9001">x</a>' for i in ids)
    return spark.createDataFrame([(k, url, kind, NOW + dt.timedelta(hours=k), status, links(ids))
                                  for k, (url, kind, status, ids) in enumerate(rows)], SCHEDULE_PAGES)


def test_day_page_lists_ids_of_its_latest_good_fetch_in_order(spark):
    url = "https://www.league.example/schedule/day/league_instance/7/2017/10/{}?subseason=9001"
    pages = _pages(spark, [(url.format(3), "day", 200, ["10000009"]),
                           (url.format(3), "day", 200, ["10000002", "10000001", "10000002", "123456789"]),
                           (url.format(3), "day", 503, []), (url.format(30), "day", 200, ["10000005"])])
    found = schedule.day_schedule_ids(pages, "7", 2017, 10, 3).orderBy("pos").collect()
    third = [("7", 2017, 10, 3, 1, "10000002"), ("7", 2017, 10, 3, 2, "10000001"), ("7", 2017, 10, 3, 3, "10000002")]
    assert [tuple(r) for r in found] == third
    every = schedule.day_schedule_ids(pages).orderBy("day", "pos").collect()
    assert [tuple(r) for r in every] == [*third, ("7", 2017, 10, 30, 1, "10000005")]
    seasons = spark.createDataFrame([("9001", "20172018", "7", "regular"), ("9002", "20172018", "7", "playoffs"),
                                     ("9003", "summer", "7", "regular")], LEAGUE_SEASONS)
    left = {r.url for r in schedule.day_crawl_frontier(seasons, pages).collect()}
    assert len(left) == 182 - 2 and url.format(4) in left and url.format(3) not in left


def test_team_schedules_take_a_teams_own_pages(spark):
    url = "https://www.league.example/schedule/team_instance/{}?subseason={}&month=1"
    pages = _pages(spark, [(url.format(1, 9001), "team", 200, ["10000001", "10000001", "10000002"]),
                           (url.format(2, 9001), "team", 200, ["10000001"]), (url.format(1, 9001), "team", 200, ["10000002"]),
                           (url.format(1, 9009), "team", 200, ["10000003"]), (url.format(2, 9001), "team", 503, ["10000004"])])
    owners = spark.createDataFrame([("20172018", "AAA", 1), ("20172018", "BBB", 2)], SEASON_TEAMS)
    found = schedule.team_schedules(pages, owners, seasons_frame(spark)).collect()
    assert {(r.team, r.game_id) for r in found} == {("AAA", "10000001"), ("AAA", "10000002"), ("BBB", "10000001")}
    assert {r.last_fetched - r.first_fetched for r in found if r.game_id == "10000002"} == {dt.timedelta(hours=2)}
    assert {r.team for r in schedule.team_schedules(pages, owners, seasons_frame(spark), "20172018", ["BBB"]).collect()} == {"BBB"}


def test_active_roster_lists_each_player_once(spark):
    late = doc([], game_id="10000002", doc_id=2, landed=NOW + dt.timedelta(days=3))
    late["roster_player"] = [dict(late["roster_player"][0], position="D"), dict(late["roster_player"][1], status="inactive")]
    owners = spark.createDataFrame([("20172018", "HOM", 100)], SEASON_TEAMS)
    found = documents.active_roster(docs_frame(spark, [doc([]), late]), owners).collect()
    assert {(r.player_id, r.position, r.games) for r in found} == {("p1", "D", 2), ("p2", "D", 1), ("g1", "G", 1), ("g2", "G", 1)}

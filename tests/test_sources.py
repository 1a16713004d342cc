"""Readers of raw files and the CSV sink, as exact round trips.

The documents, pages and figures here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.operators import schedule
from rinkflow.plans import summaries
from rinkflow.plans.games import GamePlan
from rinkflow.plans.landing import latest_folder, season_csv_export
from rinkflow.plans.pbp import play_by_play
from rinkflow.sources.tables import (PLAYER_SEASON_CSV, TEAM_GAME_CSV, read_game_json, read_published_csv,
                                     read_schedule_html)
from tests.games import AWAY, HOME, FrameTables, doc, play


def _plays():
    return [play(10, "Faceoff"), play(100, "Penalty", HOME, penalty="Minor"),
            play(150, "Goal", AWAY, plus=["p2"], minus=["p1"]), play(160, "Shot", HOME),
            play(3500, "Faceoff", period=3)]


def test_game_json_reads_nested_document_with_id_from_file_name(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    body = {k: v for k, v in doc(_plays()).items()
            if k in ("game", "team_instance", "roster_player", "plays")}
    with open(os.path.join(folder, "10000001.json"), "w") as f:
        json.dump(body, f, indent=2)
    row = read_game_json(spark, folder).first()
    assert row.game_id == "10000001"
    assert row.game.home_team == HOME and len(row.plays) == 5
    assert row.plays[1].play_summary.penalty_type == "Minor"
    assert row.roster_player[0].first_name == "Ann"


def test_play_actions_may_come_as_a_list_of_one(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    plays = _plays()
    plays[2]["play_actions"] = [plays[2]["play_actions"]]
    plays[3]["play_actions"] = []
    plays[4]["play_actions"] = None
    with open(os.path.join(folder, "10000001.json"), "w") as f:
        json.dump({"game": {"home_team": HOME, "away_team": AWAY}, "plays": plays}, f)
    actions = [p.play_actions for p in read_game_json(spark, folder).first().plays]
    assert [a and (a.home_team_goalie, a.plus_player_1) for a in actions] == [
        ("g1", None), ("g1", None), ("g1", "p2"), None, None]


def test_schedule_html_files_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="html-")
    html = '<p>\n<a href="/game/show/10000077?subseason=1">x</a>\n</p>\n'
    with open(os.path.join(folder, "page1.html"), "w") as f:
        f.write(html)
    pages = read_schedule_html(spark, folder)
    rows = pages.collect()
    assert len(rows) == 1 and rows[0].html == html and rows[0].url.endswith("page1.html")
    ids = schedule.page_game_ids(pages.withColumn("page_id", F.lit(1)))
    assert [r.game_id for r in ids.collect()] == ["10000077"]


def test_csv_export_reads_back_exactly(spark):
    plan = GamePlan(FrameTables(spark, [doc(_plays())]))
    team, player = summaries.team_game_summary(plan), summaries.player_game_summary(plan)
    plays = play_by_play(plan)
    out = tempfile.mkdtemp(prefix="csv-") + "/run"
    listed = season_csv_export({"play_by_play": plays, "team_games": team, "player_games": player}, out)
    assert sorted((r.table, r.season, r.rows) for r in listed.collect()) == [
        ("play_by_play", "2017", 5), ("player_games", "2017", player.count()), ("team_games", "2017", 2)]
    header = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/team_games")
                       for f in fs if f.endswith(".csv"))).readline().strip()
    assert header.split(",") == TEAM_GAME_CSV.fieldNames()
    back = read_published_csv(spark, f"{out}/team_games/of_season=2017", TEAM_GAME_CSV)
    want = team.select(*[F.col(c).cast(TEAM_GAME_CSV[i].dataType).alias(TEAM_GAME_CSV[i].name)
                         for i, c in enumerate(summaries.TEAM_GAME_COLUMNS)])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    for name, df in (("play_by_play", plays), ("player_games", player)):
        renamed = T.StructType([T.StructField(f.name.replace("_pct", "."), f.dataType) for f in df.schema])
        back = read_published_csv(spark, f"{out}/{name}/of_season=2017", renamed)
        assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, map(tuple, df.collect())))


def test_player_season_file_is_read_with_its_types(spark):
    folder = tempfile.mkdtemp(prefix="shares-")
    with open(f"{folder}/part.csv", "w") as f:
        f.write("Player,Team,position,GP,G,A1,A2,OPS,DPS,PS,Season\nAnn One,HOM,F,18,5,3,NA,1.5,0.25,1.75,20172018\n")
    assert [tuple(r) for r in read_published_csv(spark, folder, PLAYER_SEASON_CSV).collect()] == [
        ("Ann One", "HOM", "F", 18, 5, 3, None, 1.5, 0.25, 1.75, 20172018)]


def test_landed_json_versions_feed_the_play_build(spark):
    from rinkflow.operators import documents
    from rinkflow.sources.schemas import GAME_DOCS
    from rinkflow.sources.tables import land_game_json
    root = tempfile.mkdtemp(prefix="landed-")
    old_plays, new_plays = _plays()[:2], _plays()
    for folder, plays, mtime in (("day1", old_plays, 1_500_000_000), ("day2", new_plays, 1_500_090_000)):
        os.makedirs(os.path.join(root, folder))
        name = os.path.join(root, folder, "10000001.json")
        body = {k: v for k, v in doc(plays).items()
                if k in ("game", "team_instance", "roster_player", "plays")}
        with open(name, "w") as f:
            json.dump(body, f)
        os.utime(name, (mtime, mtime))
    landed = land_game_json(spark, f"{root}/*/*.json")
    assert landed.schema.fieldNames() == GAME_DOCS.fieldNames()
    assert landed.select("doc_id").distinct().count() == 2
    current = documents.current_documents(landed).collect()
    assert len(current) == 1 and len(current[0].plays) == 5
    assert current[0].source_url.endswith("day2/10000001.json")


def test_season_build_writes_what_it_reports(spark, data_dir):
    from rinkflow import jobs
    out = tempfile.mkdtemp(prefix="build-") + "/run"
    report = jobs.season_build(spark, os.path.join(data_dir, "sf0.001"), out)
    out = latest_folder(spark, out)
    built = {r.game_id: r.plays for r in report.where("status = 'built'").collect()}
    plays = spark.read.parquet(f"{out}/play_by_play").groupBy("game_id").count().collect()
    assert {r.game_id: r["count"] for r in plays} == {g: n for g, n in built.items() if n}
    teams = spark.read.parquet(f"{out}/team_games").select("game_id").distinct().collect()
    assert {r.game_id for r in teams} == {g for g, n in built.items() if n}


def test_published_players_keep_odd_names_and_order(spark):
    from rinkflow.plans.landing import publish_player_seasons
    rows = [("2017", 'Ann  "A", One ', "HOM", "F", 3, 1, 0, 0), ("2017", "Zoë\nTwo", None, "D", 2, 0, 0, 1),
            ("2016", "Zoë", "AWY", None, 1, 0, 0, 0), ("2017", None, "HOM", "G", 1, 0, 0, 0)]
    totals = spark.createDataFrame(
        rows, "season string, player string, team string, position string, GP long, G long, A1 long, A2 long")
    out = tempfile.mkdtemp(prefix="players-") + "/run"
    found = publish_player_seasons(totals, out).orderBy("line").collect()
    assert [tuple(r) for r in found] == [(k + 1, *rows[i]) for k, i in enumerate((2, 0, 1, 3))]

"""Monthly releases of the season files, and what each release changed.

A release holds the play-by-play, player-game and team-game files of every season
as the documents landed up to the end of a month give them. Only seasons that a
month changed are written again; a release takes the others from the one before.
All releases that are due are built in one pass over the document versions.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions.columns import kept_type
from rinkflow.operators.documents import with_season_label
from rinkflow.plans import summaries
from rinkflow.plans.games import DOCUMENTS_PER_TASK, GamePlan
from rinkflow.plans.landing import CSV, write_csv
from rinkflow.plans.pbp import play_by_play
from rinkflow.sources.versions import Versions


def released_versions(docs: DataFrame, seasons: DataFrame) -> DataFrame:
    """The document versions that were current at the end of a month, with what they publish.

    Columns: game_id, doc_id, release (its month), until (the first release
    without it, null if none), season (null if it publishes nothing) and plays.
    """
    month = F.to_date(F.date_trunc("month", "landed_at"))
    sized = with_season_label(docs.select("game_id", "doc_id", "landed_at", "plays"), seasons, "season").select(
        "game_id", "doc_id", "landed_at", month.alias("release"), "season",
        F.coalesce(F.size(F.filter("plays.play_type", kept_type)), F.lit(0)).alias("plays"))
    game = Window.partitionBy("game_id").orderBy("landed_at", "doc_id")
    lasting = sized.withColumn("until", F.lead("release").over(game)).where("until is null or until > release")
    publishes = (F.col("plays") > 0) & F.col("season").isNotNull()
    return lasting.select("game_id", "doc_id", "release", "until", F.when(publishes, F.col("season")).alias("season"),
                          F.when(publishes, F.col("plays")).otherwise(0).cast("long").alias("plays"))


def release_changes(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Per release and season: games and plays, and the games added, replaced and removed.

    `months` lists all releases. A season has a row while it has games in a
    release or had some in the one before.
    """
    before = Window.partitionBy("game_id").orderBy("release")
    steps = versions.select("release", "season", "plays", F.lag("season").over(before).alias("old"),
                            F.lag("plays").over(before).alias("old_plays"))
    same = F.coalesce(F.col("season") == F.col("old"), F.lit(False))
    # A new version counts for its season, and against that of the version before.
    entry = lambda season, added, replaced, removed, plays: F.struct(
        season.alias("season"), added.cast("long").alias("added"), replaced.cast("long").alias("replaced"),
        removed.cast("long").alias("removed"), plays.alias("plays"))
    no, yes = F.lit(0), F.lit(1)
    moved = steps.select("release", F.explode(F.array(
        entry(F.col("season"), (~same).cast("int"), same.cast("int"), no, F.col("plays")),
        entry(F.col("old"), no, no, F.when(same, no).otherwise(yes), -F.col("old_plays")))).alias("e")).select(
        "release", "e.*").where("season is not null")
    counts = ["added", "replaced", "removed", "plays"]
    summed = moved.groupBy("release", "season").agg(*[F.sum(c).alias(c) for c in counts])
    # Releases times seasons: a few rows per year.
    grid = months.join(F.broadcast(summed.select("season").distinct()))
    zeros = grid.join(summed, ["release", "season"], "left").fillna(0, counts)
    upto = Window.partitionBy("season").orderBy("release")
    total = zeros.withColumns({"games": F.sum(F.col("added") - F.col("removed")).over(upto), "plays": F.sum("plays").over(upto)})
    earlier = F.coalesce(F.lag("games").over(upto), F.lit(0))
    return total.withColumn("_earlier", earlier).where("games > 0 or _earlier > 0").select(
        "release", "season", "games", "plays", "added", "replaced", "removed")


def _keyed(docs: DataFrame, seasons: DataFrame) -> SimpleNamespace:
    """Tables in which every document version is a game of its own."""
    return SimpleNamespace(game_docs=docs.withColumn("game_id", F.concat_ws("@", "game_id", "doc_id")),
                           league_seasons=seasons)


def version_plan(docs: DataFrame, seasons: DataFrame) -> GamePlan:
    """The play build over every document version; its game_id is `<game_id>@<doc_id>`."""
    return GamePlan(_keyed(docs, seasons))


def publish_releases(spark: SparkSession, docs: DataFrame, seasons: DataFrame, out: str,
                     since: dt.date | None = None) -> DataFrame:
    """Publish every release that is due below `out` and return what all releases changed.

    Due are the months after the last release, and that one again, as its month
    may not have been over; `since` (the first day of a month) goes back further.
    New releases appear to readers all at once, when their last file is written.
    """
    store = Versions(spark, out)
    published = (store.latest() or {"releases": {}})["releases"]
    since = str(since or max(published, default=""))
    folder = store.new_folder()
    released_versions(docs, seasons).write.parquet(f"{folder}/versions")
    versions = spark.read.parquet(f"{folder}/versions")
    months = docs.select(F.to_date(F.date_trunc("month", "landed_at")).alias("release")).distinct()
    release_changes(versions, months).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")

    due = changes.where(F.col("release").cast("string") >= since)
    written = due.where("added + replaced + removed > 0 and games > 0").select("release", "season")
    held = versions.select("game_id", "doc_id", "season", F.col("release").alias("_from"), "until")
    content = held.join(F.broadcast(written), "season").where(
        (F.col("_from") <= F.col("release")) & (F.col("until").isNull() | (F.col("release") < F.col("until"))))
    content = content.select(F.concat_ws("@", "game_id", "doc_id").alias("game_id"),
                             "release", F.col("season").alias("of_season"))
    needed = held.join(content.select(F.substring_index("game_id", "@", -1).cast("long").alias("doc_id")).distinct(),
                       "doc_id", "left_semi").select("doc_id")
    plan = version_plan(docs.join(needed, "doc_id", "left_semi"), seasons).store(f"{folder}/plays")
    tasks = content.count() // DOCUMENTS_PER_TASK + 1
    for name, table in {"play_by_play": play_by_play(plan), "player_games": summaries.player_game_summary(plan),
                        "team_games": summaries.team_game_summary(plan)}.items():
        # Of the two sides only the list of contents is held in memory, a part in each task.
        rows = table.join(content.hint("shuffle_hash"), "game_id").withColumn("game_id", F.regexp_replace("game_id", "@[^@]*$", ""))
        write_csv(rows, f"{folder}/{name}", ("release", "of_season"), tasks)

    # One entry per release and season that exists.
    releases = {month: seasons_of for month, seasons_of in published.items() if month < since}
    current = dict(releases[max(releases)]) if releases else {}
    rows = due.orderBy("release", "season").collect()
    for month in sorted({str(row["release"]) for row in rows}):
        for row in rows:
            if str(row["release"]) == month and row["added"] + row["replaced"] + row["removed"]:
                current.pop(row["season"], None)
                if row["games"]:
                    current[row["season"]] = [folder, month]
        releases[month] = dict(current)
    store.commit({"releases": releases})
    return changes


def read_release(spark: SparkSession, out: str, table: str, release: str | None = None) -> DataFrame:
    """A table of the latest release, or of that of a month (`2018-01-01`), all columns as text."""
    releases = (Versions(spark, out).latest() or {"releases": {}})["releases"]
    if not releases:
        raise FileNotFoundError(f"no release below {out}")
    places = releases[release or max(releases)]
    return spark.read.options(**CSV).csv([
        f"{folder}/{table}/release={month}/of_season={season}" for season, (folder, month) in places.items()])

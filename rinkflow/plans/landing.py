"""Writing jobs: current documents, the merged play table and CSV exports.

Every run writes to folders of its own below the one the caller names (on a
cluster, a shared file system) and deletes nothing. Tables that a rerun replaces
are read through the manifest of the latest run; the same input gives the same
content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions.columns import kept_type
from rinkflow.operators import documents
from rinkflow.plans.summaries import PUBLISHED_NAMES
from rinkflow.session import run_folder
from rinkflow.sources.versions import Versions


def land_documents(docs: DataFrame, seasons: DataFrame, out: str) -> None:
    """Write every game's current document by season, and set aside games without plays.

    ``<out>/current``: one row per game with its number of versions, partitioned
    by the season label of its first play with a known sub-season ("unknown" if
    none). ``<out>/quarantine``: the games without plays and why, read from the
    written documents. ``out`` must not exist yet.
    """
    current = documents.with_season_label(documents.document_versions(docs), seasons, "season")
    keyed = current.withColumn("season", F.coalesce("season", F.lit("unknown")))
    # Spread each season over many tasks (a season can be most of the data);
    # sorting within tasks keeps one open file per task at a time.
    (keyed.repartition("season", "game_id").sortWithinPartitions("season")
     .write.partitionBy("season").parquet(f"{out}/current"))
    written = docs.sparkSession.read.parquet(f"{out}/current")
    documents.no_plays_reason(written).write.parquet(f"{out}/quarantine")


def flatten_for_merge(docs: DataFrame) -> DataFrame:
    """Rows of the play table for a batch of documents (current per game)."""
    cur = documents.current_documents(docs)
    p = cur.select("game_id", "doc_id", "landed_at",
                   F.posexplode("plays").alias("source_pos", "p"))
    return p.select("game_id", F.col("source_pos").cast("int").alias("source_pos"),
                    F.col("p.play_index").alias("play_index"),
                    F.col("p.play_type").alias("play_type"),
                    F.col("p.team_id").alias("team_id"), "doc_id", "landed_at")


def new_version(spark: SparkSession, out: str | None, job: str) -> tuple[str, Callable[[], None]]:
    """A folder for a run's tables below ``out``, and what makes them the version that readers see."""
    store = Versions(spark, out or run_folder(spark, job))
    folder = store.new_folder()
    return folder, lambda: store.commit({"folder": folder})


def latest_folder(spark: SparkSession, out: str) -> str:
    """The folder with the tables of the latest complete run below ``out``."""
    found = Versions(spark, out).latest()
    if found is None:
        raise FileNotFoundError(f"no complete run below {out}")
    return found["folder"]


VERSION = "game_id string, doc_id bigint, landed_at timestamp"


class PlayTable:
    """A flat play table that follows re-landed documents, also from one run to the next.

    Each batch appends the plays of the versions it brings and a row per version,
    so a batch never rewrites what is stored. Readers take, per game, the plays
    of its latest version; a latest version without plays leaves none. Versions
    that are stored already or are older than the stored one are passed over. A
    batch that dies halfway changes nothing and can be applied again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Versions(spark, path)

    def batches(self) -> list[str]:
        """The folders of the batches that make up the table."""
        return (self.store.latest() or {"batches": []})["batches"]

    def _read(self, batches: list[str], name: str, schema: str) -> DataFrame:
        paths = [f"{batch}/{name}" for batch in batches]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def _versions(self, batches: list[str]) -> DataFrame:
        newest = F.max(F.struct("landed_at", "doc_id")).alias("v")
        return self._read(batches, "versions", VERSION).groupBy("game_id").agg(newest).select(
            "game_id", "v.doc_id", "v.landed_at")

    def versions(self) -> DataFrame:
        """The latest stored version of every game."""
        return self._versions(self.batches())

    def apply(self, docs: DataFrame) -> None:
        """Merge one batch of landed documents."""
        batches, folder = self.batches(), self.store.new_folder()
        stored = self._versions(batches).select("game_id", F.struct("landed_at", "doc_id").alias("_stored"))
        newer = (documents.current_documents(docs).join(stored, "game_id", "left")
                 .where(F.col("_stored").isNull() | (F.struct("landed_at", "doc_id") > F.col("_stored")))
                 .drop("_stored"))
        newer.select("game_id", "doc_id", "landed_at").write.parquet(f"{folder}/versions")
        # The plays of exactly the versions just written.
        chosen = self.spark.read.schema(VERSION).parquet(f"{folder}/versions").select("game_id", "doc_id")
        flatten_for_merge(docs.join(chosen, ["game_id", "doc_id"], "left_semi")).write.parquet(f"{folder}/plays")
        self.store.commit({"batches": [*batches, folder]})

    def compact(self) -> None:
        """Write the current content as a single batch; readers see the same rows, from fewer files."""
        batches, folder = self.batches(), self.store.new_folder()
        self._versions(batches).write.parquet(f"{folder}/versions")
        self._plays(batches).write.parquet(f"{folder}/plays")
        self.store.commit({"batches": [folder]})

    def _plays(self, batches: list[str]) -> DataFrame:
        rows = self._read(batches, "plays", VERSION + ", source_pos int, play_index string, play_type string, team_id string")
        current = self._versions(batches).select("game_id", "doc_id")
        return rows.join(current, ["game_id", "doc_id"], "left_semi").select(
            "game_id", "source_pos", "play_index", "play_type", "team_id", "doc_id", "landed_at")

    def plays(self) -> DataFrame:
        """All plays of every game's latest version."""
        return self._plays(self.batches())


def run_merge(spark: SparkSession, docs: DataFrame, out: str, batches: int = 4) -> DataFrame:
    """Apply game documents to a play table in batches of landing time; the final plays."""
    landed = F.unix_micros("landed_at")
    span = docs.agg(F.min(landed), F.max(landed)).first()
    table = PlayTable(spark, out)
    if span[0] is not None:
        step = (span[1] - span[0]) // batches + 1
        for k in range(batches):
            table.apply(docs.where(F.floor((landed - span[0]) / step) == k))
    return table.plays()


def write_seasons(tables: dict[str, DataFrame], out: str) -> None:
    """Write tables as Parquet below ``out``, one folder per season ("unknown" if null)."""
    for name, df in tables.items():
        keyed = df.withColumn("of_season", F.coalesce(F.col("Season").cast("string"), F.lit("unknown")))
        (keyed.repartition("of_season", "game_id").sortWithinPartitions("of_season")
         .write.partitionBy("of_season").parquet(f"{out}/{name}"))


def build_report(scheduled: DataFrame, docs: DataFrame, team_counts: DataFrame) -> DataFrame:
    """What became of each scheduled game: missing, no plays or built, with its score.

    ``team_counts`` are the team-game counts with both team columns.
    """
    # Only the play types take part in choosing the version.
    current = documents.current_documents(
        docs.select("game_id", "doc_id", "landed_at", F.col("plays.play_type").alias("types")))
    scores = team_counts.where("side = 'home'").select(
        "game_id", "home_team", "away_team", F.col("GF").alias("home_goals"), F.col("GA").alias("away_goals"))
    status = (F.when(F.col("doc_id").isNull(), "missing")
              .when(F.size("types") > 0, "built").otherwise("no plays"))
    plays = F.when(F.size("types") > 0, F.size(F.filter("types", kept_type)))
    return (scheduled.join(current, "game_id", "left").join(scores, "game_id", "left")
            .select("season", "game_id", status.alias("status"), "doc_id",
                    F.coalesce(plays, F.lit(0)).cast("bigint").alias("plays"),
                    "home_team", "away_team", "home_goals", "away_goals"))


PUBLISHED_ORDER = ("season", "player", "team", "position")


def publish_player_seasons(totals: DataFrame, out: str) -> DataFrame:
    """Write the player-season table as CSV in published order and read it back.

    Rows are ordered by season, player, team and position, nulls last, over files
    in name order, with a header and ``NA`` for nulls. ``line`` is each row's
    place. ``out`` must not exist yet.
    """
    order = [F.col(c).asc_nulls_last() for c in PUBLISHED_ORDER]
    totals.orderBy(*order).write.options(**CSV).csv(out)
    back = totals.sparkSession.read.schema(totals.schema).options(**CSV).csv(out)
    # A row's line is its place in its season after all rows of earlier seasons.
    sizes = back.groupBy("season").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.col("season").asc_nulls_last())
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(F.col("season").alias("_season"), before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("season").orderBy(*order[1:]))
    return (back.withColumn("_place", place).join(starts, F.col("season").eqNullSafe(F.col("_season")))
            .select((F.col("_before") + F.col("_place")).alias("line"), *totals.columns))


# Texts come back from these files exactly as they went in; a null is written NA.
CSV = {"header": True, "nullValue": "NA", "escape": '"', "multiLine": True,
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, folders: tuple[str, ...], tasks: int | None = None) -> None:
    """Write a table with the published column names, in the order of its games, one folder per value.

    Without ``tasks``, the session's settings say into how many ranges the games are split.
    """
    order = [c for c in ("game_id", "game_seconds", "Team", "Player") if c in df.columns]
    # Ranges of games keep the files of a season in order, whatever their number.
    ranges = [*folders, "game_id"] if tasks is None else [tasks, *folders, "game_id"]
    (df.repartitionByRange(*ranges).sortWithinPartitions(*folders, *order)
     .withColumnsRenamed({k: v for k, v in PUBLISHED_NAMES.items() if k in df.columns})
     .write.options(**CSV).partitionBy(*folders).csv(path))


def season_csv_export(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write tables as CSV, one folder per season, and list what was written.

    Files have a header with the published dotted ratio names, the Season column,
    ``NA`` for nulls, and rows in the order of game and player. Returns per table
    and season the folder and the number of rows read back from it. ``out`` must
    not exist yet.
    """
    listed = None
    for name, df in tables.items():
        write_csv(df.withColumn("of_season", F.coalesce(F.col("Season").cast("string"), F.lit("NA"))),
                  f"{out}/{name}", ("of_season",))
        # Parsing a column keeps a line break within a text from counting as a row.
        back = (df.sparkSession.read.options(**CSV).option("basePath", f"{out}/{name}")
                .schema("first string, of_season string").csv(f"{out}/{name}"))
        rows = back.groupBy(F.col("of_season").alias("season")).agg(F.count("first").alias("_"), F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), "season",
            F.concat(F.lit(f"{out}/{name}/of_season="), "season").alias("path"), "rows")
        listed = rows if listed is None else listed.union(rows)
    return listed

"""Readers for the landed tables, raw documents and published CSV files.

Tables are read with their explicit schema, so a field missing from a file
reads as null and a renamed field is noticed at once rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rinkflow.sources.schemas import GAME_DOCUMENT, PLAY, PLAY_ACTIONS, TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table ``<root>/<name>.parquet`` with its schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The five landed tables of one data folder, read lazily.

    With ``games``, only the documents of its ``game_id`` values are read.
    """

    def __init__(self, spark: SparkSession, root: str, games: DataFrame | None = None):
        self.games = games
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def game_docs(self) -> DataFrame:
        docs = self._get("game_docs")
        return docs if self.games is None else docs.join(self.games, "game_id", "left_semi")

    @property
    def league_seasons(self) -> DataFrame:
        return self._get("league_seasons")

    @property
    def season_teams(self) -> DataFrame:
        return self._get("season_teams")

    @property
    def play_feed(self) -> DataFrame:
        return self._get("play_feed")

    @property
    def schedule_pages(self) -> DataFrame:
        return self._get("schedule_pages")


def _game_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Fetched JSON documents; a play's ``play_actions`` may be an object or a list holding one."""
    from pyspark.sql import functions as F

    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "play_actions" else f.dataType)
                            for f in PLAY.fields])
    schema = T.StructType([T.StructField(f.name, T.ArrayType(as_text) if f.name == "plays" else f.dataType)
                           for f in GAME_DOCUMENT.fields])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    # An array schema reads a single object as a list of one.
    actions = lambda play: F.get(F.from_json(play["play_actions"], T.ArrayType(PLAY_ACTIONS)), 0)
    plays = F.transform("plays", lambda play: F.struct(*[
        (actions(play) if name == "play_actions" else play[name]).alias(name) for name in PLAY.fieldNames()]))
    return df.withColumn("plays", plays)


def read_game_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw game documents as fetched (one JSON document per file).

    The nested schema is explicit; the game id is taken from the file name
    (``.../<game_id>.json``) since the body does not carry it.
    """
    from pyspark.sql import functions as F

    df = _game_bodies(spark, path)
    return df.withColumn(
        "game_id", F.regexp_extract(F.input_file_name(), r"(\d+)\.json$", 1))


def land_game_json(spark: SparkSession, path: str) -> DataFrame:
    """Fetched JSON documents in the shape of the ``game_docs`` table.

    Each file is one landed version: ``source_url`` is the file path,
    ``landed_at`` its modification time and ``doc_id`` a 64-bit hash of both,
    so a file fetched again later is a new version of its game and the same
    file read twice keeps its id.
    """
    from pyspark.sql import functions as F

    df = _game_bodies(spark, path)
    src = F.col("_metadata.file_path")
    landed = F.col("_metadata.file_modification_time")
    return df.select(
        F.xxhash64(src, landed).alias("doc_id"),
        F.regexp_extract(src, r"(\d+)\.json$", 1).alias("game_id"),
        src.alias("source_url"), landed.alias("landed_at"),
        *GAME_DOCUMENT.fieldNames())


def read_schedule_html(spark: SparkSession, path: str) -> DataFrame:
    """Fetched schedule pages stored as files: one row per file, whole text."""
    from pyspark.sql import functions as F

    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("url"),
                    F.col("value").alias("html")))


TEAM_GAME_CSV = T.StructType(
    [T.StructField("Season", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in (
        "game_id", "game_date", "home_team", "away_team", "Team")]
    + [T.StructField(n, T.IntegerType()) for n in ("GF", "GA", "SF", "SA")]
    + [T.StructField("SF.", T.DoubleType()),
       T.StructField("SF_5v5", T.IntegerType()),
       T.StructField("SA_5v5", T.IntegerType()),
       T.StructField("SF_5v5.", T.DoubleType())]
    + [T.StructField(n, T.IntegerType()) for n in (
        "BlkF", "BlkA", "GF_5v5", "GA_5v5", "GF_pp", "GA_pp", "GF_sh",
        "GA_sh", "FOW", "FOL", "periods")]
    + [T.StructField(n, T.DoubleType()) for n in ("Sh.", "Sv.", "PDO")])

PLAYER_SEASON_CSV = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("Player", "Team", "position")]
    + [T.StructField(n, T.IntegerType()) for n in ("GP", "G", "A1", "A2")]
    + [T.StructField(n, T.DoubleType()) for n in ("OPS", "DPS", "PS")]
    + [T.StructField("Season", T.IntegerType())])


def read_published_csv(spark: SparkSession, path: str,
                       schema: T.StructType) -> DataFrame:
    """A published summary CSV with a header and ``NA`` for nulls."""
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", "NA").csv(path))

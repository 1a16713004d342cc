"""Standings that follow landed documents, with the change that each one made.

A game's result counts for its two teams. A document that replaces an earlier
version of its game takes that version's result back and adds its own, so the
standings never have to be counted anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.operators import teams
from rinkflow.plans.releases import version_plan
from rinkflow.sources.versions import Versions

FIGURES = ("GP", "W", "L", "T", "GF", "GA")
_FIGURES = ", ".join(f"{c} long" for c in FIGURES)
HISTORY = f"doc_id long, landed_at timestamp, season string, team string, {_FIGURES}"
_RESULT = ",".join(["season:string", "team:string", *[f"{c}:long" for c in FIGURES]])
RESULTS = f"game_id string, doc_id long, landed_at timestamp, results array<struct<{_RESULT}>>"


def document_results(docs: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per document version what it adds to the standings of its teams; no rows if it has no plays."""
    counts = teams.team_game_counts(version_plan(docs, seasons).simple_kept, ("game_id", "game_season"))
    figures = teams.team_season_standings(counts.withColumnRenamed("game_season", "season"), ("game_id", "season", "team"))
    return (figures.where("season is not null and team is not null")
            .groupBy(F.substring_index("game_id", "@", -1).cast("long").alias("doc_id"))
            .agg(F.collect_list(F.struct("season", "team", *FIGURES)).alias("results")))


class Standings:
    """Standings below one folder that later runs continue from.

    Documents count in the order of landed_at, then doc_id. Those that are stored
    already, or older than the stored version of their game, change nothing; so
    does a run that dies halfway.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Versions(spark, path)

    def _runs(self) -> list[str]:
        return (self.store.latest() or {"runs": []})["runs"]

    def _read(self, runs: list[str], name: str, schema: str) -> DataFrame:
        paths = [f"{run}/{name}" for run in runs]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _current(self, runs: list[str]) -> DataFrame:
        """The latest version of each game and what it counts."""
        newest = F.max_by(F.struct("doc_id", "landed_at", "results"), F.struct("landed_at", "doc_id")).alias("v")
        return self._read(runs, "games", RESULTS).groupBy("game_id").agg(newest).select("game_id", "v.*")

    def apply(self, docs: DataFrame, seasons: DataFrame) -> None:
        """Count further landed documents."""
        runs, folder = self._runs(), self.store.new_folder()
        current = self._current(runs)
        held = current.select("game_id", F.struct("landed_at", "doc_id").alias("_held"))
        new = docs.join(held, "game_id", "left").where(
            F.col("_held").isNull() | (F.struct("landed_at", "doc_id") > F.col("_held"))).drop("_held")
        ids = new.select("game_id", "doc_id", "landed_at").dropDuplicates(["doc_id"])
        found = ids.join(document_results(new, seasons), "doc_id", "left").select("game_id", "doc_id", "landed_at", "results")
        found.write.parquet(f"{folder}/games")

        added = self.spark.read.schema(RESULTS).parquet(f"{folder}/games").withColumn("new", F.lit(True))
        replaced = current.join(added.select("game_id").distinct(), "game_id", "left_semi").withColumn("new", F.lit(False))
        game = Window.partitionBy("game_id").orderBy("landed_at", "doc_id")
        after = F.lead(F.struct("doc_id", "landed_at")).over(game)
        versions = added.union(replaced).withColumn("_next", after)
        # A version's result counts from its own document to the one that replaces it.
        signed = lambda when, doc, landed, sign: F.when(when, F.struct(
            doc.alias("doc_id"), landed.alias("landed_at"), F.lit(sign).alias("sign")))
        sides = F.array_compact(F.array(
            signed(F.col("new"), F.col("doc_id"), F.col("landed_at"), 1),
            signed(F.col("_next").isNotNull(), F.col("_next.doc_id"), F.col("_next.landed_at"), -1)))
        moves = versions.select("results", F.explode(sides).alias("d")).select("d.*", F.explode("results").alias("r"))
        changes = moves.groupBy("doc_id", "landed_at", "r.season", "r.team").agg(
            *[F.sum(F.col(f"r.{c}") * F.col("sign")).alias(c) for c in FIGURES]).where(
            " or ".join(f"{c} != 0" for c in FIGURES))
        self._totals(changes, self.standings()).write.parquet(f"{folder}/history")
        self.store.commit({"runs": [*runs, folder]})

    @staticmethod
    def _totals(changes: DataFrame, before: DataFrame) -> DataFrame:
        """The figures after each change: those before, all earlier days, and the day so far."""
        dated = changes.withColumn("_day", F.to_date("landed_at"))
        days = dated.groupBy("season", "team", "_day").agg(*[F.sum(c).alias(c) for c in FIGURES])
        earlier = Window.partitionBy("season", "team").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        none = F.lit(0)
        starts = days.join(before.select("season", "team", *[F.col(c).alias(f"_{c}") for c in FIGURES]), ["season", "team"], "left").select(
            "season", "team", "_day",
            *[(F.coalesce(F.col(f"_{c}"), none) + F.coalesce(F.sum(c).over(earlier), none)).alias(f"_{c}") for c in FIGURES])
        today = Window.partitionBy("season", "team", "_day").orderBy("landed_at", "doc_id")
        upto = lambda c: (F.col(f"_{c}") + F.sum(c).over(today)).cast("long").alias(c)
        return dated.join(starts, ["season", "team", "_day"]).select(
            "doc_id", "landed_at", "season", "team", *[upto(c) for c in FIGURES])

    def history(self) -> DataFrame:
        """Per document, season and team whose figures it changed: the figures after it."""
        return self._read(self._runs(), "history", HISTORY)

    def standings(self) -> DataFrame:
        """The current figures per season and team; zeros for a team left without games."""
        numbered = None
        for k, run in enumerate(self._runs()):
            rows = self._read([run], "history", HISTORY).withColumn("run", F.lit(k))
            numbered = rows if numbered is None else numbered.union(rows)
        if numbered is None:
            return self._read([], "history", HISTORY).drop("doc_id", "landed_at")
        last: Column = F.max_by(F.struct(*FIGURES), F.struct("run", "landed_at", "doc_id")).alias("v")
        return numbered.groupBy("season", "team").agg(last).select("season", "team", "v.*")

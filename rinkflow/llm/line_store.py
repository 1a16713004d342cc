"""Reversible removal of lines that many documents share.

A store keeps, for all documents put into it, an exact table of references
(line key, document) and, per shard of the keys, a cuckoo filter of the keys
that enough documents hold. Inserting or deleting documents appends references
and moves only the keys that cross the limit in or out of the filters. Cleaning
asks the filters first; only keys that pass are counted in the exact table.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.cuckoo import CuckooFilter
from rinkflow.session import run_folder
from rinkflow.sources.versions import Versions

MIN_DOCUMENTS = 3
MIN_LENGTH = 20
SHARDS = 256

_BLANKS = " \t\n\v\f\r"
_REFERENCES = "shard int, key binary, doc_id long, added int"
_FILTERS = "shard int, tables array<binary>"


def line_key(line: str, min_length: int) -> bytes | None:
    """A 128-bit key of the stripped line with A-Z lower-cased; None if it is shorter."""
    line = line.strip(_BLANKS)
    if len(line) < min_length:
        return None
    return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


class LineStore:
    """Line references and filters in a folder that all executors share.

    A key is dropped from all documents but the one with the largest doc_id when
    at least `min_documents` documents hold it. Shorter lines are never dropped.
    Rows without a doc_id are not stored and keep their lines; rows that repeat
    a doc_id count as one document. A store opened on the path of an earlier one
    goes on with what that holds. `shards` bounds what one filter holds and
    should grow with the corpus (a few million shared lines per shard).
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH,
                 shards: int = SHARDS):
        self.spark = spark
        self.store = Versions(spark, path or run_folder(spark, "line-store"))
        self.min_documents = min_documents
        self.min_length = min_length
        self.shards = shards
        # What earlier runs put below the path: folders of references, and the latest filters.
        self.held = self.store.latest() or {"references": [], "filters": []}

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _filters(self) -> DataFrame:
        return self._read(self.held["filters"], _FILTERS)

    def references(self) -> DataFrame:
        """The current (shard, key, doc_id) rows: what was inserted and not deleted."""
        return self._current(self.held["references"])

    def _current(self, changes: list[str]) -> DataFrame:
        log = self._read(changes, _REFERENCES)
        if len(changes) == 1:
            return log.drop("added")
        return (log.groupBy("shard", "key", "doc_id").agg(F.sum("added").alias("added"))
                .where("added > 0").drop("added"))

    def insert(self, documents: DataFrame) -> None:
        """Add the lines of documents; ids that the store holds already gain new lines only."""
        min_length, shards = self.min_length, self.shards

        @F.pandas_udf("array<binary>")
        def keys(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: list(
                {line_key(line, min_length) for line in (text or "").split("\n")} - {None}))

        found = (documents.where("doc_id is not null")
                 .select(F.col("doc_id").cast("long").alias("doc_id"), keys("text").alias("keys"))
                 .select("doc_id", F.explode("keys").alias("key"))
                 .select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"),
                         "key", "doc_id"))
        found = found.dropDuplicates(["key", "doc_id"])
        if self.held["references"]:
            found = found.join(self.references().select("key", "doc_id"), ["key", "doc_id"], "left_anti")
        self._apply(found.select("shard", "key", "doc_id", F.lit(1).alias("added")))

    def delete(self, documents: DataFrame) -> None:
        """Take back every line of the documents with these ids; unknown ids change nothing."""
        ids = documents.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        gone = self.references().join(ids, "doc_id", "left_semi")
        self._apply(gone.select("shard", "key", "doc_id", F.lit(-1).alias("added")))

    def _apply(self, change: DataFrame) -> None:
        """Append the change to the exact table and move keys that cross the limit."""
        folder, limit = self.store.new_folder(), self.min_documents
        written = f"{folder}/references"
        change.write.parquet(written)
        delta = (self._read([written], _REFERENCES).groupBy("shard", "key").agg(F.sum("added").alias("delta")))
        if self.held["references"]:
            before = self.references().join(delta.select("key"), "key", "left_semi")
            delta = (delta.join(before.groupBy("key").agg(F.count("*").alias("held")), "key", "left")
                     .select("shard", "key", "delta", F.coalesce("held", F.lit(0)).alias("held")))
        else:
            delta = delta.withColumn("held", F.lit(0).cast("long"))
        crossing = delta.where((F.col("held") >= limit) != (F.col("held") + F.col("delta") >= limit)).select(
            "shard", "key", "delta")
        filters, changes = self._filters(), [*self.held["references"], written]
        if self.held["filters"]:
            # A filter that has grown can't tell whose fingerprint a lost key has, so it is built anew.
            grown = filters.where(F.size("tables") > 1).select("shard")
            anew = crossing.where("delta < 0").select("shard").distinct().join(grown, "shard", "left_semi")
            shared = (self._current(changes).join(anew, "shard", "left_semi").groupBy("shard", "key")
                      .agg(F.count("*").alias("delta")).where(F.col("delta") >= limit))
            crossing = crossing.join(anew, "shard", "left_anti").select("shard", "key", "delta").union(shared)
            filters = filters.join(anew, "shard", "left_anti")

        def move(changed: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            shard = (changed if len(changed) else held)["shard"].iloc[0]
            shared = CuckooFilter(list(held["tables"].iloc[0]) if len(held) else None, len(changed))
            for key, delta in zip(changed["key"], changed["delta"]):
                if delta > 0:
                    shared.insert(key)
                else:
                    shared.delete(key)
            return pd.DataFrame({"shard": [shard], "tables": [shared.to_bytes()]})

        (crossing.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(move, _FILTERS)
         .write.parquet(f"{folder}/filters"))
        self.held = {"references": changes, "filters": [f"{folder}/filters"]}
        self.store.commit(self.held)

    def shared_lines(self) -> DataFrame:
        """Keys that enough documents hold, with their count and largest doc_id."""
        def screen(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(held):
                return keys[[]].assign(key=None)[:0]
            shared = CuckooFilter(list(held["tables"].iloc[0]))
            return pd.DataFrame({"key": [key for key in keys["key"] if key in shared]})

        # Counts are added up on each executor, so a line that most documents hold is few rows here.
        counted = self.references().groupBy("shard", "key").agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        likely = (counted.select("shard", "key").groupBy("shard")
                  .cogroup(self._filters().groupBy("shard")).applyInPandas(screen, "key binary"))
        return (counted.join(likely, "key", "left_semi").select("key", "documents", "keeper")
                .where(F.col("documents") >= self.min_documents))

    def clean(self, documents: DataFrame, column: str = "lines") -> DataFrame:
        """Documents with their text cut to the lines they keep.

        Adds a struct (total, dropped) of line counts. A null text counts as one
        empty line and becomes empty. An existing column of that name is replaced.
        """
        min_length = self.min_length
        drops = (self.references().join(self.shared_lines(), "key").where("doc_id != keeper")
                 .groupBy(F.col("doc_id").alias("__doc"))
                 .agg(F.collect_list("key").alias("__drops")))

        @F.pandas_udf("text string, total long, dropped long")
        def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            rows = []
            for text, unwanted in zip(texts, drops):
                lines = (text or "").split("\n")
                kept = lines
                if unwanted is not None:
                    unwanted = set(unwanted)
                    kept = [x for x in lines if line_key(x, min_length) not in unwanted]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "total", "dropped"])

        joined = documents.join(drops, F.col("doc_id").cast("long") == F.col("__doc"), "left")
        cleaned = joined.withColumn("__cut", cut("text", "__drops"))
        return cleaned.withColumns({
            "text": F.col("__cut")["text"],
            column: F.struct(F.col("__cut")["total"].alias("total"),
                             F.col("__cut")["dropped"].alias("dropped")),
        }).drop("__cut", "__doc", "__drops")

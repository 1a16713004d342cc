"""The way from raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, root), where docs is what the stage before kept
and root the folder of the other tables, and returns a DataFrame. All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import decontamination, language_codes, mixing
from rinkflow.llm.line_store import LineStore
from rinkflow.llm.near_duplicates import without_near_duplicates
from rinkflow.llm.tables import own_columns, read, short_batches, stored
from rinkflow.llm.text import held_out


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language from its text; texts in no clear language go."""
    short_batches(spark)
    model = language_codes.fit(docs.where(~held_out("doc_id")))
    found = language_codes.with_language(docs, model, "__language")
    return (found.where("not __language.ambiguous").withColumn("lang", F.col("__language.lang"))
            .select(*own_columns(docs)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many documents share from all of them but one."""
    short_batches(spark)
    store = LineStore(spark)
    store.insert(docs)
    cleaned = store.clean(docs, "__lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*own_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    short_batches(spark)
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    short_batches(spark)
    return decontamination.without_benchmark(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The readings of the training run in order: documents with position and words."""
    return mixing.training_order(mixing.mixed(docs, column="__mix"), "__mix")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

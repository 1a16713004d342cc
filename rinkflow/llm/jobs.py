"""Every text job as a function (spark, root) -> DataFrame.

`root` is the folder that holds documents, labels and benchmark as Parquet. The
jobs apply the operators to whole tables and reduce texts and spans to counts
and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import (decontamination, language_codes, language_model, licenses, mixing,
                          near_duplicates, personal_data, quality, secret_scan, toxicity)
from rinkflow.llm.collocations import collocations
from rinkflow.llm.line_store import LineStore
from rinkflow.llm.tables import read
from rinkflow.llm.text import held_out

TOXIC = 0.7


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from two thirds of the labels."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~held_out("doc_id"))
    scored = toxicity.with_toxicity(documents, toxicity.fit(documents, labels), "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines dropped because many documents share them, and the rest's digest."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    store = LineStore(spark)
    store.insert(documents)
    return store.clean(documents).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of near copies by four-word shingles, and whether it stays."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(documents, shingle_words=4)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, learned from two thirds of the documents with a language."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_codes.fit(documents.where(~held_out("doc_id")))
    found = language_codes.with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the license notices found in its text."""
    found = licenses.with_licenses(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: quality measurements, failed rules and the current policy's verdict."""
    kept = quality.ledger(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes(1)).alias("base_failed"), quality.passes(2).alias("kept"), "failed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the words the training mix takes of it, in the order they are due."""
    documents = read(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mixed(documents).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.position",
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def _counted_spans(found: DataFrame, checked: tuple[str, ...]) -> DataFrame:
    """Counts per kind that has a pattern, the digest of their spans, and all spans as text."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def joined(held: Column) -> Column:
        return F.array_join(F.transform(held, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter(spans, lambda s: s["kind"].isin(*checked))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in checked],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts and spans of personal data in its text."""
    found = personal_data.personal_data(read(spark, root, "documents").select("doc_id", "text"))
    return _counted_spans(found, tuple(personal_data.PATTERNS))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts and spans of passwords, keys and other random tokens in its text."""
    found = secret_scan.secrets(read(spark, root, "documents").select("doc_id", "text"))
    return _counted_spans(found, tuple(secret_scan.KINDS))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the phrases whose words belong together most, best first."""
    return collocations(read(spark, root, "documents").select("text", "lang"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages and the digest of the items found."""
    hits = decontamination.with_benchmark_hits(
        read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    found = hits.select("doc_id", F.col("benchmark_hits.n_words").alias("n_words"),
                        decontamination.n_hit().alias("n_hit"), F.col("benchmark_hits.items").alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its mean log score under a word-pair model of all documents."""
    return language_model.scored(read(spark, root, "documents").select("doc_id", "text"))

"""Toxicity scores: gradient-boosted trees over dense text features, calibrated.

The features are densities of insulting words (a written lexicon and words
learned from labels), their nearness to "you", and rates of capitals,
punctuation and obfuscated spelling. Isotonic regression turns the trees'
output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored

# At most this many labelled rows are trained on; more change the fit little.
TRAINING_ROWS = 20_000
# A learned word stands in at least this many toxic rows. The number is fixed, not a
# share of all toxic rows, which words of a smaller language could never reach.
LEARNED_SUPPORT = 4

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting scum trash clown
garbage ugly fool imbecile jerk creep freak pig filth vermin hate shut
dumm dummkopf trottel depp arschloch abschaum widerlich wertlos versager
idiote imbécile crétin débile connard ordure minable nul dégueulasse
estúpido imbécil tonto basura asqueroso inútil patético escoria perdedor
""".encode().split())
SECOND_PERSON = frozenset("you your yours youre yourself u ur du dich dir dein tu toi te ton vous usted ti".encode().split())
NEAR = 5

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_DIGITS = b"0123456789"
_CAPITALS = bytes(range(65, 91))
_TO_WORDS = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_TO_LETTERS = bytes.maketrans(b"013457@$!", b"oieastasi")
_BETWEEN_LETTERS = bytes(set(_PUNCTUATION) - set(b"@$!"))
FEATURES = ("insults", "insult_kinds", "learned", "learned_kinds", "near_you", "obfuscated",
            "capitals", "punctuation", "exclamations", "digits", "length")


def features(text: str, learned: frozenset[bytes]) -> list[float]:
    """The dense features of one whole text; all zero for an empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "replace")
    lowered = text.lower().encode("utf-8", "replace")
    words = lowered.translate(_TO_WORDS).split()
    kinds = set(words)
    insults, known = kinds & INSULTS, kinds & learned
    n_insults = n_known = near = 0
    if insults or known:
        n_insults = sum(map(words.count, insults))
        n_known = sum(map(words.count, known))
        if not kinds.isdisjoint(SECOND_PERSON):
            rude = insults | known
            near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1])
                       for k, w in enumerate(words) if w in rude)
    without = lambda unwanted: len(data) - len(data.translate(None, unwanted))
    hidden = 0
    if without(b"013457@$!*.-_"):
        spelled = set(lowered.translate(_TO_LETTERS, _BETWEEN_LETTERS).split()) - kinds
        hidden = len(spelled & INSULTS) + len(spelled & learned)
    total, size = max(1, len(words)), len(data)
    return [100 * n_insults / total, len(insults), 100 * n_known / total, len(known), 100 * near / total,
            hidden, without(_CAPITALS) / size, without(_PUNCTUATION) / size, data.count(b"!") / size,
            without(_DIGITS) / size, float(np.log1p(total))]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned words, trees and calibration; without trees every score is `share`."""

    learned: frozenset[bytes]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(documents: DataFrame, learned: frozenset[bytes], column: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(learned)  # from at most TRAINING_ROWS texts

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text or "", shared.value))

    return documents.withColumn(column, array_to_vector(measure("text")))


def _learned_words(labelled: DataFrame) -> frozenset[bytes]:
    """Words found in toxic rows far more often than in others."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    counts = labelled.select("toxic", word).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return frozenset()
    ratio = (F.col("toxic") + 0.5) / (totals[0] + 1) / ((F.col("clean") + 0.5) / (totals[1] + 1))
    found = counts.where((F.col("toxic") >= LEARNED_SUPPORT) & (F.length("word") > 1) & (ratio > 8)).select("word")
    return frozenset(row["word"].encode() for row in found.collect())


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents, chosen by a hash of doc_id.

    `labels` has doc_id and toxic (0 or 1; null rows are left out). Separate
    parts of the rows give the trees' learned words, the trees and the calibration;
    the model itself takes the learned words of all parts.
    With fewer than two classes to learn from, every score is the share of toxic
    labels.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))
    # The join sends at most `rows` short rows to the tasks.
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10))
    labelled = stored(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                      .join(F.broadcast(chosen), "doc_id").withColumn("part", part), "toxicity-labels")
    learned = _learned_words(labelled.where("part < 4"))
    measured = stored(_with_features(labelled, learned, "features")
                      .select("toxic", "features", "part"), "toxicity-features")
    growing, rest = measured.where("part between 4 and 7"), measured.where("part > 7")
    share = measured.agg(F.avg("toxic")).first()[0] or 0.0
    if any(part.select("toxic").distinct().count() < 2 for part in (growing, rest)):
        return ToxicityModel(learned, share)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=5).fit(growing)
    scored = trees.transform(rest).select(
        F.col("toxic").cast("double").alias("label"), vector_to_array("probability")[1].alias("features"))
    # The trees and the calibration need words learned from other rows than their own;
    # new texts are measured by the words of all rows, which rarer languages need.
    return ToxicityModel(_learned_words(labelled), share, trees, IsotonicRegression().fit(scored))


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that the whole text is toxic.

    Null and empty texts are scored like a text whose features are all zero.
    All other columns stay; an existing column of that name is replaced.
    """
    if model.trees is None:
        return documents.withColumn(column, F.lit(float(model.share)))
    kept = [c for c in documents.columns if c != column]
    rest = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__rest")
    measured = _with_features(documents.select(rest, "text"), model.learned, "features")
    raised = model.trees.transform(measured.select("__rest", "features")).select(
        "__rest", vector_to_array("probability")[1].alias("features"))
    calibrated = model.calibration.transform(raised)
    # The trees' own order breaks ties on the steps of the calibration.
    score = 0.99 * F.col("prediction") + 0.01 * F.col("features")
    return calibrated.select("__rest.*", score.alias(column))

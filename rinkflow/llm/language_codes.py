"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit (naive
Bayes over hashed byte trigrams) predicts whether the text's language has that
bit set. Decoding picks the language whose codeword has the smallest weighted
logistic loss against the predicted margins, so a few wrong bits are corrected.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES = 1 << 13
SMOOTHING = 0.5
# How far apart the losses of the two best languages must lie (per classifier).
AMBIGUOUS_MARGIN = 0.02

_NOT_LETTERS = bytes(c if chr(c).isalpha() or c >= 0x80 else 0x20 for c in range(256))


@dataclass(frozen=True)
class LanguageCodes:
    """A fitted model: languages, their codewords (+1/-1), classifiers and bit weights."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1/-1 per language, rows and columns far apart.

    Up to six languages use every way to split them in two (the exhaustive
    code); more use the best of many random codes.
    """
    if languages <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).reshape(-1, languages).T
    bits = int(np.ceil(15 * np.log2(languages)))
    rng = np.random.default_rng(seed)

    def distance(code: np.ndarray) -> float:
        agreement = code @ code.T
        np.fill_diagonal(agreement, -bits)
        return -agreement.max()

    drawn = (rng.choice(np.array([1, -1], np.float32), (languages, bits)) for _ in range(300))
    code = max(drawn, key=distance)
    return code[:, np.abs(code.sum(axis=0)) < languages]


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams over the lower-cased letters of the whole text."""
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(_NOT_LETTERS).split())
    data = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(19)
    return np.bincount(slots, minlength=FEATURES)


def fit(documents: DataFrame) -> LanguageCodes:
    """Fit on every row with a language and a text that has a letter.

    Each task adds up the trigram counts per language, so what reaches the
    driver is one count vector per language, whatever the number of rows.
    All rows give the classifiers. A bit's weight in decoding comes from how well it
    separates these languages' profiles; it is not measured on further texts.
    Without any usable row the model knows no language.
    """
    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in sums:
                    sums[lang] = np.zeros(FEATURES)
                counts = trigram_counts(text)
                sums[lang] += counts / max(1, counts.sum())
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "slot": np.arange(FEATURES), "share": total})

    usable = documents.where("lang is not null and text is not null").select("lang", "text")
    shares = (usable.mapInPandas(add_up, "lang string, slot int, share double")
              .where("share > 0").groupBy("lang", "slot").agg(F.sum("share").alias("share"))
              .groupBy("lang").agg(F.collect_list(F.struct("slot", "share")).alias("shares"))
              .orderBy("lang").collect())
    languages = [row["lang"] for row in shares]
    if not languages:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0))
    profile = np.full((len(languages), FEATURES), SMOOTHING / FEATURES)
    for k, row in enumerate(shares):
        slots, values = zip(*row["shares"])
        profile[k, list(slots)] += np.array(values) / sum(values)
    profile /= profile.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    positive, negative = code > 0, code < 0
    given_one = (positive.T @ profile) / positive.sum(axis=0)[:, None]
    given_zero = (negative.T @ profile) / negative.sum(axis=0)[:, None]
    weights = np.log(given_one / given_zero).T
    # A bit counts by how well it separates the languages' own profiles.
    separation = np.abs(profile @ weights).min(axis=0)
    reliability = separation / max(separation.sum(), 1e-12)
    return LanguageCodes(languages, code, weights.astype(np.float32), reliability)


def decode(model: LanguageCodes, margins: np.ndarray) -> tuple[str, float, bool]:
    """The nearest codeword's language, its share of belief, and whether it is ambiguous."""
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    losses = np.log1p(np.exp(-4 * model.codewords * margins)) @ model.reliability
    order = np.argsort(losses, kind="stable")
    belief = np.exp(-8 * (losses - losses[order[0]]))
    close = losses[order[1]] - losses[order[0]] < AMBIGUOUS_MARGIN
    return model.languages[order[0]], float(1 / belief.sum()), bool(close)


def with_language(documents: DataFrame, model: LanguageCodes,
                  column: str = "language") -> DataFrame:
    """Add a struct (lang, score, ambiguous) predicted from the whole text.

    A null text, a text without any letter, and every text under a model that
    knows no language get lang `und`, score 0 and ambiguous true. All other
    columns stay; an existing column of that name is replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # one small vector per code bit

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = []
        for text in texts:
            if not text or not known.languages or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0, True))
                continue
            counts = trigram_counts(text)
            found.append(decode(known, counts @ known.weights / counts.sum()))
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    return documents.withColumn(column, identify("text"))

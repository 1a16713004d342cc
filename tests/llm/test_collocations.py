"""Phrases by merged stripes against a plain count of every phrase."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkflow.llm.collocations import collocations, dictionary, merged, stripes
from tests.llm import plain

SCHEMA = "text string, lang string, w0 long, part int, n string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = "river Garden of the old mill ÉTÉ straße a b".split()
    breaks = [" ", " ", " ", "\t", ", ", ". ", "\n", "  ", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randint(1, 60))) for _ in range(120)]
    texts += ["the old mill"] * 9 + ["mill", "mill", None, "", " \t", ".,;", "x " * 400, "no.blank,between"]
    texts += ["long " + " ".join(rng.choice(words) for _ in range(20_000))]
    return [(text, rng.choice(["en", "en", "de", None, "und"]), 1, 2, "clash") for text in texts]


@pytest.mark.parametrize(("least", "top"), [(3, 2000), (8, 5)])
def test_equals_a_plain_count(spark, least, top):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert sorted(map(tuple, found.collect())) == plain.collocations([row[:2] for row in rows], least, top)


def test_no_documents_and_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).collect() == []


def test_a_task_sends_a_phrase_once(spark):
    """However much text lies between its occurrences, and with the longer phrase that begins with it."""
    texts = ["the old stone mill, " + "x " * 500_000] * 8
    documents = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").coalesce(1)
    word = {row["word"]: row["w0"] for row in dictionary(documents, 8).where("word is not null").collect()}
    the, old, stone, mill = (word[name] for name in ("the", "old", "stone", "mill"))
    pairs = spark.createDataFrame([(the, old), (old, stone), (stone, mill)], "w0 long, w1 long")
    built = stripes(documents, pairs, range(3, 5), np.array([], np.uint64))
    sent = built.select("w0", F.inline(F.arrays_zip("w1", "w2", "w3", "n"))).collect()
    assert sorted(map(tuple, sent)) == sorted([(the, old, stone, mill, 8), (old, stone, mill, 0, 8)])
    found = merged(built, range(3, 5), 8).collect()
    assert set(map(tuple, found)) == {(the, old, stone, None, 8), (old, stone, mill, None, 8), (the, old, stone, mill, 8)}

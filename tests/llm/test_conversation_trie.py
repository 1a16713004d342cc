"""The prefix tree of conversations against one built from all beginnings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rinkflow.llm.conversation_trie import ending_digests, medians, prefix_trie
from tests.llm import plain

SCHEMA = "conv_id long, turn int, role string, text string, size string, code string"


def made_up_turns() -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: shared beginnings, copies, a long one and one without text."""
    rng = random.Random(4)
    said = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "hello"), ("user", "schön"), ("user", "bye")]
    turns = {k * 7: [("user", "hello")] * (k % 3) + [rng.choice(said) for _ in range(rng.randint(1, 5))] for k in range(150)}
    return turns | {5_000 + k: turns[7] for k in range(40)} | {9_001: said * 20, 9_002: said * 20 + said[:1], 9_003: [("", "")]}


@pytest.mark.parametrize("turns_at_once", [1, 40, 200_000])
def test_equals_all_beginnings(spark, turns_at_once):
    turns = made_up_turns()
    rows = [(c, k if k else None, role or None, text or None, "x", "y")
            for c, held in turns.items() for k, (role, text) in enumerate(held)]
    silent = spark.createDataFrame([(c,) for c in (3, 4, 7)], "conv_id long")
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "", "")], SCHEMA).repartition(5)
    everyone = table.where("conv_id is not null").select("conv_id").union(silent)
    trie = prefix_trie(table, everyone, turns_at_once)
    found = trie.nodes.join(ending_digests(trie.endings), "ending", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ids_sha256", F.lit(plain.digest(""))))
    expected = plain.beginnings(turns | {3: [], 4: []})
    assert sorted(map(tuple, found.collect())) == sorted((*node[:-1], plain.digest(node[-1])) for node in expected)


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and ending_digests(trie.endings).collect() == []


def test_medians_come_first():
    assert list(medians(7)) == [3, 1, 0, 2, 5, 4, 6]

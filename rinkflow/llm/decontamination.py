"""Removal of benchmark passages from training documents.

Benchmark items become a hash set of word windows that every task holds. A
document's words are hashed once, its windows are looked up in the set, and
each hit is confirmed on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rinkflow.llm.text import hash_words, in_chunks, window_hashes
from rinkflow.session import scratch_root

WINDOW = 10
# A benchmark slice of this many item words is broadcast at a time (about 100 MB).
SLICE_WORDS = 1_000_000
TABLE = 1 << 22

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20
    for c in range(256))

HITS = "n_words long, spans array<struct<start:int, end:int>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowSet:
    """The word windows of benchmark items: hash -> [(words, item id)]."""

    def __init__(self, items: list[Row], size: int):
        self.entries: dict[int, list[tuple[list[bytes], str]]] = defaultdict(list)
        # A bit table by the low hash bits, per window length, spares most windows the lookup.
        self.maybe: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(TABLE, bool))
        for item in items:
            words = words_of(item["text"] or "")
            length = min(size, len(words))
            if not length:
                continue
            found = window_hashes(hash_words(words), length)
            self.maybe[length][_low_bits(found)] = True
            for k, value in enumerate(found.tolist()):
                self.entries[value].append((words[k:k + length], str(item["item_id"])))

    def scan(self, words: list[bytes], hashes: np.ndarray) -> tuple[list, list]:
        """Word spans (end exclusive, merged) covered by item windows, and the items' ids."""
        spans, items = [], set()
        for length, maybe in self.maybe.items():
            found = window_hashes(hashes, length)
            for k in np.flatnonzero(maybe[_low_bits(found)]).tolist():
                listed = self.entries.get(int(found[k]), ())
                sure = {i for w, i in listed if w == words[k:k + length]}
                if sure:
                    items |= sure
                    spans.append((k, k + length))
        return merge_spans(spans), sorted(items)


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(TABLE - 1)).astype(np.int64)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _with_hits(documents: DataFrame, items: list[Row], size: int, column: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)
    built: list[WindowSet] = []

    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(WindowSet(shared.value, size))
        found = []
        for chunk in in_chunks(texts):
            split = [words_of(text) for text in chunk]
            hashes = hash_words([w for words in split for w in words])
            start = 0
            for words in split:
                spans, ids = built[0].scan(words, hashes[start:start + len(words)])
                start += len(words)
                found.append((len(words), [{"start": a, "end": b} for a, b in spans], ids))
        return pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return documents.withColumn(column, scan("text"))


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                        column: str = "benchmark_hits",
                        slice_words: int = SLICE_WORDS) -> DataFrame:
    """Add a struct (n_words, spans, items) of benchmark passages found in the whole text.

    A window is `size` consecutive words of an item; an item of fewer words is
    one window. `spans` are the hit word ranges, `items` the ids of the items
    found, sorted as strings. Null or empty texts have no words and no hits;
    null or empty items match nothing; items with equal words are all reported.
    All other columns stay; an existing column of that name is replaced.

    The benchmark is read in slices of about `slice_words` words (a longer
    item makes a slice of its own), so the driver and a task hold one slice at
    a time. Every further slice scans the documents again, after a checkpoint.
    """
    found: list[str] = []
    result = documents
    for part in _slices(benchmark, slice_words):
        if found:
            scratch_root(documents.sparkSession)
            result = result.checkpoint()
        found.append(f"__{column}_{len(found)}" if found else column)
        result = _with_hits(result, part, size, found[-1])
    return result if len(found) == 1 else _merged(result, found)


def _slices(benchmark: DataFrame, slice_words: int) -> Iterator[list[Row]]:
    """Lists of items holding about slice_words words each; one empty list without items."""
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    part: list[Row] = []
    held = 0
    for item in items.toLocalIterator():
        words = len(item["text"]) // 2 + 1
        if part and held + words > slice_words:
            yield part
            part, held = [], 0
        part.append(item)
        held += words
    yield part


def _merged(documents: DataFrame, columns: list[str]) -> DataFrame:
    """One hit struct out of the structs of several benchmark slices."""
    first = columns[0]

    @F.pandas_udf("array<struct<start:int, end:int>>")
    def union(spans: pd.Series) -> pd.Series:
        return spans.map(lambda found: [
            {"start": a, "end": b}
            for a, b in merge_spans([(s["start"], s["end"]) for s in found])])

    spans = F.concat(*[F.col(c)["spans"] for c in columns])
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(c)["items"] for c in columns])))
    return documents.withColumn(first, F.struct(
        F.col(first)["n_words"].alias("n_words"), union(spans).alias("spans"),
        items.alias("items"))).drop(*columns[1:])


def n_hit(column: str = "benchmark_hits") -> F.Column:
    """How many words of the document lie in a benchmark passage."""
    return F.aggregate(F.col(column)["spans"], F.lit(0).cast("long"),
                       lambda total, span: total + span["end"] - span["start"])


def without_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    hits = with_benchmark_hits(documents, benchmark, size, "__hits")
    return hits.where(F.size(F.col("__hits")["spans"]) == 0).drop("__hits")

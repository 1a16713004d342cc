"""Stupid-backoff language-model scores, computed with joins.

All words and word pairs of all documents are counted; none is left out, so the
counts grow with the documents. A pair seen often enough scores
count(pair) / count(first word); any other backs off to 0.4 times the frequency of
its second word.

Texts are turned into numbers once, many at a time. Each such group of texts sends
every distinct word and pair once to the shelf where the counts of all groups are
added up, and is joined with the sums that come back. So a word or pair costs its key
once per group, however many texts of the group hold it, and the most common one is as
many entries as there are groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored
from rinkflow.llm.text import hash_words, in_chunks, mix

BACKOFF = 0.4
SEEN = 2
# Texts are grouped until they have this many words together.
WORDS_PER_GROUP = 800_000
# A shelf adds up the words and pairs of about this many words of text.
WORDS_PER_SHELF = 1_000_000


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers from 0 on, compressed byte by byte, as their high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    """The `count` numbers that ``pack`` was given."""
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd"), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys, packed as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpack(data, count).view(np.uint64))


class Grams(NamedTuple):
    """The words of a group of texts, its distinct words and pairs, and where they are counted.

    Distinct words come first, then pairs: pair k is (first[k], second[k]).
    """

    tokens: np.ndarray  # which word each word of the texts is
    texts: np.ndarray   # the text that it is in
    starts: np.ndarray  # the words that another one follows
    pairs: np.ndarray   # which pair each of them begins
    first: np.ndarray
    second: np.ndarray
    keys: np.ndarray    # a 64-bit key per distinct word and pair
    order: np.ndarray   # words and pairs by key; a shelf has a range of keys
    ends: np.ndarray    # where each shelf ends in that order


def grams(tokens: np.ndarray, words: np.ndarray, sizes: np.ndarray, shelves: int) -> Grams:
    """Take a group of texts apart: its words as places among distinct ones, their hashes, and words per text."""
    base = max(len(words), 1)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(texts[:-1] == texts[1:])
    codes, pairs = np.unique(tokens[starts] * base + tokens[starts + 1], return_inverse=True)
    first, second = np.divmod(codes, base)
    keys = np.concatenate([words, mix(mix(words[first]) + words[second])])
    order = np.argsort(keys)
    shelf = (keys >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)
    return Grams(tokens, texts, starts, pairs, first, second, keys, order,
                 np.cumsum(np.bincount(shelf.astype(np.int64), minlength=shelves)))


def _grams(row: dict, shelves: int) -> Grams:
    """The same for a row of ``numbered``."""
    return grams(unpack(row["tokens"], row["n"]), unpack_keys(row["words"], row["n_distinct"]),
                 np.array(row["sizes"], np.int64), shelves)


def numbered(documents: DataFrame) -> DataFrame:
    """Groups of texts: the hashes of their distinct words, and each text as places among them.

    Words are runs between blanks, lower-cased, and told apart by 64-bit hashes.
    """
    def row(docs: list[pa.Array], sizes: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        once = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [once(pa.concat_arrays(docs)), once(pa.array(sizes, pa.int64())), pa.array([len(tokens)]), pa.array([len(words)]),
             pa.array([pack_keys(words)]), pa.array([pack(tokens)])], ["docs", "sizes", "n", "n_distinct", "words", "tokens"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sizes, hashes = [], [], []
        for batch in batches:
            start = 0
            for chunk in in_chunks(batch["text"].to_pylist()):
                split = [text.lower().encode("utf-8", "replace").split() for text in chunk]
                docs.append(batch["doc_id"].slice(start, len(chunk)))
                sizes += map(len, split)
                hashes.append(hash_words([w for held in split for w in held]))
                start += len(chunk)
                if sum(map(len, hashes)) >= WORDS_PER_GROUP:
                    yield row(docs, sizes, hashes)
                    docs, sizes, hashes = [], [], []
        if docs:
            yield row(docs, sizes, hashes)

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(
        number, f"docs array<{kind}>, sizes array<long>, n long, n_distinct long, words binary, tokens binary")
    # Stored once, so that a group keeps its texts and its number.
    return stored(found.withColumn("part", F.monotonically_increasing_id()), "numbered-texts")


def _counts(texts: DataFrame, shelves: int) -> DataFrame:
    """Per group of texts and shelf: how often its words and pairs there occur in all texts."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                g = _grams(row, shelves)
                n = np.concatenate([np.bincount(g.tokens, minlength=row["n_distinct"]),
                                    np.bincount(g.pairs, minlength=len(g.first))])
                sizes = np.diff(g.ends, prepend=0)
                used = np.flatnonzero(sizes)
                held = [g.order[g.ends[s] - sizes[s]:g.ends[s]] for s in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(np.full(len(used), row["part"])), pa.array(sizes[used]),
                     pa.array([pack_keys(g.keys[at]) for at in held], pa.binary()),
                     pa.array([pack(n[at]) for at in held], pa.binary())], ["shelf", "part", "size", "keys", "n"])

    def add_up(shelf: pa.Table) -> pa.Table:
        sizes = shelf["size"].to_pylist()
        keys = np.concatenate([unpack_keys(*held) for held in zip(shelf["keys"].to_pylist(), sizes)])
        n = np.concatenate([unpack(*held) for held in zip(shelf["n"].to_pylist(), sizes)])
        _, which = np.unique(keys, return_inverse=True)
        # Sums of whole numbers are exact up to 2^53.
        found = np.split(np.bincount(which, weights=n).astype(np.int64)[which], np.cumsum(sizes)[:-1])
        return pa.table({"part": shelf["part"], "shelf": shelf["shelf"], "n": pa.array(map(pack, found), pa.binary())})

    sent = texts.drop("docs").mapInArrow(send, "shelf long, part long, size long, keys binary, n binary")
    return sent.groupBy("shelf").applyInArrow(add_up, "part long, shelf long, n binary")


def scored(documents: DataFrame, seen: int = SEEN) -> DataFrame:
    """Per document: doc_id, n_words and `score`, the mean log score of its words.

    Words are runs between blanks, lower-cased. Pairs count as seen from `seen`
    occurrences in all documents on. The first word always backs off. A text
    without words has no score (null). Rows that repeat a doc_id count as one
    document with all their words; rows without a doc_id are counted but not
    scored.
    """
    texts = numbered(documents)
    total = texts.agg(F.sum("n")).first()[0] or 1
    shelves = total // WORDS_PER_SHELF + 1

    def score(held: pa.Table, counts: pa.Table) -> pa.Table:
        row = held.drop_columns("docs").to_pylist()[0]
        g = _grams(row, shelves)
        n = np.empty(len(g.keys), np.int64)
        for count in counts.to_pylist():  # none if the texts have no words
            at = g.order[(g.ends[count["shelf"] - 1] if count["shelf"] else 0):g.ends[count["shelf"]]]
            n[at] = unpack(count["n"], len(at))
        single, pair = np.split(n, [row["n_distinct"]])
        alone = np.log(BACKOFF * single / total)
        # What a seen pair changes against backing off.
        change = np.where(pair >= seen, np.log(pair / single[g.first]) - alone[g.second], 0)
        sums = (np.bincount(g.texts, alone[g.tokens], len(row["sizes"]))
                + np.bincount(g.texts[g.starts], change[g.pairs], len(row["sizes"])))
        return pa.table({"doc_id": pc.list_flatten(held["docs"]), "n_words": pa.array(row["sizes"], pa.int64()), "total": pa.array(sums, pa.float64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = texts.groupBy("part").cogroup(_counts(texts, shelves).groupBy("part")).applyInArrow(
        score, f"doc_id {kind}, n_words long, total double")
    totals = found.where("doc_id is not null").groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    mean = (F.col("total") - math.log(BACKOFF)) / F.col("n_words")
    return totals.select("doc_id", "n_words", F.when(F.col("n_words") > 0, mean).alias("score"))

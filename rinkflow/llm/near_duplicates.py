"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document's set of word shingles becomes 65 index symbols of 12 bits (the
low bits of minimum hashes). Documents with a similarity of 0.8 differ in about
13 of them; pairs that differ in up to 25 are searched. The symbols lie in 13
chunks of 5, so by the pigeonhole principle such a pair has a chunk with at most
one differing symbol (25 < 13 * 2). Five keys per chunk, each leaving out one
symbol, find every chunk with at most one error. All found pairs are confirmed
on the full shingle sets.

Groups of thousands of copies never become all their pairs: equal sets are one
class from the start, every class is first linked to the best-connected member
among those it shares a key with, and only classes that are still apart after
that are compared with each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.components import connected_components
from rinkflow.llm.tables import own_columns, stored
from rinkflow.llm.text import hash_words, in_chunks, mix, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8

CHUNKS = 13
CHUNK_SYMBOLS = 5
SYMBOL_BITS = 12
INDEX_ERRORS = 2 * CHUNKS - 1
# A second part of the signature only spares needless comparisons of full sets:
# 480 symbols of 4 bits. Pairs at similarity 0.8 differ in 13 + 90 of all symbols
# on average (standard deviation 9.1); the limit is four deviations above that.
DETAIL_WORDS = 32
DETAIL_WORD_SYMBOLS = 15
DETAIL_BITS = 4
ALL_ERRORS = 139
# Signatures under one key meet in blocks of this many rows.
BLOCK = 64
COMPARED_AT_ONCE = 1 << 18

_INDEX_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_FACTORS = np.random.default_rng(11).integers(
    0, 1 << 31, _INDEX_SYMBOLS + DETAIL_WORDS * DETAIL_WORD_SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of `size`-word shingles; fewer words are one shingle, none give none."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def split_shingles(texts: pd.Series, size: int):
    """The shingle set of every text: words are runs without ASCII blanks, A-Z lower-cased."""
    for chunk in in_chunks(texts):
        split = [text.encode("utf-8", "replace").lower().split() for text in chunk]
        hashes = hash_words([w for words in split for w in words])
        start = 0
        for words in split:
            yield shingles(hashes[start:start + len(words)], size)
            start += len(words)


def signature(items: np.ndarray) -> np.ndarray:
    """Packed symbols of the minimum hashes: 13 index words, then 32 detail words."""
    small = (items >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 4096):
        products = _FACTORS[:, None] * small[None, start:start + 4096]
        np.minimum(lowest, products.min(axis=1), out=lowest)
    symbols = mix(lowest.astype(np.uint64) + np.uint64(1))
    index = (symbols[:_INDEX_SYMBOLS] & np.uint64((1 << SYMBOL_BITS) - 1)).reshape(CHUNKS, -1)
    detail = symbols[_INDEX_SYMBOLS:] & np.uint64((1 << DETAIL_BITS) - 1)
    detail = detail.reshape(DETAIL_WORDS, DETAIL_WORD_SYMBOLS)
    return np.concatenate([_packed(index, SYMBOL_BITS), _packed(detail, DETAIL_BITS)]).view(np.int64)


def _packed(rows: np.ndarray, bits: int) -> np.ndarray:
    """One 64-bit word per row, its symbols side by side."""
    shifts = np.arange(rows.shape[1], dtype=np.uint64) * np.uint64(bits)
    return (rows << shifts).sum(axis=1, dtype=np.uint64)


def _differing(a: np.ndarray, b: np.ndarray, bits: int, fields: int) -> np.ndarray:
    """How many `bits`-wide fields differ between packed words."""
    top = np.uint64(sum(1 << (k * bits + bits - 1) for k in range(fields)))
    low = np.uint64(sum(((1 << (bits - 1)) - 1) << (k * bits) for k in range(fields)))
    x = a ^ b
    return np.bitwise_count((((x & low) + low) | x) & top)


def _keys(sig: Column) -> Column:
    """Array of (slot, key): one key per chunk and left-out symbol."""
    keys = []
    for chunk in range(CHUNKS):
        for symbol in range(CHUNK_SYMBOLS):
            left_out = ((1 << SYMBOL_BITS) - 1) << (symbol * SYMBOL_BITS)
            slot = chunk * CHUNK_SYMBOLS + symbol
            keys.append(F.struct(F.lit(slot).alias("slot"), F.xxhash64(
                F.lit(slot), sig[chunk].bitwiseAND(F.lit(((1 << 60) - 1) ^ left_out))).alias("key")))
    return F.array(*keys)


def _near(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the paired signatures lie within both limits, and the one slot that reports each."""
    index = np.stack([_differing(a[at_a, c], b[at_b, c], SYMBOL_BITS, CHUNK_SYMBOLS) for c in range(CHUNKS)])
    distance = index.sum(axis=0, dtype=np.int64)
    near = np.flatnonzero(distance <= INDEX_ERRORS)
    at_a, at_b, distance = at_a[near], at_b[near], distance[near]
    for c in range(CHUNKS, CHUNKS + DETAIL_WORDS):
        distance += _differing(a[at_a, c], b[at_b, c], DETAIL_BITS, DETAIL_WORD_SYMBOLS)
    chunk = (index[:, near] <= 1).argmax(axis=0)
    x = a[at_a, chunk] ^ b[at_b, chunk]
    symbol = sum((x >> np.uint64(k * SYMBOL_BITS) != 0).astype(np.int64) for k in range(1, CHUNK_SYMBOLS))
    within = distance <= ALL_ERRORS
    return near[within], (chunk * CHUNK_SYMBOLS + symbol)[within]


def _blocks(members: DataFrame, side: str) -> DataFrame:
    """The members of each key in blocks of about BLOCK rows, one array per column."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    columns = [c for c in members.columns if c not in ("key", "slot", "size")]
    held = members.groupBy("key", "slot", block.alias("block")).agg(
        F.collect_list(F.struct(*columns)).alias("m"))
    return held.select("key", "slot", *[
        (F.flatten("m.sig") if c == "sig" else F.col(f"m.{c}")).alias(f"{side}_{c}") for c in columns])


def _close_pairs(apart: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components under a shared key whose signatures are near.

    Blocks of signatures meet in the join, and numpy compares their rows, so a
    key that thousands of documents share is many small rows, not one large group.
    """
    least = round(100 * similarity)

    def compare(batches):
        for batch in batches:
            lists = {name: batch.column(name) for name in batch.schema.names if name != "slot"}
            held = {name: column.values.to_numpy() for name, column in lists.items()}
            sig_a, sig_b = (held[name].view(np.uint64).reshape(-1, CHUNKS + DETAIL_WORDS)
                            for name in ("a_sig", "b_sig"))
            slots = batch.column("slot").to_numpy()
            from_a, from_b = (lists[name].offsets.to_numpy().astype(np.int64) for name in ("a_id", "b_id"))
            wide = np.diff(from_b)
            ends = np.cumsum(np.diff(from_a) * wide)
            row = 0
            while row < len(ends):
                done = ends[row - 1] if row else 0
                upto = max(row + 1, int(np.searchsorted(ends, done + COMPARED_AT_ONCE, "right")))
                rows = np.repeat(np.arange(row, upto), np.diff(ends[row:upto], prepend=done))
                place = np.arange(done, ends[upto - 1]) - np.where(rows > 0, ends[rows - 1], 0)
                at_a, at_b = from_a[rows] + place // wide[rows], from_b[rows] + place % wide[rows]
                n_a, n_b = held["a_n"][at_a], held["b_n"][at_b]
                other = held["b_component"][at_b]
                useful = ((held["a_component"][at_a] != other)
                          & ((other == held["a_centre"][at_a]) | (held["a_id"][at_a] < held["b_id"][at_b]))
                          & (np.minimum(n_a, n_b) * 100 >= np.maximum(n_a, n_b) * least))
                at_a, at_b, rows = at_a[useful], at_b[useful], rows[useful]
                near, slot = _near(sig_a, sig_b, at_a, at_b)
                near = near[slot == slots[rows[near]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held["a_id"][at_a[near]]), pa.array(held["b_id"][at_b[near]])], ["a", "b"])
                row = upto

    kind = apart.schema["id"].dataType.simpleString()
    return (_blocks(apart, "a").join(_blocks(others, "b").drop("slot"), "key").drop("key")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    second = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    total = F.size("items_a") + F.size("items_b") - common
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * common >= F.lit(round(100 * similarity)) * total).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable) and kept.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least `similarity` (0.8 or more; the signature limits are set for 0.8). A
    text without words has no shingles and is linked with nothing. `kept` marks
    the one document of each group whose doc_id is the component_id. A doc_id
    stands for one text: rows that repeat it are returned each, and if their
    texts differ, one of them is compared. A row without a doc_id has no group
    and is kept.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity below {SIMILARITY} needs wider signature limits")

    @F.pandas_udf("n long, same binary, sig array<long>")
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for items in split_shingles(texts, shingle_words):
            rows.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                         signature(items)) if len(items) else (0, None, None))
        return pd.DataFrame(rows, columns=["n", "same", "sig"])

    signed = stored(documents.select("doc_id", summarise("text").alias("s")).select("doc_id", "s.*"),
                    "signatures")
    # Equal sets are one class, named by its smallest doc_id.
    classes = stored(signed.where("n > 0 and doc_id is not null")
                     .groupBy("same").agg(F.min("doc_id").alias("id")), "set-classes")
    members = signed.join(classes, "same", "left")
    signatures = (signed.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "n", "sig"))

    keyed = signatures.select("id", F.explode(_keys(F.col("sig"))).alias("k")).select("id", "k.*")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")

    texts = documents.join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([items.view(np.int64) for items in split_shingles(texts, shingle_words)])

    sets = stored(texts.dropDuplicates(["doc_id"])
                  .select(F.col("doc_id").alias("id"), full_set("text").alias("items")), "shingle-sets")

    # Copies of one text with few changes share the most keys with the others.
    weight = shared.groupBy("id").agg(F.struct(F.sum("size").alias("w"), (-F.col("id")).alias("i")).alias("rank"))
    ranked = shared.join(weight, "id")
    hubs = ranked.groupBy("key").agg(F.max("rank").alias("hub"))
    stars = (ranked.join(hubs, "key").where("hub > rank").groupBy(F.col("id").alias("a"))
             .agg((-F.max("hub")["i"]).alias("b")))
    links = stored(_confirmed(stars, sets, similarity), "links")
    groups = connected_components(links)

    # What is still apart: compare it with all others under its keys.
    placed = (shared.join(groups, "id", "left")
              .select("key", "slot", "size", "id", F.coalesce("component", "id").alias("component")))
    centres = (hubs.select("key", (-F.col("hub")["i"]).alias("id")).join(groups, "id", "left")
               .select("key", F.coalesce("component", "id").alias("centre")))
    apart = placed.join(centres, "key").where("component != centre")
    others = placed.join(apart.select("key").distinct(), "key", "left_semi")
    pairs = _close_pairs(apart.join(signatures, "id"), others.join(signatures, "id"), similarity)
    more = _confirmed(pairs, sets, similarity)
    groups = connected_components(links.union(more))

    return (members.join(groups, "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that near_duplicate_groups doesn't keep, with their own columns."""
    groups = near_duplicate_groups(documents.select("doc_id", "text"), shingle_words, similarity)
    return documents.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(
        *own_columns(documents))

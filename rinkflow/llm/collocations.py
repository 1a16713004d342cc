"""Phrases whose words occur together more often than apart, mined with stripes.

A stripe belongs to a word and counts what follows it: the next word, in a second
pass the next two or three. Each task builds the stripes of its texts; stripes
of one word meet after a single shuffle and are added up entry by entry. The
merged stripes hold the counts of all phrases of two to four words: what a phrase
can be extended by, how frequent its beginnings are, and whether a longer phrase
stands in for it.

A phrase can only be frequent if all shorter ones within it are, so the second pass
leaves out what the first has ruled out, and the first all rare words. They ask a bitmap
of fixed size, which may let an infrequent phrase through but never loses a frequent one.
Phrases of four words have no pass of their own: the same ones would be sent again from
every stretch of text, and both texts and phrases grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored
from rinkflow.llm.text import mix

LONGEST = 4
MIN_COUNT = 30
COVERED = 80  # percent of a phrase's occurrences inside one longer phrase
TOP = 2000

BITS = 1 << 27
# Words with more than a thousandth of all occurrences have their stripes cut in parts.
HEAVY_SHARE = 1000
PARTS = 64

# Texts are taken apart in stretches of about this size, and so many of their phrases are counted at once.
SLICE_BYTES = 1 << 21
PHRASES_AT_ONCE = 1_500_000

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """The words of some texts in order."""

    ids: np.ndarray     # a 64-bit hash of language and word
    pieces: np.ndarray  # words of one piece of one text share a number
    rows: np.ndarray    # the row of each word's text
    starts: np.ndarray  # where each word lies in the lower-cased bytes
    ends: np.ndarray
    data: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, np.uint64(base))
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word from running sums of its bytes times powers of a base."""
    found = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low, high = starts[at], ends[upto - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_SYMBOLS[data[low:high]] * _powers(_BASE, high - low), out=sums[1:])
        held = (sums[ends[at:upto] - low] - sums[starts[at:upto] - low]) * _powers(inverse, high - low)[starts[at:upto] - low]
        found[at:upto] = mix(held ^ (ends[at:upto] - starts[at:upto]).astype(np.uint64))
        at = upto
    return found


def split_words(texts: pa.Array, seeds: np.ndarray) -> Words:
    """The words of a column of texts; `seeds` has a 64-bit value per text's language."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        data = np.empty(0, np.uint8)
    else:
        data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    bounds = offsets - offsets[0]
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == _WORD, [False]])
    # A text ends every word, also where the next text follows without a blank.
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    rows = np.searchsorted(bounds, starts, "right") - 1
    pieces = np.searchsorted(np.flatnonzero(kind == _BREAK), starts) + rows
    return Words(mix(_hashes(data, starts, ends) ^ seeds[rows]), pieces, rows, starts, ends, data)


def _language_seeds(langs: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Per row a language's hash and number, and the names by number; null is und."""
    held = langs.fill_null("und").dictionary_encode()
    names = held.dictionary.to_pylist()
    joined = "".join(names).encode()
    ends = np.cumsum([len(name.encode()) for name in names], dtype=np.int64)
    hashes = mix(_hashes(np.frombuffer(joined, np.uint8), np.append(0, ends[:-1]), ends) + np.uint64(1)) if names else (
        np.empty(0, np.uint64))
    codes = held.indices.to_numpy()
    return hashes[codes], codes, names


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the hashes of words in a row."""
    joined = words[-1]
    for word in reversed(words[:-1]):
        joined = word ^ (joined << np.uint64(21) | joined >> np.uint64(43))
    return joined


def _joined_column(words: list[str]) -> Column:
    """The same in SQL, over columns that hold word hashes."""
    joined = F.col(words[-1])
    for word in reversed(words[:-1]):
        joined = F.col(word).bitwiseXOR(F.shiftleft(joined, 21).bitwiseOR(F.shiftrightunsigned(joined, 43)))
    return joined


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, in batches of bounded total text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def dictionary(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent words with their language and hash, and per language a row without word for all words."""
    def count(batches):
        for batch in _slices(batches):
            seeds, languages, names = _language_seeds(batch.column("lang"))
            words = split_words(batch.column("text"), seeds)
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            texts = [words.data[s:e].tobytes() for s, e in zip(words.starts[first], words.ends[first])]
            sizes = np.bincount(languages[words.rows], minlength=len(names))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids.view(np.int64), np.zeros(len(names), np.int64)])),
                pa.array([names[k] for k in languages[words.rows[first]]] + names, pa.string()),
                pa.array(texts + [None] * len(names), pa.binary()).cast(pa.string()),
                pa.array(np.concatenate([n, sizes]).astype(np.int64))], ["w0", "lang", "word", "n"])

    found = documents.mapInArrow(count, "w0 long, lang string, word string, n long")
    return stored(found.groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= min_count) | F.col("word").isNull()), "words")


def _bitmap(frequent: DataFrame, words: list[str]) -> bytes:
    """One bit per hash of the frequent phrases, BITS in all whatever their number."""
    bit = F.pmod(_joined_column(words), F.lit(BITS)) + 1  # buckets and their bits count from 1
    blocks = frequent.groupBy(F.call_function("bitmap_bucket_number", bit).alias("block")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", bit)).alias("bits"))
    held = bytearray(BITS // 8)
    for row in blocks.toLocalIterator():
        start = (row["block"] - 1) * len(row["bits"])
        held[start:start + len(row["bits"])] = row["bits"]
    return bytes(held)


def heavy_words(words: DataFrame, total: int) -> np.ndarray:
    """The words that hold more than 1 in HEAVY_SHARE of all occurrences, so at most that many."""
    rows = words.where(F.col("n") > F.lit(total / HEAVY_SHARE)).select("w0").collect()
    return np.array([row["w0"] for row in rows], np.int64).view(np.uint64)


def _possible(words: Words, bits: np.ndarray, sizes: range) -> list[np.ndarray]:
    """The words of each phrase of the smallest size that may be frequent, by position.

    With them come the next words up to the largest size, or 0 where the phrase can't be frequent with them.
    """
    count, known = len(words.ids), sizes[0] - 1
    ids = np.append(words.ids, np.zeros(sizes[-1], np.uint64))
    pieces = np.append(words.pieces, np.full(sizes[-1], -1))
    bit = _joined([ids[k:len(ids) - known + 1 + k] for k in range(known)]) & np.uint64(BITS - 1)
    frequent = bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1

    def holds(size: int) -> np.ndarray:
        inside = pieces[:count] == pieces[size - 1:size - 1 + count]
        return np.all([inside, *[frequent[k:k + count] for k in range(size - known + 1)]], axis=0)

    at = np.flatnonzero(holds(sizes[0]))
    return [ids[at + k] for k in range(sizes[0])] + [
        np.where(holds(size)[at], ids[at + size - 1], np.uint64(0)) for size in sizes[1:]]


def _counted(words: list[np.ndarray], least: int, heavy: np.ndarray) -> pa.RecordBatch:
    """The stripes of phrases; a part has all phrases with the same first `least` words."""
    part = np.where(np.isin(words[0], heavy), mix(_joined(words[1:least])) % np.uint64(PARTS), np.uint64(0))
    sort = np.lexsort((mix(_joined(words[1:])), mix(words[0] + part)))
    part, words = part[sort], [word[sort] for word in words]
    # The words themselves are compared, so equal hashes of different phrases do no harm.
    changed = lambda columns: np.any([c[1:] != c[:-1] for c in columns], axis=0)
    new_stripe = np.ones(len(part), bool)
    new_stripe[1:] = changed([words[0], part])
    new_entry = new_stripe.copy()
    new_entry[1:] |= changed(words)
    entries, begins = np.flatnonzero(new_entry), np.flatnonzero(new_stripe)
    offsets = pa.array(np.searchsorted(entries, np.append(begins, len(part))), pa.int32())
    listed = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values))
    return pa.RecordBatch.from_arrays([
        pa.array(words[0][begins].view(np.int64)), pa.array(part[begins].astype(np.int32)),
        *[listed(word[entries].view(np.int64)) for word in words[1:]],
        listed(np.diff(np.append(entries, len(part))).astype(np.int32))],
        ["w0", "part", *[f"w{k}" for k in range(1, len(words))], "n"])


def stripes(documents: DataFrame, frequent: DataFrame, sizes: range, heavy: np.ndarray) -> DataFrame:
    """Per word (w0) and part: the words that follow (w1, w2, ...) in phrases of these sizes, and how often.

    `frequent` has the phrases one word shorter than the smallest size. A phrase that can't be
    frequent with its next word has 0 from there on. Rows of one word come from many
    tasks and still have to be added up.
    """
    known = documents.sparkSession.sparkContext.broadcast(_bitmap(frequent, [f"w{k}" for k in range(sizes[0] - 1)]))

    def build(batches):
        bits = np.frombuffer(known.value, np.uint8)
        held, count = [], 0
        for batch in _slices(batches):
            words = split_words(batch.column("text"), _language_seeds(batch.column("lang"))[0])
            held.append(_possible(words, bits, sizes))
            count += len(held[-1][0])
            if count >= PHRASES_AT_ONCE:
                yield _counted([np.concatenate(column) for column in zip(*held)], sizes[0], heavy)
                held, count = [], 0
        if count:
            yield _counted([np.concatenate(column) for column in zip(*held)], sizes[0], heavy)

    following = ", ".join(f"w{k} array<long>" for k in range(1, sizes[-1]))
    return documents.mapInArrow(build, f"w0 long, part int, {following}, n array<int>")


def merged(built: DataFrame, sizes: range, min_count: int = MIN_COUNT) -> DataFrame:
    """Stripes added up entry by entry: the frequent phrases (w0, w1, ...) with their counts.

    Phrases shorter than the largest size have null for the words they lack.
    """
    following = [f"w{k}" for k in range(1, sizes[-1])]
    met = built.repartition("w0", "part").select("w0", "part", F.inline(F.arrays_zip(*following, "n")))
    keys = ["w0", "part", *following]
    summed = met.groupBy(*keys).agg(F.sum("n").alias("n"))
    if len(sizes) > 1:
        # w0 and part stay as they are, so the rows of a stripe aren't shuffled again.
        none = F.lit(None).cast("long")
        begun = [F.struct(*[(F.col(word) if k < size else none).alias(word) for k, word in enumerate(following, 1)])
                 for size in sizes]
        summed = summed.select("w0", "part", "n", F.inline(F.array(*begun))).groupBy(*keys).agg(F.sum("n").alias("n"))
        for size in sizes[1:]:
            summed = summed.where(F.coalesce(F.col(f"w{size - 1}") != 0, F.lit(True)))
    return summed.where(F.col("n") >= min_count).drop("part")


def _longer(shorter: DataFrame, phrases: DataFrame, order: int) -> DataFrame:
    """Phrases with language, words and the counts of all their beginnings and ends.

    Both come from the phrase without its last and without its first word.
    """
    words = [f"w{k}" for k in range(order)]
    heads = shorter.select(*words[:-1], "lang", F.col("text").alias("__start"),
                           F.array_append("heads", F.col("n")).alias("heads"))
    tails = shorter.select(*[F.col(f"w{k}").alias(f"w{k + 1}") for k in range(order - 1)],
                           F.element_at("text", -1).alias("__last"), F.array_append("tails", F.col("n")).alias("tails"))
    return phrases.join(heads, words[:-1]).join(tails, words[1:]).select(
        *words, "lang", F.array_append("__start", F.col("__last")).alias("text"), "heads", "tails", "n")


def _kept(phrases: DataFrame, longer: DataFrame | None, order: int) -> DataFrame:
    """Phrases that no phrase with one more word stands in for.

    If a much longer phrase covers this one, so does one with a single word more.
    """
    words = [f"w{k}" for k in range(order)]
    if longer is None:
        return phrases
    after = longer.groupBy(*words).agg(F.max("n").alias("most"))
    before = longer.select(*[F.col(f"w{k + 1}").alias(f"w{k}") for k in range(order)], "n").groupBy(*words).agg(
        F.max("n").alias("most"))
    most = after.union(before).groupBy(*words).agg(F.max("most").alias("most"))
    return phrases.join(most, words, "left").where(F.coalesce(100 * F.col("most") < COVERED * F.col("n"), F.lit(True)))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Per language its best phrases of two to four words: rank, phrase, a, l, r, n and score.

    `documents` has text and lang. Words are runs without space and tab, A-Z
    lower-cased; phrases don't reach over `. , ; : ! ?` and line breaks. `a` counts the phrase,
    `l` and `r` its first and second part at the cut where they hold together
    worst, and the score is 2,000,000 a / (l + r), rounded down; of equal cuts the
    first counts. `n` counts all words of the language. Phrases with fewer than
    `min_count` occurrences are left out, and those that lie within one longer
    phrase at least 80 times in 100. Ties go to the more frequent phrase, then in
    byte order. A null language is `und`, a null text has no words, repeated rows
    count each, and without documents there are no rows.
    """
    documents = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counted = dictionary(documents, min_count)
    languages = counted.where("word is null").select(F.col("lang").alias("__lang"), F.col("n").alias("__words"))
    total = languages.agg(F.sum("__words")).first()[0] or 0
    none = F.array().cast("array<bigint>")
    levels = [counted.where("word is not null").select(
        "w0", "lang", F.array("word").alias("text"), none.alias("heads"), none.alias("tails"), "n")]
    heavy = heavy_words(levels[0], total)
    for sizes in (range(2, 3), range(3, LONGEST + 1)):
        found = stored(merged(stripes(documents, levels[-1], sizes, heavy), sizes, min_count), "stripes")
        for order in sizes:
            phrases = found.where(F.col(f"w{order - 1}").isNotNull())
            if order < sizes[-1]:
                phrases = phrases.where(F.col(f"w{order}").isNull())
            levels.append(stored(_longer(levels[-1], phrases.select(*[f"w{k}" for k in range(order)], "n"), order), "phrases"))

    candidates = None
    for order in range(2, LONGEST + 1):
        longer = levels[order] if order < LONGEST else None
        kept = _kept(levels[order - 1], longer, order).select("lang", "text", "heads", "tails", "n")
        candidates = kept if candidates is None else candidates.union(kept)

    def cut(head: Column, k: Column) -> Column:
        tail = F.element_at("tails", -(k + 1))
        # 28 digits hold the product; the quotient is at most a million.
        score = F.floor(F.call_function("div", F.lit(2_000_000).cast("decimal(8,0)") * F.col("n").cast("decimal(20,0)"),
                                        head.cast("decimal(20,0)") + tail.cast("decimal(20,0)")))
        return F.struct(score.alias("score"), k.alias("k"), head.alias("l"), tail.alias("r"))

    scored = candidates.withColumn("cut", F.array_min(F.transform("heads", cut))).select(
        "lang", F.array_join("text", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = (F.col("score").desc(), F.col("a").desc(), "phrase")
    # The best of each part first, so that a large language isn't sorted by one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = scored.withColumn("__place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(
        F.col("__place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(
        F.col("rank") <= top)
    return ranked.join(languages, F.col("lang") == F.col("__lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
        F.col("__words").alias("n"), F.col("score").cast("long").alias("score"))

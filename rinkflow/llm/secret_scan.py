"""Secrets in documents: known forms, plus long tokens that are too random to be words.

Assignments to secret names, access key ids and long hex runs have patterns.
Every other long token with letters and digits goes through a battery of
randomness tests under the encoding that its characters suggest: a chi-squared
test of the alphabet's uniformity, a runs test and a test of serial correlation.
Ordinary text passes such tests now and then, and the shorter the oftener. So the
words before each token, written together and cut to its length, are tested too:
they say how often text of that length looks as random, and the
Benjamini-Hochberg procedure over all tokens sets the limit for each length.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored

# Kind -> pattern and the check of its matches. A match that fails is dropped.
_NAMES = r"(?ai:password|passwd|secret|token|api_?key)"
KINDS = {
    "assign": (re.compile(_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), lambda m: True),
}
RANDOM = "random"
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
# The smallest alphabet that holds all characters of a token is taken for its encoding.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "lower base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed": _UPPER + _LOWER + _DIGITS + "-_+/",
}
_PLACES = {name: {symbol: k for k, symbol in enumerate(symbols)} for name, symbols in ENCODINGS.items()}
GROUPS = 9

# Tokens are compared with text of their length class, and scores in steps.
LENGTHS = (24, 28, 32, 40, 48, 64, 96)
STEPS = 50
FALSE_SHARE = 0.05


def encoding(token: str) -> str:
    symbols = set(token)
    return next(name for name, places in _PLACES.items() if symbols <= places.keys())


def uniformity(places: np.ndarray, size: int) -> float:
    """Chi-squared test of the symbols' counts in nine groups of the alphabet (8 degrees of freedom)."""
    share = np.bincount(np.arange(size) * GROUPS // size, minlength=GROUPS) / size
    seen = np.bincount(places * GROUPS // size, minlength=GROUPS)
    half = float(((seen - share * len(places)) ** 2 / (share * len(places))).sum()) / 2
    return math.exp(-half) * sum(half ** k / math.factorial(k) for k in range(4))


def runs(places: np.ndarray, size: int) -> float:
    """Wald-Wolfowitz test of the runs in the lower and the upper half of the alphabet."""
    upper = places * 2 >= size
    n, high = len(upper), int(upper.sum())
    if high in (0, n):
        return 2.0 ** (1 - n)
    product = 2 * high * (n - high)
    spread = product * (product - n) / (n * n * (n - 1))
    found = 1 + int((upper[1:] != upper[:-1]).sum())
    return math.erfc(abs(found - 1 - product / n) / math.sqrt(2 * spread)) if spread else 1.0


def serial_correlation(places: np.ndarray) -> float:
    """Test of the correlation between each symbol and the next, the last followed by the first."""
    n, total, squares = len(places), float(places.sum()), float((places * places).sum())
    if n * squares == total * total:
        return 0.0
    found = (n * float((places * np.roll(places, 1)).sum()) - total * total) / (n * squares - total * total)
    return math.erfc(abs(found + 1 / (n - 1)) * (n - 1) / n * math.sqrt((n - 2) / 2))


def randomness(token: str) -> float:
    """Probability that random symbols fail one of the three tests as clearly as this token (1: looks random)."""
    token = token.rstrip("=")
    known = _PLACES[encoding(token)]
    places = np.fromiter((known[symbol] for symbol in token), np.int64, len(token))
    worst = min(uniformity(places, len(known)), runs(places, len(known)), serial_correlation(places))
    return 1 - (1 - min(worst, 1.0)) ** 3


def _cell(token: str) -> tuple[int, int]:
    """Length class and score step."""
    return int(np.searchsorted(LENGTHS, len(token), "right")), int(randomness(token) * STEPS)


def scan(text: str | None) -> tuple[list, list, list]:
    """Spans of the known forms, other long tokens with their cell, and the cells of the text before them."""
    text = text or ""
    known = sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, valid)) in enumerate(KINDS.items())
                   for m in pattern.finditer(text) if valid(m))
    tokens, ordinary, passed, covered, words_from = [], [], 0, -1, 0
    for m in TOKEN.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            covered = max(covered, known[passed][3])
            passed += 1
        if covered > m.start() or not re.search("[0-9]", m[0]) or not re.search("[A-Za-z]", m[0]):
            continue
        tokens.append((m.start(), m.end(), *_cell(m[0])))
        before = re.sub("[^A-Za-z0-9]", "", text[max(words_from, m.start() - 2 * len(m[0])):m.start()])[-len(m[0]):]
        words_from = m.end()
        if len(before) >= 20:
            ordinary.append(_cell(before))
    return [(kind, start, end) for start, _, kind, end in known], tokens, ordinary


def limits(tokens: dict[tuple[int, int], int], ordinary: dict[tuple[int, int], int],
           false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per length class the lowest score step to report, so that few reports are ordinary text.

    A step's p-value is the share of ordinary text of that length that looks at
    least as random. Both tables have at most (length classes) x (steps) cells.
    """
    def p_value(length: int, step: int) -> float:
        of_length = {s: n for (held, s), n in ordinary.items() if held == length}
        return (1 + sum(n for s, n in of_length.items() if s >= step)) / (1 + sum(of_length.values()))

    ranked = sorted((p_value(*cell), cell, n) for cell, n in tokens.items())
    total, rank, reported = sum(tokens.values()), 0, 0
    for k, (p, _, n) in enumerate(ranked):
        rank += n
        if p * total <= false_share * rank:
            reported = k + 1
    lowest: dict[int, int] = {}
    for _, (length, step), _ in ranked[:reported]:
        lowest[length] = min(step, lowest.get(length, step))
    return lowest


def secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Per row: doc_id and `spans`, an array of (kind, start, end) by start in the whole text.

    Offsets count code points; ends are exclusive. Kinds are assign, access and
    hex, which may overlap, and random for tokens that no known form covers.
    Spans with one start come in that order. At most about `false_share` of the
    random spans are ordinary text. Null and empty texts have no spans, and rows
    that repeat a doc_id are returned each.
    """
    @F.pandas_udf("known array<struct<kind:string,start:long,end:long>>,"
                  "tokens array<struct<start:long,end:long,length:int,step:int>>,"
                  "ordinary array<struct<length:int,step:int>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(text) for text in texts], columns=["known", "tokens", "ordinary"])

    found = stored(documents.select("doc_id", scanned("text").alias("__found")).select("doc_id", "__found.*"), "secrets")

    def cells(column: str) -> dict[tuple[int, int], int]:
        counted = found.select(F.explode(column).alias("c")).groupBy("c.length", "c.step").count()
        return {(row["length"], row["step"]): row["count"] for row in counted.collect()}

    lowest = limits(cells("tokens"), cells("ordinary"), false_share)

    def reported(token: Column) -> Column:
        return reduce(Column.__or__, [(token["length"] == length) & (token["step"] >= step)
                                      for length, step in lowest.items()], F.lit(False))

    random = F.transform(F.filter("tokens", reported), lambda t: F.struct(
        F.lit(RANDOM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(
        F.array(*map(F.lit, [*KINDS, RANDOM])), s["kind"]).alias("place"), s["kind"].alias("kind"), s["end"].alias("end"))
    sort = F.sort_array(F.transform(F.concat("known", random), order))
    return found.select("doc_id", F.transform(sort, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))

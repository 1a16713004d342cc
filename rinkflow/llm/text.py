"""Text helpers shared by the Python stages: words, hashes and bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts of one numpy pass together hold about this many characters.
CHUNK_CHARS = 2_000_000


def in_chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded total length; null becomes empty."""
    chunk, size = [], 0
    for text in texts:
        text = text or ""
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    if not words:
        return np.empty(0, np.uint64)
    items = np.empty(len(words), dtype=object)
    items[:] = words
    return pd.util.hash_array(items, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per window of `size` consecutive word hashes (none if fewer words)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = np.full(count, np.uint64(size))
    for k in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    return mix(rolled)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for evaluation and never trained on."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

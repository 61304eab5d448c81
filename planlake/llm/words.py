"""Helpers of the corpus operators: words and their hashes inside Python tasks, and free column names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_MULTIPLIER = 0x9E3779B97F4A7C15


def free_name(df: DataFrame, wanted: str) -> str:
    """wanted, or wanted with underscores added until no column of df has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, one at a time; a null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word; words are split at ASCII white space only."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of size consecutive words; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += words[i : i + n]
    return total


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, a text without words has none."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words

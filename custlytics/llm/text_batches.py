"""Helpers for Arrow batches of texts: bounded slices and words stored once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at a time in a Python worker; one longer text makes a slice of its own.
SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], text_column: str,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rows with their non-null texts, in slices of about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(text_column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(ends, np.arange(size, ends[-1] + size, size), side="right")
        start = 0
        for end in [*np.unique(cuts), batch.num_rows]:
            end = min(max(int(end), start + 1), batch.num_rows)
            if start < end:
                yield batch.slice(start, end - start), texts.slice(start, end - start)
                start = end


def distinct_parts(lists: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For a list array of strings: an index per part, the distinct parts, and where each list starts."""
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return coded.indices.to_numpy(), coded.dictionary, offsets - offsets[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; zero where they are equal."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class BoundedCache(dict):
    """Remembers results by key and starts afresh when full, so that a long-lived worker keeps its size."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words between white space: an index per word, the distinct words, and where each text's words start."""
    spaced = pc.utf8_trim(pc.replace_substring_regex(texts, r"[\x20\x09-\x0D]+", " "), " ")
    codes, words, starts = distinct_parts(pc.split_pattern(spaced, " "))
    words = words.to_pylist()
    filled = np.array([bool(w) for w in words], bool)[codes]  # an empty text splits into one empty part
    return codes[filled], words, np.concatenate([[0], np.cumsum(filled)])[starts]


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any run of values in a sequence, from prefix sums modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        one = np.ones(1, np.uint64)
        powers = lambda base: np.concatenate([one, np.cumprod(np.full(len(values), base, np.uint64))])
        self.back = powers(pow(self.BASE, -1, 1 << 64))
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(self.BASE)[:-1], dtype=np.uint64)])

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """One hash per run; runs of different length differ."""
        value = (self.total[start + length] - self.total[start]) * self.back[start]
        return mix(value + np.asarray(length).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

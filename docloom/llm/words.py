"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of anything but ASCII white space, with A-Z lowered; in UTF-8 both
rules work on bytes. A word's hash is a polynomial over its bytes, read from
running sums, so a whole Arrow batch is hashed without a loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; no two values meet."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


@dataclass
class Words:
    """``hashes[first[k]:first[k + 1]]`` are the words of text k, in order."""

    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> Words:
        """Hashes of all runs of ``n`` words within a text; a shorter text with words is one run."""
        counts = np.diff(self.first)
        if not len(self.hashes):
            return Words(self.hashes, self.first)
        joined = np.zeros(len(self.hashes), np.uint64)
        for k in range(n):
            rest = len(joined) - k
            if rest <= 0:
                break
            joined[:rest] += mix(self.hashes[k:] + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = np.arange(len(joined)) - np.repeat(self.first[:-1], counts)
        keep = place + n <= np.repeat(counts, counts)
        for text in np.flatnonzero((counts > 0) & (counts < n)).tolist():
            own = self.hashes[self.first[text] : self.first[text + 1]]
            k = np.arange(1, len(own) + 1, dtype=np.uint64)
            joined[self.first[text]] = np.sum(mix(own + k * _ODD)) + np.uint64(len(own))
            keep[self.first[text]] = True
        made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        return Words(mix(joined[keep]), np.concatenate([[0], np.cumsum(made)]))


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes of text, which bounds the memory of the arrays made from it."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a space after each, and where each text starts; null texts are empty."""
    parts = [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    joined = b" ".join([*parts, b""]) if parts else b""
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def split_words(column: pa.Array) -> Words:
    """The words of every text of an Arrow column."""
    data, first = text_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(first), np.int64))
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1), append=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    # powers restart in every word, so a word's value does not depend on its place
    powers = np.cumprod(np.full(int((ends - starts).max(initial=1)), _ODD | np.uint64(1)))
    place = np.arange(len(data))
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    place -= np.maximum.accumulate(np.where(is_start, place, 0))
    values = _BYTE_VALUES[data] * powers[np.minimum(place, len(powers) - 1)]
    values[space] = 0
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return Words(mix(sums[ends] - sums[starts]), np.searchsorted(starts, first))

"""Vectorised words and shingles of whole Arrow string batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Words are known by 64-bit hashes, worked out for a whole block of texts at
once with prefix sums instead of one Python call per word. Texts are cut into blocks of bounded size
first, so memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SHINGLE = 5

_RNG = np.random.default_rng(20240513)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
EXACT_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)  # as _BYTE, but upper case differs
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a block of texts, in order: hash, byte range in ``data``, and per text the range of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # texts + 1 entries: words of text i are first[i] .. first[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes each; a longer text is a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > most:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null counts as empty) and the offset where each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    """Find and hash the words of every text of an Arrow string array."""
    data, offsets = bytes_of(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    begins[1:] &= ~inside[:-2] | fresh[1:-1]
    ends = inside[:-1] & (~inside[1:] | fresh[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """64-bit hashes of byte ranges, from the value that each byte stands for."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def shingles(found: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in order, and per text the range of its runs. A text of
    fewer words gives its whole word sequence as its only run; a text without words gives none."""
    count = np.diff(found.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(found.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    left = np.repeat(found.first[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = left > i
        out = out * _STEP + np.where(there, found.hash[np.minimum(at + i, max(len(found.hash) - 1, 0))], np.uint64(0)) if len(at) else out
    return mix(out), first


def endings(found: Words, groups: int, size: int = 3) -> np.ndarray:
    """Group number of each word by its last ``size`` bytes."""
    out = np.zeros(len(found.end), np.uint64)
    for i in range(size):
        at = found.end - 1 - i
        out = out * _STEP + np.where(at >= found.start, _BYTE[found.data[np.maximum(at, 0)]], np.uint64(7))
    return (mix(out) % np.uint64(groups)).astype(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _SPACE[data]


def shingle_sets(texts: pa.Array | Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and per text their range."""
    values, first = shingles(texts if isinstance(texts, Words) else words(texts), size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]

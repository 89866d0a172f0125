"""Split whole Arrow text columns into hashed words with numpy, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space and the five ASCII control characters from tab to carriage return end a word.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but digits and lower-case letters ends a word (upper case is folded first).
NON_ALPHANUMERIC = np.ones(256, bool)
NON_ALPHANUMERIC[0x30:0x3A] = NON_ALPHANUMERIC[0x61:0x7B] = NON_ALPHANUMERIC[0x80:] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

# Text bytes handled at once; a longer single text is still handled whole.
SLICE_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: those of text i are ``first[i]:first[i + 1]``.

    ``start`` and ``end`` are byte offsets into ``data``; ``hash`` identifies a word by its
    64-bit value.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 20))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums of them don't cancel out."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start up to its end."""
    up, down = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of consecutive texts and where each begins, with the end of the last; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z folded."""
    return _LOWER[data]


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """Words of each text; a null text has none. ``lower`` folds A-Z before anything else."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_bytes(data)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(0, np.uint64), data)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    stops[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(np.searchsorted(start, offsets), start, end, byte_hashes(data, start, end), data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (none if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * 0xBF58476D1CE4E5B9 % 2**64
        total += hashes[k : k + count] * np.uint64(factor)
    return mix(total)


def ranges(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start up to its end."""
    up, down = _power(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, or as many list items, one row at least."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = np.asarray(length(values).fill_null(0), np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def longs(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit column that Spark keeps."""
    return pa.array(values.view(np.int64))

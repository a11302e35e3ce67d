"""Words, shingles and hashes of whole batches of UTF-8 texts in numpy.

Texts arrive as Arrow string columns. They are read as bytes, a few hundred
kilobytes at a time, so memory stays bounded however many or long they are. A
null text counts as an empty one.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. Hashes are 64-bit polynomials over random byte values, so the hash of
any stretch of bytes comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 14
SHINGLE_WORDS = 5

_RADIX = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class Words(NamedTuple):
    """Words of a chunk; those of text i are offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, byte offsets of the rows) of about `limit` bytes."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, first + CHUNK_ROWS)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences between 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the radix and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            for name, base in (("up", _RADIX), ("down", pow(_RADIX, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_POWERS = _Powers()


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Prefix sums from which `stretch_hashes` takes the hash of any stretch."""
    up, _ = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between starts and ends, wherever they stand."""
    _, down = _POWERS.to(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of the lower-cased words of each text of a chunk."""
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(stretch_hashes(prefix_hashes(data, _LOWER_VALUES), begins, ends), np.searchsorted(begins, offsets))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each hash with the size - 1 after it; the last ones lack some."""
    up, _ = _POWERS.to(size)
    out = hashes * up[0]
    for j in range(1, min(size, len(hashes))):
        out[:-j] += hashes[j:] * up[j]
    return out


def shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hashes of each text's runs of `size` words.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.offsets)
    values = rolling(words.hashes, size)
    keep = np.arange(len(values)) + size <= np.repeat(words.offsets[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        up, _ = _POWERS.to(size)
        at, total = words.offsets[short], np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            more = counts[short] > j
            total[more] += words.hashes[at[more] + j] * up[j]
        values[at], keep[at] = total, True
    counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return Words(mix(values[keep]), np.concatenate([[0], np.cumsum(counts)]))


def leftmost_least(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Least of the `width` values from each place on, and where it first stands."""
    if len(values) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    least, place, done = values, np.arange(len(values), dtype=np.int32), 1
    while done < width:
        step = min(done, width - done)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        done += step
    return least, place

"""Vectorised words, windows and hashes over Arrow batches of text.

Texts are handled as UTF-8 bytes: in UTF-8 every byte of a character outside
ASCII is 0x80 or above, so classes of ASCII characters can be told by byte.
A 64-bit hash stands for a word or window; two different ones among ``n``
share a hash with odds of about ``n * n / 2 ** 65``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 19

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words of digits, letters and anything outside ASCII, after lower-casing A-Z.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Words of anything but white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(which: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (0) or of its inverse (1)."""
    if len(_powers[which]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), _INVERSE if which else _BASE, np.uint64)
        table[0] = 1
        _powers[which] = np.multiply.accumulate(table)
    return _powers[which][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any byte range follows in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(0, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shift = _power(1, len(prefix))[starts]
    return mix((prefix[ends] - prefix[starts]) * shift + (ends - starts).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` with their texts' bytes and row offsets.  NULL texts are empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        own = offsets[at:end + 1]
        yield batch.slice(at, end - at), data[own[0]:own[-1]], own - own[0]
        at = end


def spelled(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts as they are: their bytes without what is between them, their sizes, and each row's range of words."""
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    sizes = np.flatnonzero(inside & (~after | edge[1:])) + 1 - starts
    return data[inside], sizes, np.searchsorted(starts, offsets)


def as_strings(letters: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The words that ``spelled`` found, one value each."""
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)]), pa.py_buffer(letters)])


@dataclass
class Words:
    """Words of several texts: byte ranges, hashes, and each row's range of words in ``rows``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes of ``kind`` in each lower-cased text."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    begin = inside[1:] & ~inside[:-1]
    finish = inside[:-1] & ~inside[1:]
    # A text may end where the next begins inside what looks like one run.
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    begin[joints] = finish[joints] = True
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish)
    return Words(starts, ends, range_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every ``size``-word window that stays within its row."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += w.hashes[j:j + n] * _STEP[j]
    last = np.repeat(w.rows[1:], np.diff(w.rows))[:n]
    first = np.flatnonzero(np.arange(n) + size <= last)
    return first, mix(total[first] + np.uint64(size))


#: Bits of a filter that tells wanted hashes from most others: 16 MB, however many are wanted.
FILTER_BITS = 1 << 27


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap with the slot of every value of the ``bigint`` column ``hash``; the driver gets the bitmap alone."""
    slot = F.pmod("hash", F.lit(FILTER_BITS))
    made = hashes.select((slot / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))").alias("bit"))
    rows = made.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; all that are in it pass."""
    slot = hashes.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

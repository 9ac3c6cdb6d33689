"""Vectorised word hashing over the text buffers of Arrow batches.

A batch's text column is one run of UTF-8 bytes with an offset per document.
The functions here find all words of many documents at once and give every word
a 64-bit hash, without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_random = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(27)  # places in a slice; the other bits of a value decide which is smallest
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, size: int) -> np.ndarray:
    """1, p, p², … modulo 2⁶⁴ for the multiplier or its inverse, kept between calls."""
    if len(_powers[which]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _ODD if which == "up" else _INVERSE)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Consecutive documents of a batch: ``ids`` and their bytes in one buffer."""

    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray  # one more than there are documents


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Documents of ``(id, text)`` batches in slices of about ``most`` bytes; null text is empty."""
    for batch in batches:
        ids, text = batch.column(0), batch.column(1).cast(pa.large_binary()).fill_null(b"")
        if not len(text):
            continue
        raw = text.buffers()
        offsets = np.frombuffer(raw[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            own = offsets[first : last + 1]
            yield Slice(ids.slice(first, last - first), data[own[0] : own[-1]], own - own[0])
            first = last


class RangeHashes:
    """64-bit hashes of any ranges of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", len(values)), out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHashes:
        return cls(_BYTE_CODES[data])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * _power("down", len(self._sums))[start])

    def of_every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from each position on."""
        count = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:count]) * _power("down", count))


@dataclass
class Words:
    """All words of a slice: byte positions, hash, document number; ``first[d]`` starts document d."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")
NOT_SPACE = ~WHITE_SPACE
ALPHANUMERIC = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def words_of(part: Slice, letters: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``letters`` bytes in each document; ``lower`` folds A-Z into a-z."""
    data, size = part.data, len(part.data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = letters[data]
    edge = np.zeros(size + 1, bool)
    edge[part.offsets] = True
    before = np.zeros(size + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[0x41:0x5B] = codes[0x61:0x7B]
    value = RangeHashes(codes[data]).of(start, end)
    first = np.searchsorted(start, part.offsets)
    return Words(start, end, value, np.repeat(np.arange(len(first) - 1), np.diff(first)), first)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the position of the first, documents not heeded."""
    count = max(0, len(hashes) - size + 1)
    value = np.zeros(count, np.uint64)
    for k in range(size):
        value = value * _ODD + hashes[k : k + count]
    return mixed(value)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[size - 1 : size - 1 + count])


def chosen_places(values: np.ndarray, size: int) -> np.ndarray:
    """For every ``size`` consecutive values, the place of the smallest, the first of equals."""
    place = np.arange(len(values), dtype=np.uint64)
    low = window_minima(values >> _PLACE_BITS << _PLACE_BITS | place, size)
    return (low & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)

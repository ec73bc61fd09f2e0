"""Vectorised views of text columns: words, byte windows and their hashes.

The functions work on the UTF-8 buffer of an Arrow string column, a slice of
about a megabyte at a time, so that the memory of a task does not depend on
the batch size. All hashes are 64-bit, depend on content alone and are the
same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20_240_117))
_SYMBOLS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    """Consecutive rows of a column: ``data[bounds[i]:bounds[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: the byte range of each, and the range of words of each row."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string column in slices of at most ``limit`` bytes, or of one longer row; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield Slice(first, whole[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def words(part: Slice, separators: np.ndarray = BLANKS) -> Words:
    """Maximal runs of bytes that are no separators; a word never spans two rows."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    np.logical_not(separators[part.data], out=inside[1:-1])
    starts_at = inside[1:-1] & ~inside[:-2]
    ends_at = inside[1:-1] & ~inside[2:]
    filled = part.bounds[:-1][np.diff(part.bounds) > 0]
    starts_at[filled] = inside[1:-1][filled]
    before = filled[1:] - 1
    ends_at[before] = inside[1:-1][before]
    starts = np.flatnonzero(starts_at)
    return Words(starts, np.flatnonzero(ends_at) + 1, np.searchsorted(starts, part.bounds))


def _power(base: np.uint64, n: int, name: str) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[name] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= _STEP
    values ^= values >> np.uint64(29)
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each range."""
    n = len(data) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * _power(_BASE, n, "up")[:-1], out=sums[1:])
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    found = (sums[ends] - sums[starts]) * _power(inverse, n, "down")[starts]
    return mix(found + (ends - starts).astype(np.uint64) * _STEP)


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` consecutive items; empty if there are fewer."""
    if len(items) < length:
        return np.zeros(0, dtype=np.uint64)
    factor, size, power = int(_BASE), 1, items.astype(np.uint64)
    done, found = 0, None
    while True:
        if length & size:
            piece = power[done: done + len(items) - length + 1]
            found = piece.copy() if found is None else found * np.uint64(factor) + piece
            done += size
        size *= 2
        if size > length:
            return mix(found)
        power = power[: -size // 2] * np.uint64(factor) + power[size // 2:]
        factor = factor * factor % 2**64


def room(bounds: np.ndarray) -> np.ndarray:
    """For each item, how many items its row has from there on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def covered(flags: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a flagged window of ``length`` items."""
    steps = np.zeros(total + 1, dtype=np.int32)
    at = np.flatnonzero(flags)
    steps[at] += 1
    np.subtract.at(steps, at + length, 1) if len(at) < 64 else np.add(steps, -np.bincount(at + length, minlength=total + 1), out=steps, casting="unsafe")
    return np.cumsum(steps[:-1]) > 0


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed long that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))

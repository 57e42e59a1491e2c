"""Vectorised views of a text column inside Arrow tasks.

A record batch holds a text column as one run of UTF-8 bytes plus offsets.
These helpers cut it into blocks of bounded size and find words, hashes and
content-chosen anchors with NumPy, without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: Word separators: the blank and the ASCII controls from tab to carriage return.
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[list(SEPARATORS)] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# An odd multiplier has an inverse modulo 2**64, so the hash of any stretch
# comes from the difference of two running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch and their bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column (NULL read as empty) into blocks of about ``limit`` bytes.

    A text is never cut: one longer than the limit makes a block of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if str(column.type).startswith("large_") else np.int32
    _, places, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(places, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Block(row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def give_back() -> None:
    """Returns freed memory to the system; a worker would keep it for its next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _power(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        have = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if len(have) <= 4 * BLOCK_BYTES:  # tables for a rare huge text are not kept
            _powers[base] = have
    return have[:size]


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive bytes."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _power(_INVERSE, len(data) + 1 - size))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the number of words before it."""
    inside = ~IS_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # words do not run on into the next text
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor: first and past-last window, anchor's hash and place."""

    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    at: np.ndarray


def anchor_runs(grams: np.ndarray, window: int, gram: int, offsets: np.ndarray) -> Runs:
    """Groups the windows of ``window`` symbols by their anchor.

    ``grams[i]`` hashes the ``gram`` symbols from i on; a window's anchor is
    its gram of least hash, the leftmost of equals.  The choice depends on the
    window's content alone, so equal windows have equal anchors wherever they
    stand.  ``offsets`` are the texts' bounds; no window crosses one.
    """
    span = window - gram + 1
    n = int(offsets[-1]) - window + 1
    if n <= 0 or len(grams) < span:
        empty = np.zeros(0, np.int64)
        return Runs(empty, empty, np.zeros(0, np.uint64), empty)
    bits = np.uint64(31)  # places in the low bits: the leftmost of equals wins; the same at every size
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    wide = 1
    while 2 * wide <= span:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < span:
        least = np.minimum(least[: len(least) - (span - wide)], least[span - wide :])
    at = (least[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.ones(n, bool)
    for back in offsets[1:-1]:
        whole[max(0, back - window + 1) : back] = False
    change = np.flatnonzero(np.diff(at) != 0) + 1
    broken = np.flatnonzero(np.diff(whole.view(np.int8)) != 0) + 1
    first = np.union1d(np.r_[0, change], broken)
    stop = np.r_[first[1:], n]
    good = whole[first]
    first, stop = first[good], stop[good]
    return Runs(first, stop, grams[at[first]], at[first])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start .. start + length - 1``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)

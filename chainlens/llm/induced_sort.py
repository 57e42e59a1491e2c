"""Suffix order and common prefixes of a text, by induced sorting with queues on disk.

A suffix is of type L if it is greater than the one that starts a byte later,
else of type S; an S suffix after an L suffix is a seed.  Once the seeds are
in order, scanning all suffixes upwards yields the L suffixes in order, and
scanning them downwards the S suffixes.  The queues that carry the suffixes
between the scans live on disk: the byte a suffix starts with is its
priority, and equals leave in the order they came.  Each tuple holds the
suffix's place and how many bytes it shares with its neighbour, up to a depth;
deeper differences do not matter, and suffixes that agree so far are equal.
The seeds are ordered in memory, at some thirty bytes for each byte of text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from chainlens.llm.arrow_text import stretch_hashes

TUPLE = np.dtype([("place", "<i8"), ("shared", "u1")])
#: Tuples handled at once.
CHUNK = 1 << 18


def scratch(size: int, dtype: type | np.dtype) -> np.ndarray:
    """An array in an unnamed file of this task, gone when the task ends."""
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, dtype, "w+", shape=(max(1, size),))[:size]


class Queues:
    """Tuples by first byte, in order of arrival, kept on disk; reading leaves them in place."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()
        self.end = 0
        self.parts: list[list[tuple[int, int]]] = [[] for _ in range(256)]

    def push(self, first_bytes: np.ndarray, tuples: np.ndarray) -> None:
        """Appends tuples that are grouped by their first byte."""
        self.file.seek(self.end)
        self.file.write(tuples.data)
        cuts = np.r_[0, np.flatnonzero(np.diff(first_bytes)) + 1, len(tuples)].tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            self.parts[first_bytes[a]].append((self.end + a * TUPLE.itemsize, b - a))
        self.end += tuples.nbytes

    def _read(self, at: int, count: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(count * TUPLE.itemsize), TUPLE)

    def upwards(self, byte: int) -> Iterator[np.ndarray]:
        """The tuples of a byte, with those that arrive meanwhile."""
        done = 0
        while done < len(self.parts[byte]):
            now, size = [], 0
            while done < len(self.parts[byte]) and size < CHUNK:
                now.append(self._read(*self.parts[byte][done]))
                size += len(now[-1])
                done += 1
            yield np.concatenate(now)

    def downwards(self, byte: int) -> Iterator[np.ndarray]:
        """The same tuples from the last to the first, each with what it shares with the one after it."""
        after = 0
        for at, count in reversed(self.parts[byte]):
            part = self._read(at, count)[::-1].copy()
            before = int(part["shared"][-1])
            part["shared"][1:] = part["shared"][:-1]
            part["shared"][0] = after
            after = before
            yield part


def types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes.  The end of the text is less than any byte."""
    small = scratch(len(text), bool)
    after, kind = -1, False  # the byte that follows, and its suffix's type
    for end in range(len(text), 0, -CHUNK):
        part = text[max(0, end - CHUNK) : end]
        step = np.flatnonzero(part[1:] != part[:-1])
        # The run at the part's end goes on as what follows it says.
        last = kind if part[-1] == after else int(part[-1]) < after
        rises = np.r_[part[step] < part[step + 1], last]
        small[end - len(part) : end] = np.repeat(rises, np.diff(np.r_[-1, step, len(part) - 1]))
        after, kind = int(part[0]), bool(small[end - len(part)])
    return small


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, at most ``depth``; compares eight at a time."""
    shared = np.minimum(depth, len(text) - np.maximum(a, b))
    eight = np.ndarray(max(0, len(text) - 7), "<u8", text, strides=(1,)) if len(text) > 7 else np.zeros(0, "<u8")
    left = np.flatnonzero(np.maximum(a, b) + 8 <= len(text))
    tail = np.flatnonzero(np.maximum(a, b) + 8 > len(text))
    done = 0
    while len(left) and done < depth:
        differ = eight[a[left] + done] ^ eight[b[left] + done]
        apart = differ != 0
        lowest_bit = differ[apart] & (~differ[apart] + np.uint64(1))
        same = (np.frexp(lowest_bit.astype(np.float64))[1] - 1) // 8
        shared[left[apart]] = np.minimum(shared[left[apart]], done + same)
        left = left[~apart]
        done += 8
        near_end = np.maximum(a[left], b[left]) + done + 8 > len(text)
        tail = np.r_[tail, left[near_end]]
        left = left[~near_end]
    for k in tail.tolist():  # fewer than eight bytes are left
        x, y = int(a[k]), int(b[k])
        n = 0
        while n < shared[k] and text[x + n] == text[y + n]:
            n += 1
        shared[k] = n
    return shared


def _levels(size: int) -> np.ndarray:
    """The whole part of the binary logarithm of each length up to ``size``."""
    return np.frexp(np.arange(size + 1, dtype=np.float64))[1] - 1


class Induction:
    """Passes tuples on to the suffix one byte earlier, with the bytes that neighbours then share."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, into: Queues, depth: int):
        self.text, self.wanted, self.into, self.depth = text, wanted, into, depth
        # Least common prefix scanned since the last tuple sent to each byte.
        self.least = np.zeros(256, np.int64)
        self.sent = np.zeros(256, bool)

    def scan(self, tuples: np.ndarray) -> None:
        place, shared = tuples["place"], tuples["shared"]
        earlier = place - 1
        take = np.flatnonzero(self.wanted[earlier] & (place > 0))
        byte = self.text[earlier[take]]
        order = np.argsort(byte, kind="stable")
        take, byte = take[order], byte[order]
        out = np.zeros(len(take), TUPLE)
        out["place"] = earlier[take]
        if self.depth:
            out["shared"] = self.passed_on(shared, take, byte)
        if len(take):
            self.into.push(byte, out)

    def passed_on(self, shared: np.ndarray, take: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """What each sent tuple shares with the one sent to the same byte before it.

        That is one byte more than the least that the scanned tuples between
        them share, which a table of minima over powers of two answers.
        """
        level = _levels(len(shared))
        table = np.full((level[-1] + 1, len(shared)), 255, np.uint8)
        table[0] = shared
        for k in range(1, len(table)):
            half = 1 << (k - 1)
            np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])

        def lowest(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            k = level[last - first + 1]
            return np.minimum(table[k, first], table[k, last - (1 << k) + 1]).astype(np.int64)

        value = np.zeros(0, np.int64)
        last = np.zeros(0, np.int64)
        if len(take):
            fresh = np.ones(len(byte), bool)
            fresh[1:] = byte[1:] != byte[:-1]
            since = np.zeros(len(take), np.int64)
            since[1:] = take[:-1] + 1
            since[fresh] = 0
            value = lowest(since, take)
            value[fresh] = np.minimum(value[fresh], self.least[byte[fresh]])
            value = np.minimum(value + 1, self.depth)
            value[fresh & ~self.sent[byte]] = 0
            last = np.r_[np.flatnonzero(fresh)[1:], len(byte)] - 1
        self.least = np.minimum(self.least, int(shared.min()))
        if len(take):
            ends = byte[last]
            self.sent[ends] = True
            self.least[ends] = self.depth
            more = take[last] + 1 < len(shared)
            self.least[ends[more]] = lowest(take[last[more]] + 1, np.full(int(more.sum()), len(shared) - 1))
        return value


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """All suffixes from the greatest to the least, given the order of the seeds."""

    def seam(tuples: np.ndarray, last: int) -> np.ndarray:
        """The first tuple of a new kind shares with the last one what they have in common."""
        tuples = tuples.copy()
        if last >= 0 and depth:
            ends = np.array([last]), tuples["place"][:1].astype(np.int64)
            tuples["shared"][0] = common_prefix(text, *ends, depth)[0]
        else:
            tuples["shared"][0] = 0
        return tuples

    great, less = Queues(), Queues()
    up = Induction(text, ~small, great, depth)
    up.scan(np.array([(len(text), 0)], TUPLE))
    bounds = np.searchsorted(text[seeds["place"]], np.arange(257))
    for byte in range(256):
        last = -1
        for tuples in great.upwards(byte):
            last = int(tuples["place"][-1])
            up.scan(tuples)
        for at in range(bounds[byte], bounds[byte + 1], CHUNK):
            tuples = seeds[at : min(at + CHUNK, bounds[byte + 1])]
            up.scan(seam(tuples, last) if at == bounds[byte] else tuples)
    down = Induction(text, small, less, depth)
    for byte in range(255, -1, -1):
        last = -1
        for tuples in less.upwards(byte):
            last = int(tuples["place"][-1])
            down.scan(tuples)
            yield tuples
        fresh = True
        for tuples in great.downwards(byte):
            tuples = seam(tuples, last) if fresh else tuples
            fresh = False
            down.scan(tuples)
            yield tuples


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Tuples of all suffixes in descending order of their first ``depth`` bytes.

    ``shared`` is what a suffix has in common with the one before it here.
    """
    small = types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    tuples = np.zeros(len(seeds), TUPLE)
    if len(seeds):
        # A first induction from unsorted seeds orders the stretches between seeds.
        tuples["place"] = seeds[np.argsort(text[seeds], kind="stable")]
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = np.concatenate([x["place"][is_seed[x["place"]]] for x in induce(text, small, tuples, 0)])[::-1]
        tuples["place"] = seeds[by_names(text, seeds, order, depth)]
        places = tuples["place"].astype(np.int64)
        for k in range(1, len(places), CHUNK):
            here = slice(k, k + CHUNK)
            tuples["shared"][here] = common_prefix(text, places[k - 1 : k - 1 + len(places[here])], places[here], depth)
    yield from induce(text, small, tuples, depth)


def by_names(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Order of the seeds' suffixes, from the order of the stretches between seeds.

    Equal stretches get one name; the text of names, at most half as long, is
    sorted in turn, by pairs of ever longer runs of names.
    """
    ends = np.r_[seeds[1:] + 1, len(text)]
    name_of = np.empty(len(seeds), np.uint64)
    for k in range(0, len(seeds), CHUNK):
        here = slice(k, k + CHUNK)
        first = seeds[k]
        name_of[here] = stretch_hashes(text[first : ends[here][-1]], seeds[here] - first, ends[here] - first)
    name_of ^= (ends - seeds).astype(np.uint64)
    at = np.searchsorted(seeds, order)
    name = np.empty(len(seeds), np.int64)
    name[at] = np.cumsum(np.r_[True, name_of[at][1:] != name_of[at][:-1]])
    reach = 1
    while reach * 2 <= 2 * depth and name.max() < len(name):
        after = np.zeros(len(name), np.int64)
        after[:-reach] = name[reach:]
        name = np.unique((name << 32) | after, return_inverse=True)[1] + 1
        reach *= 2
    return np.argsort(name, kind="stable")

"""Finding benchmark items in documents, also after small edits.

A stretch of a benchmark item with few edits still shares most of its q-grams
with the item, and they lie close to one diagonal (place in the text less
place in the item).  So the documents' q-grams are looked up among the
benchmark's, the hits are counted in overlapping bands of diagonals, and only
a band with as many as the edit budget leaves is compared letter by letter,
by an alignment that stays inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import ASCII_LOWER, IS_SEPARATOR, blocks, ranges

GRAM = 8
PASSAGE_BYTES = 100
EDIT_SHARE = 0.08
#: Benchmark text that one pass over the documents looks for; more makes more passes.
BENCHMARK_BYTES = 2 << 20
#: Pairs of equal q-grams that are sorted at once; a text that repeats common ones is taken in stretches.
PAIRS = 1 << 21
#: Starts of passages that are aligned at once.
STARTS = 1 << 12
#: Letters are compared in lower case, and every separator counts as a blank.
FOLDED = np.where(IS_SEPARATOR, 32, ASCII_LOWER).astype(np.uint8)


class Items(NamedTuple):
    """Benchmark items to look for: their text, bounds and ids, and their q-grams sorted, with item and place."""

    data: np.ndarray
    bounds: np.ndarray
    item: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """Every eight consecutive bytes as one number."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - GRAM + 1, "<u8", data, strides=(1,)).astype(np.uint64)


def edits(length: np.ndarray | int, share: float) -> np.ndarray | int:
    """Edit budget of a passage."""
    return np.floor(np.asarray(length) * share).astype(np.int64)


def indexed(items: list[tuple[int, str]]) -> Items:
    """Folds items and sorts their q-grams; items shorter than a q-gram are left out."""
    folded = [(item, FOLDED[np.frombuffer(text.strip().encode(), np.uint8)]) for item, text in items]
    folded = [(item, part) for item, part in folded if len(part) >= GRAM]
    bounds = np.r_[0, np.cumsum([len(part) for _, part in folded], dtype=np.int64)]
    data = np.concatenate([part for _, part in folded]) if folded else np.zeros(0, np.uint8)
    counts = np.diff(bounds) - GRAM + 1
    at = ranges(bounds[:-1], counts)
    grams = eight_bytes(data)[at] if len(at) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(folded)), counts)
    order = np.argsort(grams, kind="stable")
    ids = np.array([item for item, _ in folded], np.int64)
    return Items(data, bounds, ids, grams[order], owner[order], (at - bounds[owner])[order])


def needed(length: np.ndarray, share: float) -> np.ndarray:
    """Q-grams that a passage still shares with a copy within its edit budget; each edit spoils at most q."""
    return np.maximum(1, length - GRAM + 1 - GRAM * edits(length, share))


def candidates(data: np.ndarray, offsets: np.ndarray, seek: Items, size: np.ndarray, share: float) -> tuple[np.ndarray, ...]:
    """Bands of diagonals where some passage of an item shares enough q-grams.

    ``size`` is the length of each item's passages.  Returns text, item, lowest
    diagonal, and the first and last place in the item where such a passage starts.
    """
    found = eight_bytes(data)
    spread = np.uint64(0x9E3779B97F4A7C15)
    table = np.zeros(1 << 22, bool)
    table[(seek.grams * spread) >> np.uint64(42)] = True
    hit = table[(found * spread) >> np.uint64(42)]
    # Enough q-grams of any passage must stand within one passage length and its edits.
    least, width = int(needed(size, share).min()), int((size + edits(size, share)).max())
    before = np.r_[0, np.cumsum(hit)]
    starts = np.flatnonzero(hit)
    dense = before[np.minimum(starts + width, len(hit))] - before[starts] >= least
    near = np.zeros(len(hit) + 1, np.int64)
    np.add.at(near, starts[dense], 1)
    np.add.at(near, np.minimum(starts[dense] + width, len(hit)), -1)
    at = np.flatnonzero(hit & (np.cumsum(near)[:-1] > 0))
    low, high = np.searchsorted(seek.grams, found[at], "left"), np.searchsorted(seek.grams, found[at], "right")
    parts = [bands(at[i:j], low[i:j], high[i:j], offsets, seek, size, share) for i, j in stretches(at, high - low, width)]
    return tuple(np.concatenate(columns) for columns in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 5


def stretches(at: np.ndarray, pairs: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Runs of hits with about ``PAIRS`` pairs each.

    Neighbouring runs share ``width`` bytes, so a copy of a passage, which is no
    longer than that, lies in one of them whole.
    """
    until, start = np.cumsum(pairs), 0
    while start < len(at):
        before = until[start] - pairs[start]
        stop = max(int(np.searchsorted(until, before + PAIRS, "right")), int(np.searchsorted(at, at[start] + 2 * width, "right")))
        yield start, stop
        if stop >= len(at):
            return
        start = int(np.searchsorted(at, at[stop] - width, "left"))


def bands(
    at: np.ndarray, low: np.ndarray, high: np.ndarray, offsets: np.ndarray, seek: Items, size: np.ndarray, share: float
) -> tuple[np.ndarray, ...]:
    """The bands of one run of hits; ``low`` to ``high`` are each hit's equals among the items' q-grams."""
    entry = ranges(low, high - low)
    at = np.repeat(at, high - low)
    text = np.searchsorted(offsets, at, "right") - 1
    item, place = seek.owner[entry], seek.place[entry]
    longest = int(np.diff(seek.bounds).max())
    band = np.maximum(1, edits(size, share))
    # Bands are twice the budget wide and start one budget apart, so a copy's diagonals share a band.
    slot = (at - offsets[text] - place + longest) // band[item]
    text, item, place, slot = np.r_[text, text], np.r_[item, item], np.r_[place, place], np.r_[slot, slot - 1]
    order = np.lexsort((place, slot, item, text))
    text, item, place, slot = text[order], item[order], place[order], slot[order]
    new = np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(slot) != 0)][: len(text)]
    group = np.cumsum(new)
    # A passage has enough if the last of the q-grams it needs, counted from its first, still lies in it.
    need, reach = needed(size, share)[item], size[item] - GRAM
    last = np.arange(len(text)) + need - 1
    inside = np.minimum(last, len(text) - 1)
    good = np.flatnonzero((last < len(text)) & (group[inside] == group) & (place[inside] - place <= reach))
    if not len(good):
        return (np.zeros(0, np.int64),) * 5
    begin = np.flatnonzero(np.r_[True, np.diff(group[good]) != 0])
    low = np.minimum.reduceat(np.maximum(0, place[inside[good]] - reach[good]), begin)
    high = np.maximum.reduceat(np.minimum(place[good], (np.diff(seek.bounds) - size)[item[good]]), begin)
    one = good[begin]
    return text[one], item[one], slot[one] * band[item[one]] - longest, low, high


def best_alignment(text: np.ndarray, item: np.ndarray, size: int, first: int, last: int, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn a passage of the item into some stretch of the text, and the stretch's end.

    Passages have ``size`` bytes and start from ``first`` to ``last``; only
    places on diagonals ``low`` to ``low + width`` are compared.
    """
    exact = []
    for diagonal in range(low, low + width + 1):
        a, b = max(first, -diagonal), min(last + size, len(text) - diagonal)
        if b - a >= size:
            differ = np.r_[-1, np.flatnonzero(text[a + diagonal : b + diagonal] != item[a:b]), b - a]
            runs = np.flatnonzero(np.diff(differ) > size)
            exact += [a + diagonal + int(differ[k]) + 1 + size for k in runs[:1]]
    if exact:
        return 0, min(exact)
    steps = np.arange(width + 1, dtype=np.int16)
    far = size + width
    best = far, 0
    for at in range(first, last + 1, STARTS):
        n = min(STARTS, last + 1 - at)
        near = np.full(n + size + width, -1, np.int16)  # -1 lies outside the text
        a, b = max(0, at + low), min(len(text), at + low + len(near))
        if a < b:
            near[a - at - low : b - at - low] = text[a:b]
        letters = np.lib.stride_tricks.sliding_window_view(near, width + 1)
        cost = np.zeros((n, width + 1), np.int16)
        for row in range(size):
            here = letters[row : row + n]
            moved = np.where(here >= 0, cost + (here != item[at + row : at + row + n, None]), far).astype(np.int16)
            moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)  # a letter of the passage is missing in the text
            cost = np.minimum.accumulate(moved - steps, axis=1) + steps  # letters added in the text
        start, step = np.nonzero(cost == cost.min())
        best = min(best, (int(cost.min()), at + size + low + int((start + step).min())))
    return best


def find_items(
    df: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = PASSAGE_BYTES,
    share: float = EDIT_SHARE,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Benchmark items whose passages stand in documents: doc_id, text_key, item_id, edits, stop.

    A passage is any ``length`` bytes of an item (a shorter item whole).  It is
    found if at most ``share`` of its bytes, rounded down, were inserted, deleted or
    replaced; case and the kind of blank do not matter.  One row for each
    document and item, with the fewest edits and where that stretch ends in
    bytes.  ``text_key`` is the hash of the text and tells rows that share an
    id apart.  NULL texts hold nothing, NULL items and items under eight bytes
    are not looked for, and equal rows give equal results once.  The benchmark
    is sent to the tasks in pieces of at most ``benchmark_bytes``, with one
    pass over the documents for each.
    """
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, item_id long, edits int, stop int"
    items = benchmark.select(F.col(f"`{item_id}`").cast("long").alias("item"), F.col(f"`{item_text}`").alias("text"))
    result = df.sparkSession.createDataFrame([], schema)
    piece: list[tuple[int, str]] = []
    size = 0
    for item in items.where("item is not null and text is not null").toLocalIterator():
        if piece and size + len(item.text) > benchmark_bytes:
            result = result.unionByName(scan(rows, indexed(piece), length, share, schema))
            piece, size = [], 0
        piece.append((item.item, item.text))
        size += len(item.text)
    if piece:
        result = result.unionByName(scan(rows, indexed(piece), length, share, schema))
    return result.groupBy("doc_id", "text_key", "item_id").agg(F.min(F.struct("edits", "stop")).alias("best")).select(
        "doc_id", "text_key", "item_id", "best.edits", "best.stop"
    )


def scan(rows: DataFrame, seek: Items, length: int, share: float, schema: str) -> DataFrame:
    """One pass over the documents for some items."""
    size = np.minimum(np.diff(seek.bounds), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]) if len(seek.grams) else ():
                data = FOLDED[block.data]
                out = []
                for text, k, low, first, last in zip(*(x.tolist() for x in candidates(data, block.offsets, seek, size, share))):
                    wanted = seek.data[seek.bounds[k] : seek.bounds[k + 1]]
                    budget = int(edits(size[k], share))
                    own = data[block.offsets[text] : block.offsets[text + 1]]
                    cost, stop = best_alignment(own, wanted, int(size[k]), first, last, low, 2 * max(1, budget))
                    if cost <= budget:
                        out.append((block.first + text, int(seek.item[k]), cost, stop))
                if out:
                    row, item, cost, stop = (np.array(x) for x in zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(pa.array(row)),
                            batch["text_key"].take(pa.array(row)),
                            pa.array(item),
                            pa.array(cost, pa.int32()),
                            pa.array(stop, pa.int32()),
                        ],
                        names=["doc_id", "text_key", "item_id", "edits", "stop"],
                    )

    return rows.mapInArrow(run, schema)

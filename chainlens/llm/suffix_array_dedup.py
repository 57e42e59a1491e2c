"""Removing byte strings that stand earlier in the corpus, by external suffix sorting.

Each task writes the stretches that may hold repeats to shards on its disk
and sorts each shard's suffixes by induction, with queues on disk.  A shard
closes at a fixed size between two keys, as stretches with different keys need
no comparison, so memory grows with the largest key at most, not with a task's
text.  Neighbours in suffix order that share a whole window are its
occurrences; all but the earliest are marked.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.llm import arrow_text, induced_sort, repeats

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
#: A shard closes once it holds this much; the order of its seeds takes some thirty times as much memory.
SHARD_BYTES = 16 << 20


def later_copies(lot: repeats.Lot) -> tuple[np.ndarray, np.ndarray]:
    """Later copies of a stretch go whole; one at the very place of the first (a repeated row) adds nothing."""
    first = lot.first
    same_place = (lot.doc == lot.doc[first]) & (lot.start == lot.start[first])
    row_key = lot.table["row_key"].to_numpy()
    repeated = same_place & (row_key == row_key[first]) & (np.arange(len(first)) != first)
    return ~same_place, same_place & ~repeated


class Shard:
    """Stretches of text, one after the other in a file, and where each came from."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()
        self.columns: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, lot: repeats.Lot) -> None:
        """Adds the stretches whose key has different contents; a lone one repeats nothing."""
        new_key = np.r_[True, lot.key[1:] != lot.key[:-1]]
        group = np.cumsum(new_key) - 1
        table = lot.table.filter(pa.array(np.bincount(group)[group] > 1))
        if table.num_rows:
            block = next(arrow_text.blocks(table["content"].combine_chunks(), 1 << 62))
            self.file.write(block.data.data)
            self.size += len(block.data)
            columns = (table[c].to_numpy() for c in ("doc", "row_key", "start", "size"))
            self.columns.append(tuple(columns))

    def repeats(self, window: int) -> Iterator[pa.RecordBatch]:
        if not self.columns:
            return
        self.file.flush()
        doc, row_key, start, size = map(np.concatenate, zip(*self.columns))
        text = np.memmap(self.file, np.uint8, "r")
        bounds = np.r_[0, np.cumsum(size, dtype=np.int64)]
        late = induced_sort.scratch(len(text), bool)
        held = np.zeros(0, induced_sort.TUPLE)
        for tuples in induced_sort.sorted_suffixes(text, window):
            held = np.concatenate([held, tuples]) if len(held) else tuples
            ends = np.flatnonzero(held["shared"] < window)
            cut = int(ends[-1]) if len(ends) else 0
            if cut:
                mark_later(held[:cut], bounds, doc, start, window, late)
            # The last occurrences may have more in the next tuples.
            held = held[cut:]
        mark_later(held, bounds, doc, start, window, late)
        for row in range(0, len(doc), 1 << 16):
            rows = slice(row, min(row + (1 << 16), len(doc)))
            places = np.flatnonzero(late[bounds[rows.start] : bounds[rows.stop]]) + bounds[rows.start]
            if not len(places):
                continue
            own = np.searchsorted(bounds, places, "right") - 1
            begin = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(own) != 0)])
            end = np.r_[begin[1:], len(places)] - 1
            yield repeats.spans(
                doc[own[begin]],
                row_key[own[begin]],
                start[own[begin]] + places[begin] - bounds[own[begin]],
                places[end] - places[begin] + window,
            )


def mark_later(
    tuples: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray, window: int, late: np.ndarray
) -> None:
    """Marks all but the earliest suffix of each group that shares a whole window."""
    group = np.cumsum(tuples["shared"] < window)
    several = np.bincount(group)[group] > 1
    group, place = group[several], tuples["place"][several]
    row = np.searchsorted(bounds, place, "right") - 1
    whole = place + window <= bounds[row + 1]
    group, place, row = group[whole], place[whole], row[whole]
    if not len(group):
        return
    at = start[row] + place - bounds[row]
    order = np.lexsort((at, doc[row], group))
    group, place, at, own = group[order], place[order], at[order], doc[row][order]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    first = np.repeat(first, np.diff(np.r_[first, len(group)]))
    late[place[(own != own[first]) | (at != at[first])]] = True


def settled(lots: Iterator[repeats.Lot], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of the later copies in lots of whole keys, one shard after the other."""
    shard = Shard()
    for lot in lots:
        shard.add(lot)
        if shard.size >= SHARD_BYTES:
            yield from shard.repeats(window)
            shard = Shard()
    yield from shard.repeats(window)


def removal_spans(rows: DataFrame, window: int = WINDOW_BYTES, frequent: int = repeats.FREQUENT) -> DataFrame:
    """Byte spans covered by a window that also starts earlier in the corpus."""
    windows = repeats.Windows(repeats.bytes_of, window, min(ANCHOR_BYTES, window), within=True)

    return repeats.compared(repeats.repeated_stretches(rows, windows, frequent), later_copies, lambda lots: settled(lots, window))


def remove_repeated_bytes(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_BYTES,
    frequent: int = repeats.FREQUENT,
) -> DataFrame:
    """Texts without the byte strings of ``window`` bytes that stand earlier.

    A byte goes if any ``window`` bytes that cover it also start earlier: in a
    document of smaller id, or before in the same one.  Windows may overlap
    and are judged on the input; none crosses two documents.  Returns doc_id,
    n_bytes, n_removed, n_spans (runs removed) and kept (binary, as a cut may
    split a character).  Every row gives one row.  A NULL text is empty.  Rows
    with a NULL id are returned whole and are not compared.  A repeated row
    does not remove its equal.  Other columns are ignored.
    """
    rows = repeats.with_row_key(df, doc_id, text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrow_text.blocks(batch["text"], repeats.BLOCK_BYTES):
                gone = repeats.covered(repeats.bytes_of(block.data, block.offsets), block.first, batch["spans"])
                n = len(block.offsets) - 1
                before = np.r_[0, np.cumsum(gone)]
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = block.offsets[:-1][np.diff(block.offsets) > 0]
                opens[inner] = gone[inner]
                runs = np.r_[0, np.cumsum(opens)]
                left = block.offsets - before[block.offsets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(block.first, n),
                        pa.array(np.diff(block.offsets)),
                        pa.array(np.diff(before[block.offsets])),
                        pa.array(np.diff(runs[block.offsets])),
                        repeats.binary(block.data[~gone], left[:-1], left[1:]),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return repeats.with_spans(rows, removal_spans(rows, window, frequent)).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

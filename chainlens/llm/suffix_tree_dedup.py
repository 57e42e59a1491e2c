"""Removing word sequences that an earlier document already has, by partitioned suffix trees.

The suffixes of the corpus are split into groups that fit into memory, each
group's suffixes sharing a phrase (longer for frequent phrases).  A group's
tree grows level by level, one word a level; a branch with a single suffix
ends.  The nodes at full window depth are the repeats, and the runs of
windows that they cover are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.llm import arrow_text, repeats

WINDOW_WORDS = 13
ANCHOR_WORDS = 4


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``depth`` words with another, and the tree node of each."""
    _, words = np.unique(words, return_inverse=True)
    node = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        _, node, size = np.unique(
            (node << 32) | words[suffixes + level], return_inverse=True, return_counts=True
        )
        alive = size[node] > 1
        suffixes, node = suffixes[alive], node[alive]
    return suffixes, node


def later_copies(lot: repeats.Lot) -> tuple[np.ndarray, np.ndarray]:
    """Copies of a stretch in a later document go whole; those in its own document stay to be compared."""
    copies = lot.doc > lot.doc[lot.first]
    return copies, ~copies


def removal_spans(rows: DataFrame, window: int = WINDOW_WORDS, frequent: int = repeats.FREQUENT) -> DataFrame:
    """Word spans covered by a window that also starts in a document of smaller id."""
    windows = repeats.Windows(repeats.words_of, window, min(ANCHOR_WORDS, window), within=False)

    def settle(lots: Iterator[repeats.Lot]) -> Iterator[pa.RecordBatch]:
        for lot in lots:
            block = next(arrow_text.blocks(lot.table["content"].combine_chunks(), 1 << 62))
            unit = repeats.words_of(block.data, block.offsets)
            counts = np.diff(unit.offsets) - window + 1
            suffixes = arrow_text.ranges(unit.offsets[:-1], counts)
            suffixes, node = deep_nodes(unit.symbols, suffixes, window)
            row = np.searchsorted(unit.offsets, suffixes, "right") - 1
            earliest = np.full(int(node.max(initial=-1)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, node, lot.doc[row])
            late = lot.doc[row] > earliest[node]
            suffixes, row = suffixes[late], row[late]
            if not len(row):
                continue
            new = np.r_[True, (np.diff(suffixes) != 1) | (np.diff(row) != 0)]
            begin = np.flatnonzero(new)
            end = np.r_[begin[1:], len(row)] - 1
            start = lot.start[row[begin]] + suffixes[begin] - unit.offsets[row[begin]]
            yield repeats.spans(
                lot.doc[row[begin]],
                lot.table["row_key"].to_numpy()[row[begin]],
                start,
                suffixes[end] - suffixes[begin] + window,
            )

    return repeats.compared(repeats.repeated_stretches(rows, windows, frequent), later_copies, settle)


def remove_repeated_passages(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    frequent: int = repeats.FREQUENT,
) -> DataFrame:
    """Texts without the passages that a document of smaller id already has.

    A word goes if any window of ``window`` words that covers it also starts
    in a document with a smaller id; windows are judged on the input.  Returns
    doc_id, n_words, n_removed and kept_text, the kept words joined by one
    blank.  Every row gives one row.  A NULL or blank text has no words.  Rows
    with a NULL id are returned whole and are not compared.  Rows that share
    an id never remove words from each other.  Other columns are ignored.
    """
    rows = repeats.with_row_key(df, doc_id, text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrow_text.blocks(batch["text"], repeats.BLOCK_BYTES):
                unit = repeats.words_of(block.data, block.offsets)
                gone = repeats.covered(unit, block.first, batch["spans"])
                n = len(block.offsets) - 1
                kept = []
                for row in range(n):
                    a, b = unit.offsets[row], unit.offsets[row + 1]
                    stay = a + np.flatnonzero(~gone[a:b])
                    kept.append(joined(block.data, unit.starts[stay], unit.ends[stay]))
                before = np.r_[0, np.cumsum(gone)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(block.first, n),
                        pa.array(np.diff(unit.offsets)),
                        pa.array(before[unit.offsets[1:]] - before[unit.offsets[:-1]]),
                        pa.array(kept, pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return repeats.with_spans(rows, removal_spans(rows, window, frequent)).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words joined by one blank."""
    if not len(starts):
        return b""
    room = np.full(int((ends - starts).sum()) + len(starts), 32, np.uint8)
    length = ends - starts
    at = np.cumsum(length + 1) - length - 1
    room[arrow_text.ranges(at, length)] = data[arrow_text.ranges(starts, length)]
    return room[:-1].tobytes()

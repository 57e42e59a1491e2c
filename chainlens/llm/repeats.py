"""Finding stretches of text that also stand elsewhere, for the repeat removers.

Every window (a fixed number of words or bytes) has an anchor, a short phrase
chosen by content, so equal windows have equal anchors.  One pass counts the
anchors; only windows whose anchor occurs again can be repeats.  Neighbouring
windows with the same anchor travel together as one stretch, keyed by the
anchor, to the task that compares them.  The key of a very frequent anchor is
extended by what all windows of a shorter piece share, which splits its rows
over many tasks.  Copies inside one block of texts are settled before the
shuffle and travel on without their text, each under a key of its own, so a
passage that stands in very many documents does not gather in one task.
Nothing is dropped on the way: each window whose content occurs twice meets
its equals in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm import arrow_text, hash_tables

STRETCHES = "key long, doc long, row_key long, start int, size int, content binary"
SPANS = "doc long, row_key long, span long"
#: Anchors that occur more often get longer keys.
FREQUENT = 1 << 16
#: Bytes of text, and of stretches, that a task handles at once; its arrays take some forty times as much.
BLOCK_BYTES = 1 << 20
LOT_BYTES = 8 << 20


class Unit(NamedTuple):
    """What a window counts: symbols of a block, bounds of the texts in symbols, and their places in bytes."""

    symbols: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None

    def place(self, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes from symbol ``first`` to before symbol ``stop``."""
        return (first, stop) if self.starts is None else (self.starts[first], self.ends[stop - 1])


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> Unit:
    return Unit(data, offsets, None, None)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Unit:
    starts, ends, before = arrow_text.word_spans(data, offsets)
    return Unit(arrow_text.stretch_hashes(data, starts, ends), before, starts, ends)


class Windows(NamedTuple):
    """A window size in units, the size of its anchor, and whether a text may repeat itself."""

    unit: Callable[[np.ndarray, np.ndarray], Unit]
    size: int
    anchor: int
    within: bool

    def runs(self, unit: Unit) -> arrow_text.Runs:
        """Runs of windows with their anchors' hashes mixed anew: least hashes crowd near zero, keys must not."""
        runs = arrow_text.anchor_runs(
            arrow_text.gram_hashes(unit.symbols, self.anchor), self.size, self.anchor, unit.offsets
        )
        return runs._replace(anchor=arrow_text.mixed(runs.anchor))


def with_row_key(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Id, text and a key of the text, which tells rows that share an id apart."""
    return df.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc"),
        F.xxhash64(F.col(f"`{text}`")).alias("row_key"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )


def repeated_stretches(rows: DataFrame, windows: Windows, frequent: int = FREQUENT) -> DataFrame:
    """All stretches whose anchor occurs at least twice in ``rows`` (doc, row_key, text)."""
    rows = rows.where("doc is not null")
    bits = hash_tables.split_bits(rows, "text", 64 << 20)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for block in arrow_text.blocks(batch["text"], BLOCK_BYTES):
                yield windows.runs(windows.unit(block.data, block.offsets)).anchor

    table = hash_tables.build(rows.select("text"), anchors, bits, least=2)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"].to_numpy()
            row_key = batch["row_key"].to_numpy()
            for block in arrow_text.blocks(batch["text"], BLOCK_BYTES):
                unit = windows.unit(block.data, block.offsets)
                runs = windows.runs(unit)
                order = np.argsort(runs.anchor)
                count = np.zeros(len(order), np.int64)
                count[order] = table.find(runs.anchor[order])[1]
                first, stop, key, _ = (x[(count > 1) & (count <= frequent)] for x in runs)
                if (count > frequent).any():
                    split = pieces(unit.symbols, arrow_text.Runs(*(x[count > frequent] for x in runs)), windows.size)
                    first, stop, key = (np.r_[x, y] for x, y in zip((first, stop, key), split))
                last = stop - 1 + windows.size
                text = np.searchsorted(unit.offsets, first, "right") - 1
                begin, end = unit.place(first, last)
                start = first - unit.offsets[text]
                copy = later_copies(
                    arrow_text.stretch_hashes(block.data, begin, end), doc[block.first + text], start, windows.within
                )
                key = np.where(copy, arrow_text.mixed(first.astype(np.uint64) ^ key), key)
                end = np.where(copy, begin, end)
                for a in range(0, len(first), 20_000):
                    cut = slice(a, a + 20_000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key[cut].view(np.int64)),
                            pa.array(doc[block.first + text[cut]]),
                            pa.array(row_key[block.first + text[cut]]),
                            pa.array(start[cut].astype(np.int32)),
                            pa.array((last - first)[cut].astype(np.int32)),
                            binary(block.data, begin[cut], end[cut]),
                        ],
                        names=["key", "doc", "row_key", "start", "size", "content"],
                    )
        arrow_text.give_back()

    return rows.mapInArrow(stretches, STRETCHES)


def later_copies(content: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> np.ndarray:
    """Marks stretches whose content stands in an earlier document, or ``within`` the same one before."""
    order = np.lexsort((start, doc, content))
    content, doc, start = content[order], doc[order], start[order]
    first = np.flatnonzero(np.r_[True, content[1:] != content[:-1]][: len(content)])
    first = np.repeat(first, np.diff(np.r_[first, len(content)]))
    copy = np.empty(len(order), bool)
    copy[order] = (doc > doc[first]) | (within & (start > start[first]))
    return copy


def pieces(symbols: np.ndarray, runs: arrow_text.Runs, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts runs of windows into short ones, keyed by the symbols that all windows of a piece share.

    The cuts lie at fixed distances from the anchor, so equal windows fall
    into pieces with equal keys.
    """
    step = max(1, size // 12)
    low, high = (runs.at - runs.stop + 1) // step, (runs.at - runs.first) // step
    run = np.repeat(np.arange(len(low)), high - low + 1)
    near = runs.at[run] - arrow_text.ranges(low, high - low + 1) * step
    first = np.maximum(near - step + 1, runs.first[run])
    stop = np.minimum(near + 1, runs.stop[run])
    return first, stop, arrow_text.stretch_hashes(symbols, near, near - step + 1 + size)


def binary(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches ``data[begin:end]`` as an Arrow column."""
    lengths = end - begin
    places = np.zeros(len(begin) + 1, np.int32)
    np.cumsum(lengths, out=places[1:])
    copied = data[arrow_text.ranges(begin, lengths)]
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(places), pa.py_buffer(copied)])


class Lot(NamedTuple):
    """Stretches in the order of (key, doc, start), with a number for each distinct content."""

    table: pa.Table
    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    content: np.ndarray
    first: np.ndarray  # for each row, the first row with its content


def lot(batches: list[pa.RecordBatch]) -> Lot:
    table = pa.Table.from_batches(batches).combine_chunks()
    content = pc.dictionary_encode(table["content"]).combine_chunks()
    content = (content.chunk(0) if isinstance(content, pa.ChunkedArray) else content).indices.to_numpy()
    _, first = np.unique(content, return_index=True)
    columns = (table[c].to_numpy() for c in ("key", "doc", "start"))
    return Lot(table, *columns, content, first[content])


def compared(
    stretches: DataFrame,
    known: Callable[[Lot], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[Iterator[Lot]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Brings stretches with one key together and returns the spans to remove.

    Rows come sorted by (key, doc, start), so the first copy of a content is
    the earliest.  ``known(lot)`` says which rows are such copies that nothing
    more needs to be compared for, and which to keep; copies leave at once, so
    a task holds only a lot of rows and the distinct contents of one key.
    ``settle`` compares what is left, one lot of whole keys after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.RecordBatch] = []

        def lots() -> Iterator[Lot]:
            held: list[pa.RecordBatch] = []
            size = 0
            for batch in batches:
                settled = pc.equal(pc.binary_length(batch["content"]), 0)
                if settled.true_count:
                    found.append(spans(*(batch.filter(settled)[c].to_numpy() for c in ("doc", "row_key", "start", "size"))))
                    batch = batch.filter(pc.invert(settled))
                held.append(batch)
                size += batch.nbytes
                if size < LOT_BYTES:
                    continue
                now = lot(held)
                copies, keep = known(now)
                found.extend(copied(now, copies))
                cut = int(np.searchsorted(now.key, now.key[-1]))
                left = now.table.filter(pa.array(keep))
                before = int(keep[:cut].sum())
                if before:
                    yield lot(left.slice(0, before).to_batches())
                held = left.slice(before).to_batches()
                size = 0
            if held and sum(map(len, held)):
                now = lot(held)
                copies, keep = known(now)
                found.extend(copied(now, copies))
                if keep.any():
                    yield lot(now.table.filter(pa.array(keep)).to_batches())

        for out in settle(lots()):
            yield from found
            found.clear()
            yield out
        yield from found
        found.clear()
        arrow_text.give_back()

    return (
        stretches.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(run, SPANS)
    )


def copied(now: Lot, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole stretches as spans."""
    if rows.any():
        yield spans(*(now.table[c].to_numpy()[rows] for c in ("doc", "row_key", "start", "size")))


def spans(doc: np.ndarray, row_key: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """Removal spans; start and length in units are packed into one number."""
    packed = (start.astype(np.int64) << 32) | length.astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(row_key), pa.array(packed)], names=["doc", "row_key", "span"])


def with_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Each row with all its spans, or NULL if it has none."""
    gathered = found.groupBy("doc", "row_key").agg(F.collect_list("span").alias("spans"))
    return rows.join(gathered, ["doc", "row_key"], "left")


def covered(unit: Unit, first: int, found: pa.Array) -> np.ndarray:
    """Marks the units of a block that any span of its texts covers."""
    n = len(unit.offsets) - 1
    own = found.slice(first, n)
    counts = pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    packed = own.flatten().to_numpy()
    start = np.repeat(unit.offsets[:-1], counts) + (packed >> 32)
    depth = np.bincount(start, minlength=len(unit.symbols) + 1).astype(np.int64)
    depth -= np.bincount(start + (packed & 0xFFFFFFFF), minlength=len(unit.symbols) + 1)
    return np.cumsum(depth)[:-1] > 0

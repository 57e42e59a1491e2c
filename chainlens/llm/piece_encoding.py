"""SentencePiece ids of whole texts through a table of distinct chunks, and back to text.

The model marks blanks, and none of its pieces holds a marker after another
character.  A text therefore falls into chunks, each some markers and the
characters up to the next marker, that are segmented independently.  Natural
text repeats its words, so each block of texts segments its distinct chunks
once with the library and joins the ids back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import blocks, ranges

MARKER = "▁"


class ChunkCoder:
    """Encodes and decodes chunks of a model whose pieces stay between markers."""

    def __init__(self, model: bytes):
        self.pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in vocabulary):
            raise ValueError("the model has pieces that cross a marker; its texts cannot be cut into chunks")
        if pieces.encode("a", out_type=str)[0][0] != MARKER or pieces.encode("a  a") == pieces.encode("a a"):
            raise ValueError("the model must put a marker before a text and keep repeated blanks")

    def segment(self, chunks: list[str]) -> tuple[list[list[int]], list[bytes]]:
        """Ids and decoded bytes of chunks, each of which starts with a blank.

        The library puts a marker before what it encodes and removes it from
        what it decodes, so the first blank is left to it.
        """
        ids = self.pieces.encode([chunk[1:] for chunk in chunks], num_threads=1)
        lone = [self.pieces.piece_to_id(MARKER)]
        ids = [found or lone for found in ids]
        return ids, [b" " + text.encode() for text in self.pieces.decode(ids, num_threads=1)]


def flat(parts: list, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all parts in a row, and the length of each part."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    joined = b"".join(parts) if dtype is np.uint8 else [x for part in parts for x in part]
    return np.frombuffer(joined, dtype) if dtype is np.uint8 else np.array(joined, dtype), sizes


def joined(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts in the given order, and where each ends."""
    starts = np.cumsum(sizes) - sizes
    return values[ranges(starts[order], sizes[order])], np.r_[0, np.cumsum(sizes[order])]


def encode_and_decode(df: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, with an end id last, and the text decoded from them.

    Returns doc_id, ids and decoded, one row for each row of ``df``; the ids
    are those of the library's own encoder without sampling.  NULL and empty
    texts have the end id alone and decode to an empty text.  Other columns
    are ignored.  The model file is read here and sent along with the job, as
    it is small.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCoder(model)
        end = coder.pieces.eos_id()
        for batch in batches:
            # Both a blank and a marker in the text count as a marker.
            plain = pc.replace_substring(pc.fill_null(batch["text"], ""), MARKER, " ")
            marked = pc.if_else(pc.equal(pc.binary_length(plain), 0), "", pc.binary_join_element_wise(" ", plain, ""))
            for block in blocks(marked):
                yield coded(block.data, block.offsets, batch["doc"].slice(block.first, len(block.offsets) - 1), coder, end)

    rows = df.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def coded(data: np.ndarray, offsets: np.ndarray, doc: pa.Array, coder: ChunkCoder, end: int) -> pa.RecordBatch:
    blank = data == 32
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    places = np.r_[starts, len(data)].astype(np.int32)
    chunks = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data)])
    table = chunks.dictionary_encode()
    ids, texts = coder.segment(table.dictionary.to_pylist())
    order = table.indices.to_numpy()
    before = np.searchsorted(starts, offsets)

    # The end id stands after the last chunk of each text, as one more chunk.
    flat_ids, sizes = flat([*ids, [end]], np.int32)
    found, ends = joined(flat_ids, sizes, np.insert(order, before[1:], len(ids)))
    id_bounds = ends[before + np.arange(len(before))]

    flat_text, sizes = flat(texts, np.uint8)
    decoded, ends = joined(flat_text, sizes, order)
    bounds = ends[before]
    keep = np.ones(len(decoded), bool)
    keep[bounds[:-1][np.diff(bounds) > 0]] = False  # the blank put before the text
    bounds = bounds - np.r_[0, np.cumsum(np.diff(bounds) > 0)]
    return pa.RecordBatch.from_arrays(
        [
            doc,
            pa.ListArray.from_arrays(pa.array(id_bounds.astype(np.int32)), pa.array(found)),
            pa.Array.from_buffers(
                pa.string(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(decoded[keep])]
            ),
        ],
        names=["doc_id", "ids", "decoded"],
    )

"""Near-duplicate documents by SimHash fingerprints, with ring-shaped segment filtering.

A fingerprint falls into five segments on a ring.  If two fingerprints differ
in at most four bits, then from some segment on, every chain of consecutive
segments keeps within its share of the four: none in the first segment, at
most one in the first two, and so on.  So the first segment is equal, and so
is one half of the second; these bits are the key under which candidates
meet, and the rest of the chain prunes them before the whole distance counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import ASCII_LOWER, blocks, ranges, word_spans
from chainlens.llm.components import components, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """One 64-bit SimHash for each text: a bit is set if more than half of the shingles' hashes have it."""
    starts, ends, before = word_spans(data, offsets)
    length = ends - starts
    stops = np.cumsum(length + 1)
    begins = stops - length - 1
    joined = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    joined[ranges(begins, length)] = data[ranges(starts, length)]
    text = memoryview(joined.tobytes())
    out = np.zeros(len(offsets) - 1, np.uint64)
    words = np.diff(before)
    for row in np.flatnonzero(words):
        a, count = before[row], max(1, words[row] - shingle + 1)
        span = min(shingle, words[row])
        froms, tos = begins[a : a + count].tolist(), (stops[a + span - 1 : a + span - 1 + count] - 1).tolist()
        hashes = np.array([xxhash.xxh64_intdigest(text[i:j], SEED) for i, j in zip(froms, tos)], ">u8")
        ones = np.zeros(64, np.int64)
        for k in range(0, count, 1 << 16):
            part = hashes[k : k + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(2 * ones > count).view(">u8")[0]
    return out


def ring(bits: int) -> list[tuple[int, int]]:
    """Shift and width of ``bits + 1`` segments that cover a fingerprint."""
    edges = [64 * k // (bits + 1) for k in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:])]


def mask(segment: tuple[int, int]) -> int:
    return ((1 << segment[1]) - 1) << segment[0]


def candidate_keys(fingerprint: str, bits: int) -> DataFrame:
    """Keys of a fingerprint: a segment of the ring with either half of the next one."""
    segments = ring(bits)
    keys = []
    for k, segment in enumerate(segments):
        shift, width = segments[(k + 1) % len(segments)]
        for half, part in enumerate(((shift, width // 2), (shift + width // 2, width - width // 2))):
            kept = (mask(segment) | mask(part)) & ((1 << 64) - 1)
            signed = kept - (1 << 64) if kept >> 63 else kept
            keys.append(
                F.struct(F.lit(2 * k + half).alias("slot"), F.col(fingerprint).bitwiseAND(F.lit(signed).cast("long")).alias("kept"))
            )
    return F.array(*keys)


def forest(values: np.ndarray, first: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all ``values`` whose chains from segment ``first`` keep within their shares.

    Each value found leaves the pool, so a dense group of n gives n - 1 links
    and not all its pairs.
    """
    segments = ring(bits)
    masks = [np.uint64(mask(segments[(first + k) % len(segments)])) for k in range(len(segments))]
    pool = values
    while len(pool) > 1:
        waiting, pool = [pool[:1]], pool[1:]
        while waiting and len(pool):
            for value in waiting.pop():
                near = np.arange(len(pool))
                differing = np.zeros(len(pool), np.int64)
                for length, segment in enumerate(masks, 1):
                    differing = differing + np.bitwise_count((pool[near] ^ value) & segment)
                    within = differing <= length * bits // len(segments)
                    near, differing = near[within], differing[within]
                    if not len(near):
                        break
                if len(near):
                    found = pool[near]
                    yield np.full(len(found), value), found
                    waiting.append(found)
                    pool = np.delete(pool, near)
                    if not len(pool):
                        break


def links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links a, b between fingerprints of at most ``bits`` differing bits, enough to connect all such pairs."""
    keyed = distinct.select("fingerprint", F.explode(candidate_keys("fingerprint", bits)).alias("key")).select(
        "key.slot", "key.kept", "fingerprint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[int, np.ndarray]]:
            held = np.zeros((3, 0), np.int64)
            for batch in batches:
                held = np.concatenate([held, [batch[c].to_numpy().astype(np.int64) for c in ("slot", "kept", "fingerprint")]], axis=1)
                cuts = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
                edges = np.r_[0, cuts]
                for k in np.flatnonzero(np.diff(edges) > 1):
                    yield int(held[0][edges[k]]), held[2][edges[k] : edges[k + 1]].view(np.uint64)
                held = held[:, edges[-1] :]
            if held.shape[1] > 1:
                yield int(held[0][0]), held[2].view(np.uint64)

        for slot, values in groups():
            for a, b in forest(values, slot // 2, bits):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return keyed.repartition("slot", "kept").sortWithinPartitions("slot", "kept").mapInArrow(run, "a long, b long")


def group_near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """The fingerprint of each text and the group of texts linked to it.

    Words are split at blanks and control characters and lower-cased (A to Z);
    a text of fewer than ``shingle`` words is one shingle, one without words
    has fingerprint 0.  Fingerprints that differ in at most ``bits`` bits are
    linked, and links carry on.  Returns doc_id, fingerprint (long) and
    component_id, the least id in the group; one row for each row of ``df``.
    Equal texts always share a group.  A NULL id stays NULL and is no group's
    least; a NULL text has no words.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                values = fingerprints(ASCII_LOWER[block.data], block.offsets, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(values)), pa.array(values.view(np.int64))],
                    names=["doc_id", "fingerprint"],
                )

    rows = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marked = written(rows.mapInArrow(run, "doc_id long, fingerprint long"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    reach = components(links(distinct.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reach, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

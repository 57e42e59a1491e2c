"""MinHash fingerprints of texts, and classes of texts whose word shingles overlap.

A fingerprint keeps, for each of 125 universal hash permutations, the least
value among the text's five-word shingles.  Two fingerprints agree in about
the share of places that their shingle sets have in common.

Near-duplicates are found in three steps.  Spark joins the texts that agree in
a whole band of their fingerprints and follows these links, which gives pools
that no similar pair leaves.  Each pool's texts then meet in one task, or in
several if the pool is large, where the shared shingles of texts with a band in
common are counted.  The links that pass give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chainlens.llm.arrow_text import blocks, give_back, mixed, ranges, stretch_hashes, word_spans
from chainlens.llm.components import components, written
from chainlens.llm.hash_tables import Lookup, build

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
PLACES = BANDS * BAND_ROWS
#: Shingles are counted only if the fingerprints agree nearly enough; 0.2 is over five standard deviations.
MARGIN = 0.2
#: Texts of one pool that meet in one task, in characters.
POOL_CHARS = 8_000_000
#: Bytes hashed at a time, which take about 40 times their size, and rows of a batch fingerprinted at a time.
HASH_BYTES, SLICE_ROWS = 1 << 19, 1024

_random = np.random.default_rng(20_23)
#: x -> a * x + b modulo 2**32 with odd a: one permutation of the 32-bit numbers for each place.
MULTIPLIERS = _random.integers(0, 1 << 31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, PLACES, dtype=np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles, repeats included, and where each text's begin (one more for the end).

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    starts, ends, before = word_spans(data, offsets)
    words = stretch_hashes(data, starts, ends)
    count = np.diff(before)
    sizes = np.where(count > 0, np.maximum(1, count - SHINGLE_WORDS + 1), 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    bounds = np.r_[0, np.cumsum(sizes)]
    first = np.arange(bounds[-1]) - bounds[row] + before[row]
    found = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE_WORDS):
        at = first + k
        inside = at < before[row + 1]
        found = mixed(found + np.where(inside, words[np.minimum(at, len(words) - 1)], 0) + np.uint64(1)) if len(words) else found
    return (found >> np.uint64(32)).astype(np.uint32), bounds


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of every permutation for each text, of which 16 bits are kept."""
    out = np.full((len(bounds) - 1, PLACES), 0xFFFF, np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for k in range(PLACES):
            out[filled, k] = np.minimum.reduceat(values * MULTIPLIERS[k] + SHIFTS[k], bounds[filled])
    return out


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprints of a string column; texts that occur again are hashed once."""
    table = pc.fill_null(texts, "").dictionary_encode()
    rows = [signatures(*shingles(b.data, b.offsets)) for b in blocks(table.dictionary, HASH_BYTES)]
    data = np.concatenate(rows) if rows else np.zeros((0, PLACES), np.uint16)
    distinct = pa.Array.from_buffers(pa.binary(2 * PLACES), len(data), [None, pa.py_buffer(data)])
    return distinct.cast(pa.binary()).take(table.indices)


def with_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with a binary fingerprint column for each text column: ``{text column: new column}``.

    Words are split at blanks and control characters and compared as they
    stand.  Equal texts have equal fingerprints; NULL counts as empty.  All
    columns and rows stay.  A new column takes the place of one of its name.
    """
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names.values()])
    schema = StructType([*kept.schema, *[StructField(name, BinaryType()) for name in names.values()]])
    # Texts fill the batches, so each is sent once: with its row if it stays, or else on its own and not back.
    places = [kept.columns.index(c) if c in kept.columns else None for c in names]
    sources = [F.col(f"`{c}`").alias(f"_text_{k}") for k, c in enumerate(names) if places[k] is None]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept.columns]).alias("_row")
    fields = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(k, SLICE_ROWS) for b in batches for k in range(0, b.num_rows, SLICE_ROWS)):
            rows = part["_row"].flatten()[1:]
            found = [text_fingerprints(part[f"_text_{k}"] if at is None else rows[at]) for k, at in enumerate(places)]
            yield pa.RecordBatch.from_arrays([*rows, *found], names=fields)
        give_back()

    return df.select(row, *sources).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two fingerprints agree, 0 to 1: an estimate of the shingles in common."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda k: F.substring(a, 2 * k + 1, F.lit(2)) == F.substring(b, 2 * k + 1, F.lit(2))
    )
    return F.size(same) / PLACES


def bands(fingerprint: Column) -> Column:
    """One key for each band of a fingerprint."""
    width = 2 * BAND_ROWS
    return F.array(*[F.xxhash64(F.lit(k), F.substring(fingerprint, k * width + 1, width)) for k in range(BANDS)])


def band_links(texts: DataFrame) -> DataFrame:
    """Links a, b that tie together all nodes of ``texts`` (node, fingerprint) with a band in common.

    A node may come several times.  Most bands occur once and link nothing, so
    all are counted first, and only the others are moved.
    """
    keyed = texts.select("node", F.explode(bands(F.col("fingerprint"))).alias("key"))
    repeated = table_of(keyed.select("key"), texts.count() * BANDS, least=2)
    shared = written(rows_held(keyed, "key", repeated).distinct(), "shared-bands")
    least = shared.groupBy("key").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return shared.join(least, "key").where("node != a").select("a", F.col("node").alias("b")).distinct()


def similar(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Links that join all texts of a pool whose shingle sets overlap enough and share a band.

    A text that was reached leaves the pool, so n similar texts give n - 1 links.
    """
    hashed = [shingles(b.data, b.offsets) for b in blocks(texts, HASH_BYTES)]
    values = np.concatenate([found for found, _ in hashed])
    bounds = np.r_[0, np.cumsum(np.concatenate([np.diff(own) for _, own in hashed]))]
    marks = signatures(values, bounds)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys + marks.reshape(len(texts), BANDS, BAND_ROWS)[:, :, k] + np.arange(1, BANDS + 1, dtype=np.uint64))
    order = np.argsort(keys, axis=None, kind="stable")
    ordered, owner = keys.ravel()[order], order // BANDS

    sets = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | values)
    starts = np.searchsorted(sets, np.arange(len(texts) + 1) << 32)
    sizes, sets = np.diff(starts), (sets & 0xFFFFFFFF).astype(np.uint32)

    left = np.ones(len(texts), bool)
    for seed in range(len(texts)):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached:
            one = reached.pop()
            froms, tos = np.searchsorted(ordered, keys[one], "left"), np.searchsorted(ordered, keys[one], "right")
            near = np.unique(owner[ranges(froms, tos - froms)])
            near = near[left[near]]
            near = near[np.minimum(sizes[near], sizes[one]) >= SIMILARITY * np.maximum(sizes[near], sizes[one])]
            near = near[(marks[near] == marks[one]).mean(axis=1) > SIMILARITY - MARGIN]
            if not len(near):
                continue
            mine = sets[starts[one] : starts[one + 1]]
            if len(mine):
                theirs = sets[ranges(starts[near], sizes[near])]
                held = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                shared = np.add.reduceat(held, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                near = near[shared >= SIMILARITY * (sizes[near] + sizes[one] - shared)]
            left[near] = False
            reached.extend(near.tolist())
            for other in near.tolist():
                yield one, other


def text_key(text: Column) -> Column:
    """Two independent hashes of a text as one number, by which equal texts are known."""
    body = F.coalesce(text, F.lit(""))
    return F.xxhash64(body, F.hash(body))


def table_of(keys: DataFrame, count: int, least: int = 1) -> Lookup:
    """A lookup table in the shared folder: those of the ``count`` numbers in ``keys`` that occur ``least`` times or more."""
    bits = max(3, int(count >> 21).bit_length())
    return build(keys, lambda batches: (batch.column(0).to_numpy().view(np.uint64) for batch in batches), bits, least)


def rows_held(rows: DataFrame, column: str, table: Lookup) -> DataFrame:
    """The rows whose ``column`` is among the keys of ``table``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[column].to_numpy().view(np.uint64)
            order, held = np.argsort(keys), np.zeros(len(keys), bool)
            held[order] = table.find(keys[order])[0] >= 0
            yield batch.filter(pa.array(held))

    return rows.mapInArrow(run, rows.schema)


def rows_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows (node, text) whose node is among ``nodes`` (node).

    Tasks look the nodes up in a table in the shared folder, so no other text is moved.
    """
    return rows_held(rows, "node", table_of(nodes, nodes.count()))


def near_duplicate_classes(printed: DataFrame, texts: DataFrame, text: str = "text") -> DataFrame:
    """``printed`` with a column class_id: the least doc_id that similar texts lead to.

    ``printed`` holds doc_id, fingerprint, text_key and n_chars, one row for
    each document and better written than computed anew; ``texts`` holds the
    same documents' texts, of which only those that share a band with another
    are moved.  Texts are similar if they share 80 % or more of their five-word
    shingles; equal texts always are.  A pair of exactly 80 % is missed with
    probability 1 in 20,000, more similar ones less often.  A NULL id stays
    NULL and is no class's least; NULL and empty texts are one class.
    """
    distinct = printed.groupBy(F.col("text_key").alias("node")).agg(
        F.min("doc_id").alias("least"), F.max("n_chars").alias("n_chars")
    )
    links = band_links(printed.select(F.col("text_key").alias("node"), "fingerprint"))
    pools = components(links).join(distinct.select("node", "n_chars"), "node")
    pools = written(pools, "pools")
    shares = pools.groupBy("component").agg(F.ceil(F.sum(F.col("n_chars") + 1) / POOL_CHARS).cast("int").alias("parts"))
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    rows = texts.select(text_key(F.col(f"`{text}`")).alias("node"), body)
    members = rows_of(rows, pools.select("node")).dropDuplicates(["node"]).join(pools.select("node", "component"), "node")
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts"))
    met = (
        members.join(shares, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "text")
    )

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = np.array(list(similar(table["text"].combine_chunks())), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    similar_texts = met.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    reach = components(similar_texts).withColumnRenamed("component", "class")
    grouped = distinct.select("node", "least").join(reach, "node", "left").withColumn("class", F.coalesce("class", "node"))
    least = grouped.groupBy("class").agg(F.min("least").alias("class_id"))
    found = grouped.join(least, "class").select(F.col("node").alias("text_key"), "class_id")
    return printed.drop("class_id").join(found, "text_key")

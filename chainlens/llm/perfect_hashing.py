"""Counts of 64-bit keys as dense vectors under a minimal perfect hash.

A minimal perfect hash gives n distinct keys the numbers 0 to n - 1, so a
vector of n counts needs no keys beside it and vectors of different tasks add
up element by element.  The keys themselves are stored once, in the order of
their numbers, to tell a key of the table from any other.

Keys are dealt to a fixed number of shards.  Sets and vectors of one shard are
merged as a tree, a few at a time, so no task reads more than those few.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import mixed
from chainlens.llm.components import written
from chainlens.llm.hash_tables import map_array, write_array
from chainlens.sources.stages import new_run_dir, qualified

#: Rows of one table that meet in a task.
FAN_IN = 16
PARTIAL_NAMES = ["shard", "lot", "keys", "counts"]
PARTIAL = "shard int, lot long, keys binary, counts binary"


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys fall among ``size`` places; each level deals them anew."""
    return (mixed(keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct keys without gaps.

    On each level a key that falls alone on a place claims it, and the others
    go on to the next level.  A key's number is how many places were claimed
    before its own.  ``bits`` holds the levels' places, 64 to a word.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(words))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that was not given may get any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = places(keys[left], level, size) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            claimed = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[claimed]] = (self.before[at >> 6] + below)[claimed]
            left, start = left[~claimed], start + size
        return found


def one_level(rows: DataFrame, most: int, merge: Callable[[int, pa.Table], tuple[bytes, bytes]]) -> DataFrame:
    """Merges about ``FAN_IN`` rows at a time, of at most ``most`` in a shard, and writes the result."""
    slot = F.pmod(F.xxhash64("lot"), F.lit(-(-2 * most // FAN_IN)))

    def level(key: tuple, table: pa.Table) -> pa.Table:
        shard, lot = key[0].as_py(), key[1].as_py()
        keys, counts = merge(shard, table)
        return pa.table({"shard": pa.array([shard], pa.int32()), "lot": [lot], "keys": [keys], "counts": [counts]})

    return written(rows.withColumn("slot", slot).groupBy("shard", "slot").applyInArrow(level, PARTIAL), "hash-level")


def most_rows(rows: DataFrame) -> int:
    """Rows of the shard that has most."""
    return rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0


def merged_in_tree(
    rows: DataFrame,
    merge: Callable[[int, pa.Table], tuple[bytes, bytes]],
    last: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Merges the rows of each shard level by level, until ``last`` takes the final few.

    ``rows`` have the columns of PARTIAL; a shard has one row for each lot of
    text that was counted, so the number of levels grows with its logarithm.
    """
    while (most := most_rows(rows)) > 2 * FAN_IN:
        rows = one_level(rows, most, merge)
    return rows.groupBy("shard").applyInArrow(lambda key, table: last(key[0].as_py(), table), schema)


def key_sets(table: pa.Table) -> np.ndarray:
    """All distinct keys of some rows."""
    return np.unique(np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]))


class CountTable:
    """Counts of keys in a shared folder, written by :func:`count_table`."""

    def __init__(self, folder: str, sizes: dict[int, int], shards: int):
        self.folder, self.sizes, self.shards = folder, sizes, shards
        self.open: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def shard(self, number: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
        if number not in self.open:
            sizes, bits, keys = (map_array(self.folder, f"{n}-{number}", t) for n, t in HASH_FILES)
            self.open[number] = PerfectHash(sizes, bits), keys, map_array(self.folder, f"counts-{number}", np.int64)
        return self.open[number]

    def find(self, keys: np.ndarray, shard_of: np.ndarray) -> np.ndarray:
        """The counts of ``keys``; 0 for those that the table does not hold."""
        found = np.zeros(len(keys), np.int64)
        for number in np.unique(shard_of).tolist():
            if self.sizes.get(number):
                at = np.flatnonzero(shard_of == number)
                hashed, own, counts = self.shard(number)
                index = hashed.numbers(keys[at])
                held = (index >= 0) & (own[index] == keys[at])
                found[at[held]] = counts[index[held]]
        return found


HASH_FILES = (("sizes", np.int64), ("bits", np.uint64), ("keys", np.uint64))


def count_table(rows: DataFrame, shards: int) -> CountTable:
    """Adds up the counts of ``rows`` (PARTIAL; keys as packed uint64, counts as packed int64).

    First the distinct keys of each shard are merged and numbered, then every
    row becomes a dense vector under that numbering and the vectors are summed.
    The driver learns one number for each shard.
    """
    spark = rows.sparkSession
    rows = written(rows, "partial-counts")
    folder = qualified(spark, new_run_dir(spark, "perfect-hash"))

    def union(shard: int, table: pa.Table) -> tuple[bytes, bytes]:
        return key_sets(table).tobytes(), b""

    def number(shard: int, table: pa.Table) -> pa.Table:
        keys = key_sets(table)
        hashed = PerfectHash.of(keys)
        own = np.zeros_like(keys)
        own[hashed.numbers(keys)] = keys
        for (name, _), values in zip(HASH_FILES, (hashed.sizes, hashed.bits, own)):
            write_array(folder, f"{name}-{shard}", values)
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(keys)]})

    numbered = merged_in_tree(rows.withColumn("counts", F.lit(b"")), union, number, "shard int, n long")
    sizes = {r.shard: r.n for r in numbered.collect()}

    def dense(shard: int, table: pa.Table) -> tuple[bytes, bytes]:
        hashed = PerfectHash(*(map_array(folder, f"{name}-{shard}", kind) for name, kind in HASH_FILES[:2]))
        vector = np.zeros(sizes[shard], np.int64)
        for keys, counts in zip(table["keys"], table["counts"]):
            vector[hashed.numbers(np.frombuffer(keys.as_buffer(), np.uint64))] += np.frombuffer(counts.as_buffer(), np.int64)
        return b"", vector.tobytes()

    def total(table: pa.Table) -> np.ndarray:
        return np.sum([np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"]], axis=0)

    def add(shard: int, table: pa.Table) -> tuple[bytes, bytes]:
        return b"", total(table).tobytes()

    def store(shard: int, table: pa.Table) -> pa.Table:
        write_array(folder, f"counts-{shard}", total(table))
        return pa.table({"shard": pa.array([shard], pa.int32())})

    if sizes:
        merged_in_tree(one_level(rows, most_rows(rows), dense), add, store, "shard int").collect()
    return CountTable(folder, sizes, shards)

"""Counts of 64-bit keys over a corpus, kept as sorted arrays that workers map into memory.

Tasks count their own keys first and send them packed, one row for each range
of keys; the task that owns a range adds the counts up and writes two sorted
array files to the shared folder.  A lookup maps the files, so the operating
system keeps only the pages in use and processes of one machine share them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import give_back
from chainlens.sources.stages import new_run_dir, qualified

PACKED = "part int, keys binary, counts binary"
#: Keys that one task gathers before it counts and sends them.
GATHERED = 1 << 21


def split_bits(df: DataFrame, column: str, bytes_per_range: int = 16 << 20) -> int:
    """log2 of the number of key ranges, so that a range stays within a task's memory."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(3, int(total // bytes_per_range).bit_length())


def packed(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted distinct keys and their counts as one row for each range that has any.

    The keys' first bytes come first, then their second bytes and so on; sorted
    keys agree in many of them, so the shuffle compresses them well.
    """
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(keys)]
    pairs = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    small = counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.uint32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(parts[a]) for a, _ in pairs], pa.int32()),
            pa.array([keys[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in pairs], pa.binary()),
            pa.array([bytes([small.itemsize]) + small[a:b].tobytes() for a, b in pairs], pa.binary()),
        ],
        names=["part", "keys", "counts"],
    )


def counted(streams: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts a task's keys in gathered lots and packs them."""
    held: list[np.ndarray] = []
    size = 0
    for keys in streams:
        held.append(keys)
        size += len(keys)
        if size >= GATHERED:
            yield packed(*np.unique(np.concatenate(held), return_counts=True), bits)
            held, size = [], 0
    if size:
        yield packed(*np.unique(np.concatenate(held), return_counts=True), bits)
    held.clear()
    give_back()


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of one range, sorted, with their total counts."""
    planes = (np.frombuffer(k.as_py(), np.uint8).reshape(8, -1) for k in table["keys"])
    keys = np.concatenate([np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes])
    counts = np.concatenate(
        [np.frombuffer(c, np.uint8 if c[0] == 1 else np.uint32, offset=1).astype(np.int64)
         for c in table["counts"].to_pylist()]
    )
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Writes one array file; a repeated attempt replaces it with the same content."""
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    trial = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(trial) as out:
        out.write(np.ascontiguousarray(values).data)
    files.move(trial, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """Maps an array file into memory.

    A file in a store without memory mapping is first copied to an unnamed
    file of this process, which goes when the process ends.
    """
    files, path = _open(folder)
    if isinstance(files, fs.LocalFileSystem):
        source = f"{path}/{name}"
        return np.memmap(source, dtype, "r") if os.path.getsize(source) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{path}/{name}") as data:
        while piece := data.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)


def smallest(values: np.ndarray) -> np.ndarray:
    """Counts in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def store(rows: DataFrame, bits: int, least: int = 1) -> Lookup:
    """Adds up packed counts and writes the keys counted ``least`` times or more.

    The driver gets a few numbers for each range of keys, some hundred bytes a
    gigabyte of text.
    """
    folder = qualified(rows.sparkSession, new_run_dir(rows.sparkSession, "hash-table"))

    def write(key, table):
        keys, counts = merged(table)
        keep = counts >= least
        keys, counts, part = keys[keep], counts[keep], key[0].as_py()
        write_array(folder, f"keys-{part}", keys)
        write_array(folder, f"counts-{part}", smallest(counts))
        tally = np.bincount(np.minimum(counts, 5), minlength=6)
        return pa.table(
            {"part": pa.array([part], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())], "tally": [tally[1:5].tolist()]}
        )

    found = rows.groupBy("part").applyInArrow(write, "part int, n long, total long, tally array<long>").collect()
    tally = np.sum([r.tally for r in found], axis=0) if found else np.zeros(4, np.int64)
    return Lookup(folder, {r.part: r.n for r in found}, bits, sum(r.total for r in found), tally)


def build(
    df: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], bits: int, least: int = 1
) -> Lookup:
    """Counts the keys that ``keys_of`` draws from ``df``; keeps those counted ``least`` times."""
    return store(df.mapInArrow(lambda batches: counted(keys_of(batches), bits), PACKED), bits, least)


class Lookup:
    """Counts of keys from a folder that :func:`store` wrote.

    ``total`` is the sum of all counts, ``tally`` the number of keys counted
    one, two, three and four times.
    """

    def __init__(self, folder: str, sizes: dict[int, int], bits: int, total: int, tally: np.ndarray):
        self.folder, self.sizes, self.bits, self.total, self.tally = folder, sizes, bits, total, tally
        self.before = {}
        self.distinct = 0
        for part in sorted(sizes):
            self.before[part] = self.distinct
            self.distinct += sizes[part]
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def arrays(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of one range, mapped into memory."""
        if part not in self.open:
            keys = map_array(self.folder, f"keys-{part}", np.uint64)
            counts = map_array(self.folder, f"counts-{part}", np.uint8)
            self.open[part] = keys, counts.view(f"u{max(1, len(counts) // max(1, len(keys)))}")
        return self.open[part]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted ``keys``: their rank in the whole table (-1 if absent) and their counts."""
        rank, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        parts = keys >> np.uint64(64 - self.bits)
        cuts = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = int(parts[a]) if b > a else -1
            if not self.sizes.get(part):
                continue
            have, counts = self.arrays(part)
            at = np.minimum(np.searchsorted(have, keys[a:b]), len(have) - 1)
            hit = have[at] == keys[a:b]
            rank[a:b] = np.where(hit, at + self.before[part], -1)
            count[a:b] = np.where(hit, counts[at], 0)
        return rank, count

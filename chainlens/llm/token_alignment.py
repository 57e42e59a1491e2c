"""How the tokens of two tokenizers line up in texts, and how common each pairing is in the corpus.

Both tokenizers cut a text's bytes into tokens.  Where both end a token at the
same byte, a group ends; all tokens of a group, one from each side, are linked.

A first pass counts in how many documents each pair of ids is linked, in dense
vectors under a minimal perfect hash of the distinct pairs.  A second pass
lines the documents up again and looks the counts up.

Neither tokenizer lets a token run over a single blank between two visible
characters, so texts are cut there, and each distinct unit of a block is
tokenized and lined up once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrow_text import blocks, give_back, mixed, ranges
from chainlens.llm.perfect_hashing import PARTIAL, PARTIAL_NAMES, CountTable, count_table

BLOCK_BYTES = 3 << 20
#: Rows of a batch that are marked with blanks at a time.
ROWS = 1000
#: A shard holds the pairs of the first tokenizer's ids that fall to it: at most
#: (ids of one / SHARDS) times (ids of the other), whatever the corpus.
SHARDS = 64
#: Pairs that one task gathers before it adds them up and sends them.
GATHERED = 1 << 21
MARKER = "▁"


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: visible ones as they are, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """The bytes of every token: those of id i are ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.r_[0, np.cumsum([len(t) for t in tokens])])


#: How byte-level tokenizers of this kind split a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(file: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file by id, without special ones.

    A token's id must also say how early its bytes are merged.
    """
    told = json.loads(file)
    vocabulary, merges = told["model"]["vocab"], told["model"]["merges"]
    joined = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges]
    if told["pre_tokenizer"]["type"] != "ByteLevel" or [vocabulary[token] for token in joined] != list(range(256, 256 + len(joined))):
        raise ValueError("the first tokenizer must be a byte-level one whose ids follow its merges")
    alphabet, special = byte_level_alphabet(), {token["content"] for token in told["added_tokens"]}
    return {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Tokenizers:
    """The two tokenizers; the second puts a blank before a text by itself."""

    def __init__(self, byte_level: str, pieces: bytes):
        ranks = byte_ranks(byte_level)
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_first = Vocabulary.of(sorted(ranks, key=ranks.get))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        second = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(MARKER, " ").encode())
        self.bytes_second = Vocabulary.of(second)

    def encode_first(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units and the unit of each.

        Units that end in a visible character are encoded as one text, since no
        token runs on into the next; the others, which end a text, one by one.
        """
        last = np.array([data[np.maximum(bounds[1:] - back, 0)] for back in (1, 2, 3)])
        alone = (last[0] <= 0x20) | (last[0] == 0x7F) | is_doubtful(last).any(axis=0)
        together = np.flatnonzero(~alone)
        sizes = np.diff(bounds)
        text = data[ranges(bounds[:-1][together], sizes[together])].tobytes().decode()
        ids = [self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)]
        ends = np.cumsum(self.bytes_first.starts[ids[0] + 1] - self.bytes_first.starts[ids[0]])
        unit = [together[np.searchsorted(np.cumsum(sizes[together]), ends)]]
        for k in np.flatnonzero(alone).tolist():
            found = self.first.encode_to_numpy(data[bounds[k] : bounds[k + 1]].tobytes().decode(), disallowed_special=())
            ids.append(found.astype(np.int64))
            unit.append(np.full(len(found), k))
        ids, unit = np.concatenate(ids), np.concatenate(unit)
        order = np.argsort(unit, kind="stable")
        return ids[order], unit[order]

    def encode_second(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, which start with a blank, and the unit of each."""
        found = self.second.encode([unit[1:] for unit in units], num_threads=1)
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(count.sum())), np.repeat(np.arange(len(found)), count)


@lru_cache(1)
def loaded(byte_level: str, pieces: bytes) -> Tokenizers:
    """The tokenizers, read once for each worker."""
    return Tokenizers(byte_level, pieces)


def is_doubtful(data: np.ndarray) -> np.ndarray:
    """First bytes of the characters outside ASCII that may be blanks."""
    return (data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is much faster than hashing here."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at their starts and at single blanks between visible characters.

    A character outside ASCII may be a blank too; those that begin with one of
    four bytes are therefore not taken as visible.
    """
    visible = (data > 0x20) & (data != 0x7F)
    doubtful = is_doubtful(data)
    after = np.r_[visible[1:] & ~doubtful[1:], False]
    before = np.r_[False, visible[:-1]]
    for back in (1, 2, 3):
        before[back:] &= ~doubtful[:-back]
    opens = (data == 0x20) & before & after
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


class Side(NamedTuple):
    """One tokenizer's tokens of all units: ids, the unit of each and where each ends."""

    ids: np.ndarray
    unit: np.ndarray
    ends: np.ndarray


def tokens_of(
    flat: np.ndarray, unit: np.ndarray, words: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> tuple[Side, np.ndarray]:
    """The tokens of one side, and which units they spell exactly."""
    length = words.starts[flat + 1] - words.starts[flat]
    total = np.bincount(unit, length, len(bounds) - 1).astype(np.int64)
    exact = total == np.diff(bounds)
    spelled = words.data[ranges(words.starts[flat], length)]
    of_unit = np.repeat(np.arange(len(total)), total)
    at = np.arange(len(spelled)) - np.repeat(np.cumsum(total) - total, total) + bounds[of_unit]
    wrong = spelled != data[np.minimum(at, len(data) - 1)]
    exact[of_unit[wrong]] = False
    ends = np.cumsum(length) - (np.cumsum(total) - total)[unit] + bounds[unit]
    keep = exact[unit]
    return Side(flat[keep], unit[keep], ends[keep]), exact


class Aligned(NamedTuple):
    """Distinct units lined up: figures of each unit, its links and its groups as text.

    Unit u has the links ``link_starts[u]`` to ``link_starts[u + 1]``, each an id
    pair that stands there ``times`` times, and the text
    ``text[text_starts[u]:text_starts[u + 1]]``, which ends in a semicolon.
    """

    exact: np.ndarray
    figures: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    link_starts: np.ndarray
    text: np.ndarray
    text_starts: np.ndarray


def align(units: pa.Array, coders: Tokenizers) -> Aligned:
    data = np.frombuffer(units.buffers()[2] or b"", np.uint8)
    bounds = np.frombuffer(units.buffers()[1], np.int32)[: len(units) + 1].astype(np.int64)
    n = len(units)
    a, exact_a = tokens_of(*coders.encode_first(data, bounds), coders.bytes_first, data, bounds)
    b, exact_b = tokens_of(*coders.encode_second(units.to_pylist()), coders.bytes_second, data, bounds)
    exact = exact_a & exact_b
    a, b = (Side(*(column[exact[side.unit]] for column in side)) for side in (a, b))
    both = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = np.searchsorted(both, a.ends), np.searchsorted(both, b.ends)

    # Equal ids of a group are linked together, so a long group of repeated tokens stays small.
    wide = np.int64(1) << 31
    left, left_times = np.unique(group_a * wide + a.ids, return_counts=True)
    right, right_times = np.unique(group_b * wide + b.ids, return_counts=True)
    first = np.searchsorted(right, left // wide * wide)
    partners = np.searchsorted(right, (left // wide + 1) * wide) - first
    at = ranges(first, partners)
    pairs = (np.repeat(left % wide, partners) << 32 | right[at] % wide).astype(np.uint64)
    times = np.repeat(left_times, partners) * right_times[at]
    unit_of_group = np.searchsorted(bounds, both, "left") - 1
    unit = unit_of_group[np.repeat(left // wide, partners)]

    figures = np.array(
        [np.bincount(a.unit, minlength=n), np.bincount(b.unit, minlength=n), np.bincount(unit_of_group, minlength=n),
         np.bincount(unit, times, n).astype(np.int64)]
    )
    text, text_starts = written_groups(a.ids, group_a, b.ids, group_b, np.bincount(a.unit, minlength=n) + np.bincount(b.unit, minlength=n))
    return Aligned(exact, figures, pairs, times, np.r_[0, np.cumsum(np.bincount(unit, minlength=n))], text, text_starts)


def written_groups(
    ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;`` for each, and where every unit's text begins; units have ``tokens`` tokens."""
    side = np.r_[np.zeros(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)]
    place = np.r_[group_a, group_b] * 2 + side
    order = np.argsort(place, kind="stable")
    place = place[order]
    last = np.r_[place[1:] != place[:-1], True] if len(place) else np.zeros(0, bool)
    marks = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 1 + place % 2, 0)))
    numbers = pa.array(np.r_[ids_a, ids_b][order]).cast(pa.string())
    joined = pc.binary_join_element_wise(numbers, marks, "")
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    _, places, data = joined.buffers()
    ends = np.frombuffer(places, np.int32)[: len(joined) + 1].astype(np.int64) if len(joined) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), ends[np.r_[0, np.cumsum(tokens)]]


class Documents(NamedTuple):
    """Some texts as runs of distinct units: the units' numbers and where each text's begin."""

    row: int
    units: np.ndarray
    starts: np.ndarray
    aligned: Aligned
    good: np.ndarray


def aligned_blocks(texts: pa.Array, coders: Tokenizers) -> Iterator[Documents]:
    """Texts in blocks of bounded size, lined up; one very long text makes a block of its own."""
    for start in range(0, len(texts), ROWS):
        some = pc.fill_null(texts.slice(start, ROWS), "")
        marked = pc.if_else(pc.equal(pc.binary_length(some), 0), "", pc.binary_join_element_wise(" ", some, ""))
        for block in blocks(marked, BLOCK_BYTES):
            starts = unit_starts(block.data, block.offsets)
            edges = np.r_[starts, len(block.data)].astype(np.int32)
            units = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(block.data)])
            table = units.dictionary_encode()
            aligned = align(table.dictionary, coders)
            numbers = table.indices.to_numpy()
            bounds = np.searchsorted(starts, block.offsets)
            wrong = np.r_[0, np.cumsum(~aligned.exact[numbers])][bounds]
            yield Documents(start + block.first, numbers, bounds, aligned, np.diff(wrong) == 0)


def document_pairs(docs: Documents) -> np.ndarray:
    """The distinct id pairs of each text that both tokenizers spell, one text after the other."""
    row = np.repeat(np.arange(len(docs.good)), np.diff(docs.starts))
    seen = distinct(row[docs.good[row]] << 32 | docs.units[docs.good[row]])
    unit = seen & 0xFFFFFFFF
    links = docs.aligned.link_starts
    sizes = links[unit + 1] - links[unit]
    at = ranges(links[unit], sizes)
    known, code = np.unique(docs.aligned.pairs, return_inverse=True)
    return known[distinct(np.repeat(seen >> 32, sizes) << 32 | code[at]) & 0xFFFFFFFF]


def shard_of(pairs: np.ndarray) -> np.ndarray:
    """Pairs with the same first id share a shard."""
    return (mixed(pairs >> np.uint64(32)) % np.uint64(SHARDS)).astype(np.int64)


def partial_counts(pairs: list[np.ndarray], lot: int) -> pa.RecordBatch:
    """Counts of one lot of pairs, one row for each shard."""
    keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
    shard = shard_of(keys)
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order].astype(np.int64), shard[order]
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(keys) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(shard[i]) for i, _ in spans], pa.int32()),
            pa.array([lot] * len(spans), pa.int64()),
            pa.array([keys[i:j].tobytes() for i, j in spans], pa.binary()),
            pa.array([counts[i:j].tobytes() for i, j in spans], pa.binary()),
        ],
        names=PARTIAL_NAMES,
    )


def pair_counts(texts: DataFrame, byte_level: str, pieces: bytes) -> CountTable:
    """In how many of ``texts`` (text) each id pair is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coders = loaded(byte_level, pieces)
        lot = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            for docs in aligned_blocks(batch["text"], coders):
                held.append(document_pairs(docs))
                size += len(held[-1])
                if size >= GATHERED:
                    yield partial_counts(held, lot)
                    held, size, lot = [], 0, lot + 1
        if size:
            yield partial_counts(held, lot)
        held.clear()
        give_back()

    return count_table(texts.mapInArrow(run, PARTIAL), SHARDS)


def highest_counts(table: CountTable, spark) -> np.ndarray:
    """For each id of the first tokenizer its highest count with any partner; as long as its vocabulary."""
    rows = spark.createDataFrame([(k,) for k in sorted(table.sizes)], "shard int").repartition("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                _, keys, counts = table.shard(shard)
                ids = (keys >> np.uint64(32)).astype(np.int64)
                best = np.zeros(int(ids.max()) + 1, np.int64)
                np.maximum.at(best, ids, counts)
                have = np.flatnonzero(best)
                yield pa.RecordBatch.from_arrays([pa.array(have), pa.array(best[have])], names=["id", "best"])

    found = rows.mapInArrow(run, "id long, best long").collect()
    best = np.zeros(max((r.id for r in found), default=0) + 1, np.int64)
    for r in found:
        best[r.id] = r.best
    return best


def align_tokens(df: DataFrame, byte_level_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lined-up tokens of every text under a byte-level and a SentencePiece tokenizer.

    Texts are encoded whole, with a blank before them and without special
    tokens.  Returns one row for each row of ``df``: doc_id, n_a and n_b tokens,
    n_groups, n_links; n_best, the links whose pair is linked in as many
    documents as any pair of its first id; count_sum, the documents with the
    link's pair, summed over links; and groups, ``a1,a2|b1;a3|b2`` in ids.  NULL
    and empty texts, and those that one of the tokenizers does not spell
    exactly, have no tokens.  Every row counts as a document, so repeated rows
    count again.  Other columns are ignored.  Both files are read on the driver
    and sent along.
    """
    byte_level, pieces = Path(byte_level_file).read_text(), Path(piece_file).read_bytes()
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    table = pair_counts(rows.select("text"), byte_level, pieces)
    best = highest_counts(table, df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = loaded(byte_level, pieces)
        for batch in batches:
            for docs in aligned_blocks(batch["text"], coders):
                yield described(docs, batch["doc_id"].slice(docs.row, len(docs.good)), table, best)
        give_back()

    kind = rows.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in FIGURES)
    return rows.mapInArrow(run, f"doc_id {kind}, {figures}, groups string")


FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def described(docs: Documents, doc_id: pa.Array, table: CountTable, best: np.ndarray) -> pa.RecordBatch:
    """Figures and groups of each text of a block."""
    units = docs.aligned
    known, code = np.unique(units.pairs, return_inverse=True)
    counts = table.find(known, shard_of(known))
    first = np.minimum((known >> np.uint64(32)).astype(np.int64), len(best) - 1)
    unit = np.repeat(np.arange(len(units.exact)), np.diff(units.link_starts))
    sums = np.zeros((2, len(units.exact)), np.int64)
    np.add.at(sums[0], unit, units.times * (counts == best[first])[code])
    np.add.at(sums[1], unit, units.times * counts[code])
    figures = []
    for values in (*units.figures, *sums):
        total = np.r_[0, np.cumsum(values[docs.units])][docs.starts]
        figures.append(pa.array(np.where(docs.good, np.diff(total), 0)))

    row = np.repeat(docs.good, np.diff(docs.starts))
    sizes = np.where(row, np.diff(units.text_starts)[docs.units], 0)
    text = units.text[ranges(units.text_starts[docs.units], sizes)]
    ends = np.r_[0, np.cumsum(sizes)][docs.starts]
    filled = np.diff(ends) > 0
    keep = np.ones(len(text), bool)
    keep[ends[1:][filled] - 1] = False  # the last group's semicolon
    ends = (ends - np.r_[0, np.cumsum(filled)]).astype(np.int32)
    groups = pa.Array.from_buffers(pa.string(), len(doc_id), [None, pa.py_buffer(ends), pa.py_buffer(text[keep])])
    return pa.RecordBatch.from_arrays([doc_id, *figures, groups], names=["doc_id", *FIGURES, "groups"])

"""Scoring texts with an interpolated bigram model, smoothed after modified Kneser and Ney.

Spark counts the words and the pairs of words of a corpus.  The model is a set
of sorted array files in the shared folder: words by hash, pairs by the ranks
of their words, and for each word how many different ones stand before and
after it.  Workers map
the files into memory to score texts, so the model may be larger than memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm import hash_tables
from chainlens.llm.arrow_text import ASCII_LOWER, blocks, mixed, stretch_hashes, word_spans

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x656E64)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each text closed by END, and the texts' bounds."""
    data = ASCII_LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    hashes = np.insert(stretch_hashes(data, starts, ends), before[1:], END)
    return hashes, before + np.arange(len(before))


def discounts(tally: np.ndarray) -> np.ndarray:
    """What counts of one, two and three or more give up for unseen words.

    Estimated from how many things were counted one to four times; half a
    count for each where a corpus is too small to tell.
    """
    one, two, three, four = (float(x) for x in tally)
    if not (one and two and three and four):
        return np.array([0.0, 0.5, 0.5, 0.5])
    share = one / (one + 2 * two)
    found = [0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.clip(found, 0, [0, 1, 2, 3])


class Model(NamedTuple):
    """Word counts, pair counts, and the number of different words before and after each word.

    Those after it are counted apart by how often the pair occurs: once, twice, or more.
    """

    words: hash_tables.Lookup
    pairs: hash_tables.Lookup
    before: hash_tables.Lookup
    after: hash_tables.Lookup

    @property
    def width(self) -> int:
        return pair_width(self.words)


def pair_width(words: hash_tables.Lookup) -> int:
    """Bits for a word's rank; one rank more stands for the start of a text."""
    return int(words.distinct + 1).bit_length()


def ranks(words: hash_tables.Lookup, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank (-1 if unknown) and count of each word."""
    distinct, place = np.unique(hashes, return_inverse=True)
    rank, count = words.find(distinct)
    return rank[place], count[place]


def pair_keys(rank: np.ndarray, bounds: np.ndarray, words: hash_tables.Lookup) -> np.ndarray:
    """Each word with the one before it as one number.

    The first bits are the earlier word, shifted by a hash of the later one,
    so the pairs of a very frequent word spread over all ranges of keys.
    """
    earlier = np.r_[0, rank[:-1]]
    earlier[bounds[:-1]] = words.distinct
    width = np.uint64(pair_width(words))
    rest, later = np.uint64(64) - width, rank.astype(np.uint64)
    return ((earlier.astype(np.uint64) << rest) ^ (mixed(later) >> rest << rest)) | (later << (rest - width))


def pair_words(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The earlier and the later word of each key of :func:`pair_keys`."""
    rest = np.uint64(64 - width)
    later = (keys << np.uint64(width)) >> rest
    return (keys ^ mixed(later)) >> rest, later


def after_keys(word: np.ndarray, times: np.ndarray, width: int) -> np.ndarray:
    """Keys of what follows a word once, twice, or three times and more."""
    return ((word.astype(np.uint64) << np.uint64(2)) | times.astype(np.uint64)) << np.uint64(62 - width)


def fit(df: DataFrame, text: str = "text") -> Model:
    """Counts a corpus and writes the model; NULL texts are empty.  An empty corpus gives an empty model."""
    rows = df.select(F.col(f"`{text}`").alias("text"))
    bits = hash_tables.split_bits(rows, "text", 32 << 20)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield tokens(block.data, block.offsets)[0]

    words = hash_tables.build(rows, hashes, bits)

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found, bounds = tokens(block.data, block.offsets)
                yield pair_keys(ranks(words, found)[0], bounds, words)

    pairs = hash_tables.build(rows, pairs_of, bits)
    width = pair_width(words)
    parts = df.sparkSession.createDataFrame([(p,) for p, n in pairs.sizes.items() if n], "part int")
    parts = parts.repartition(max(1, len(pairs.sizes)), "part")

    def different(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> hash_tables.Lookup:
        """Counts the keys that ``keys_of`` draws from the different pairs and their counts."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch["part"].to_pylist():
                    yield hash_tables.packed(*np.unique(keys_of(*pairs.arrays(part)), return_counts=True), bits)

        return hash_tables.store(parts.mapInArrow(run, hash_tables.PACKED), bits)

    before = different(lambda keys, counts: pair_words(keys, width)[1] << np.uint64(64 - width))
    after = different(lambda keys, counts: after_keys(pair_words(keys, width)[0], np.minimum(counts, 3), width))
    return Model(words, pairs, before, after)


class Scorer:
    """Word probabilities from a model's mapped files."""

    def __init__(self, model: Model):
        self.model = model
        self.pair_discount, self.word_discount = discounts(model.pairs.tally), discounts(model.before.tally)
        seen = model.before
        # Share of the lower model left for words never seen, spread over all words and one unknown.
        ones, twos = int(seen.tally[0]), int(seen.tally[1])
        spare = self.word_discount @ [0, ones, twos, seen.distinct - ones - twos]
        self.unknown = (spare / seen.total if seen.total else 1.0) / (model.words.distinct + 1)
        self.texts = int(model.words.find(np.array([END]))[1][0])

    def alone(self, rank: np.ndarray) -> np.ndarray:
        """Probability of sorted words by how many different words they follow; -1 is unknown."""
        known = rank >= 0
        different = np.zeros(len(rank), np.int64)
        keys = rank[known].astype(np.uint64) << np.uint64(64 - self.model.width)
        different[known] = self.model.before.find(keys)[1]
        return (different - self.word_discount[np.minimum(different, 3)]) / max(1, self.model.before.total) + self.unknown

    def left_over(self, word: np.ndarray) -> np.ndarray:
        """What the pairs of sorted first words give up, as a count; nothing for an unknown word."""
        given = np.zeros(len(word))
        known = word >= 0
        keys = after_keys(np.repeat(word[known], 3), np.tile([1, 2, 3], int(known.sum())), self.model.width)
        given[known] = self.model.after.find(keys)[1].reshape(-1, 3) @ self.pair_discount[1:]
        return given

    def probabilities(self, rank: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each word after the one before it, from the words' ranks and counts."""
        earlier, total = np.r_[-1, rank[:-1]], np.r_[0, counts[:-1]]
        # Every word is followed by one, if only by the end; as many texts start as end.
        earlier[bounds[:-1]], total[bounds[:-1]] = self.model.words.distinct, self.texts
        distinct, place = np.unique(rank, return_inverse=True)
        lower = self.alone(distinct)[place]
        distinct, place = np.unique(earlier, return_inverse=True)
        rest = np.where(total > 0, self.left_over(distinct)[place] / np.maximum(total, 1), 1.0)
        total = np.maximum(total, 1)
        count = np.zeros(len(rank), np.int64)
        both = np.flatnonzero((rank >= 0) & (earlier >= 0))
        keys = pair_keys(np.maximum(rank, 0), bounds, self.model.words)[both]
        distinct, place = np.unique(keys, return_inverse=True)
        count[both] = self.model.pairs.find(distinct)[1][place]
        return (count - self.pair_discount[np.minimum(count, 3)]) / total + rest * lower


def score(df: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model.

    Words are lower-cased (A to Z); the end of a text counts as a token.
    Returns doc_id, n_tokens, n_known (tokens of the training corpus),
    base_score (single words with one count added to each) and score; a
    text's perplexity is 10 ** (-score / n_tokens).  One row for each row of
    ``df``; NULL and blank texts have the end alone.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        floor = np.log10(model.words.total + model.words.distinct + 1)
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes, bounds = tokens(block.data, block.offsets)
                rank, count = ranks(model.words, hashes)
                found = np.log10(scorer.probabilities(rank, count, bounds))
                columns = (np.ones(len(rank), np.int64), (count > 0).astype(np.int64), np.log10(count + 1.0) - floor, found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(bounds) - 1)]
                    + [pa.array(np.add.reduceat(x, bounds[:-1])) for x in columns],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")

"""Repeat removers against plain Python over all windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chainlens.llm import induced_sort, repeats, suffix_array_dedup
from chainlens.llm.suffix_array_dedup import remove_repeated_bytes
from chainlens.llm.suffix_tree_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passages_left(texts, window):
    first = {}
    for doc, text in texts:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in texts:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1 if doc is not None else 0):
            if first[tuple(words[k : k + window])] < doc:
                gone[k : k + window] = [True] * window
        out.append((doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def bytes_left(texts, window):
    first = {}
    for doc, text in texts:
        data = (text or "").encode()
        for k in range(len(data) - window + 1 if doc is not None else 0):
            key = data[k : k + window]
            first[key] = min(first.get(key, (doc, k)), (doc, k))
    out = []
    for doc, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1 if doc is not None else 0):
            if first[data[k : k + window]] < (doc, k):
                gone[k : k + window] = b"\1" * window
        runs = len(re.findall(b"\1+", gone))
        out.append((doc, len(data), sum(gone), runs, bytes(x for x, g in zip(data, gone) if not g)))
    return out


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("frequent", [1 << 16, 2])
def test_passages_equal_a_search_over_all_windows(documents, texts, frequent):
    got = remove_repeated_passages(documents, frequent=frequent).collect()
    assert ordered(tuple(r) for r in got) == ordered(passages_left(texts, 13))


@pytest.mark.parametrize("frequent", [1 << 16, 2])
def test_bytes_equal_a_search_over_all_windows(documents, texts, frequent):
    got = remove_repeated_bytes(documents, frequent=frequent).collect()
    assert ordered((*r[:4], bytes(r.kept)) for r in got) == ordered(bytes_left(texts, 100))


@pytest.mark.parametrize("unit, size, anchor", [(repeats.bytes_of, 100, 24), (repeats.words_of, 13, 4)])
def test_anchors_fill_all_key_ranges_evenly(unit, size, anchor):
    text = np.random.default_rng(3).choice(np.frombuffer(b"abcdefgh  ", np.uint8), 400_000)
    found = repeats.Windows(unit, size, anchor, True).runs(unit(text, np.array([0, len(text)])))
    share = np.bincount((found.anchor >> np.uint64(61)).astype(np.int64), minlength=8) / len(found.anchor)
    assert 0.1 < share.min() and share.max() < 0.15


def test_shards_close_at_a_fixed_size(monkeypatch):
    # Made-up stretches: each key has two different contents with one window in common.
    rng = np.random.default_rng(4)
    rows = []
    for key in range(40):
        shared = rng.integers(97, 123, 100, np.uint8).tobytes()
        rows += [(key, 2 * key, 0, 0, 101, b"A" + shared), (key, 2 * key + 1, 0, 0, 101, shared + b"B")]
    columns = zip(("key", "doc", "row_key", "start", "size", "content"), zip(*rows))
    batch = pa.RecordBatch.from_pydict({name: list(values) for name, values in columns})
    lots = [repeats.lot([batch.slice(k, 2)]) for k in range(0, 80, 2)]
    sizes, sort = [], induced_sort.sorted_suffixes
    monkeypatch.setattr(induced_sort, "sorted_suffixes", lambda text, depth: sizes.append(len(text)) or sort(text, depth))
    monkeypatch.setattr(suffix_array_dedup, "SHARD_BYTES", 1000)
    found = pa.Table.from_batches(suffix_array_dedup.settled(iter(lots), 100))
    assert sorted(found["doc"].to_pylist()) == list(range(1, 80, 2))
    assert sum(sizes) == 80 * 101 and max(sizes) < 1000 + 2 * 101


def test_no_documents(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
    assert remove_repeated_bytes(no_documents).collect() == []


@pytest.mark.parametrize("chunk", [1, 3, 1 << 18])
def test_induced_order_and_common_prefixes(monkeypatch, chunk):
    monkeypatch.setattr(induced_sort, "CHUNK", chunk)
    rng = random.Random(chunk)
    for _ in range(60):
        depth = rng.choice([3, 5, 12])
        text = bytes(rng.choices(range(97, 97 + rng.choice([1, 2, 3, 8])), k=rng.randint(1, 120)))
        text += text[: len(text) // 2] + b"a" * rng.randint(0, 20) + text
        found = np.concatenate(list(induced_sort.sorted_suffixes(np.frombuffer(text, np.uint8), depth)))
        places, shared = found["place"].tolist(), found["shared"].tolist()
        assert sorted(places) == list(range(len(text)))
        starts = [text[k : k + depth] for k in places]
        assert starts == sorted(starts, reverse=True)
        for a, b, n in zip(starts, starts[1:], shared[1:]):
            assert n == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

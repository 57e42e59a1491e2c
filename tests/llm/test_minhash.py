"""Fingerprints and classes of near-duplicates against shingle sets compared in full."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainlens.llm import minhash_fingerprints as m

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(text or "")
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def share(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def classes(df):
    printed = m.with_fingerprints(df, {"text": "fingerprint"}).select(
        "doc_id", "fingerprint", m.text_key(F.col("text")).alias("text_key"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    )
    return m.near_duplicate_classes(printed, df)


@pytest.mark.parametrize("pool", [8_000_000, 3_000])
def test_classes_equal_all_pairs(spark, documents, texts, monkeypatch, pool):
    """Also with pools that are dealt to many tasks."""
    monkeypatch.setattr(m, "POOL_CHARS", pool)
    rng, rows = random.Random(2), list(texts)
    base = [f"w{rng.randrange(3000)}" for _ in range(150)]
    for k in range(80):  # a group of near copies, some further from each other than from the rest
        copy = list(base)
        for _ in range(rng.choice([1, 2, 3, 6])):
            copy[rng.randrange(150)] = "edited"
        rows.append((1000 + k, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash")).repartition(5)
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and share(sets[a], sets[b]) >= 0.8:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((row[0] for row, h in zip(rows, group) if h == g and row[0] is not None), default=None) for g in set(group)}
    want = sorted(((row[0], least[g]) for row, g in zip(rows, group)), key=str)
    assert sorted(((r.doc_id, r.class_id) for r in classes(df).collect()), key=str) == want


def test_links_join_only_rows_of_repeated_bands(spark):
    """Copies of one node are no link, and a band that occurs once is not moved."""
    rng = random.Random(8)
    prints = [bytes(rng.randrange(256) for _ in range(2 * m.PLACES)) for _ in range(300)]
    width = 2 * m.BAND_ROWS
    near = [prints[0][:width] + prints[k][width:] for k in (1, 2)]  # these share their first band with prints[0]
    rows = [*enumerate(map(bytearray, prints)), (7, bytearray(prints[7])), (-5, bytearray(near[0])), (400, bytearray(near[1]))]
    links = m.band_links(spark.createDataFrame(rows, "node long, fingerprint binary"))
    found = {(r.a, r.b) for r in links.collect()}
    # -5 and 400 also keep all other bands of 1 and 2.
    assert found == {(-5, 0), (-5, 400), (-5, 1), (2, 400)}
    shared = spark.read.parquet(*links.inputFiles())
    assert shared.count() == 3 + m.BANDS + 2 * 2 * (m.BANDS - 1)


def test_empty_table_has_no_classes(documents):
    assert classes(documents.where("false")).collect() == []


def test_likeness_estimates_the_shared_shingles(spark):
    rng = random.Random(4)
    rows = []
    for kept in (0, 40, 80, 100):
        words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
        other = words[: 20 * kept] + [f"v{rng.randrange(10**6)}" for _ in range(2000 - 20 * kept)]
        rows.append((" ".join(words), " ".join(other)))
    df = spark.createDataFrame([*rows, (None, ""), ("", "one two")], "a string, b string").withColumn("extra", F.lit(1))
    printed = m.with_fingerprints(df, {"a": "extra", "b": "fb"})
    assert printed.columns == ["a", "b", "extra", "fb"]
    for r in printed.withColumn("near", m.likeness(F.col("extra"), F.col("fb"))).collect():
        assert r.near == pytest.approx(share(shingle_set(r.a), shingle_set(r.b)), abs=0.15)


def test_each_text_is_sent_to_the_workers_once(spark, monkeypatch):
    """A text that stays or gives way to its fingerprint; texts are most of a batch's memory."""
    df, sent = spark.createDataFrame([(1, "one", "two")], "doc_id long, a string, b string"), []
    plain = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, *args: sent.append(self) or plain(self, *args))
    printed = m.with_fingerprints(df, {"a": "fa", "b": "b"})
    assert printed.columns == ["doc_id", "a", "fa", "b"]
    assert [str(sent[0].first()).count(text) for text in ("one", "two")] == [1, 1]
    alone = m.with_fingerprints(df.select("b"), {"b": "f"}).first()
    assert printed.first().b == alone.f


def test_large_pools_are_hashed_in_bounded_memory():
    rng = random.Random(6)
    text = " ".join(f"{rng.randrange(10**9):x}{'y' * 40}" for _ in range(1000))
    texts = pa.array([text, f"{text} end"] + [f"{k} {text[k:]}" for k in range(150)])
    tracemalloc.start()
    links = list(m.similar(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == len(texts) - 1
    assert peak < 8 * texts.nbytes

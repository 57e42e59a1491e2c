"""Each stage of the corpus pipeline on made-up rows with repeated, shared and missing ids."""

from collections import Counter

import pytest

import corpus_pipeline as p

SCHEMA = "doc_id long, text string, n_chars long, _spans string, _key string, row string"
WORDS = "stone river lantern market window harbour copper garden winter letter silver bridge valley candle forest meadow".split()


def text(seed, length=60):
    return " ".join(WORDS[(seed * (k + 3) + k * k) % len(WORDS)] + str((seed + k) % 7) for k in range(length))


@pytest.fixture()
def docs(spark):
    def make(rows):
        return spark.createDataFrame([(doc, body, len(body or ""), "a", "b", "c") for doc, body in rows], SCHEMA)

    return make


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_document_of_each_group_stays(spark, docs):
    first, second, third = text(1), text(2), text(5)
    rows = [(1, first)] * 3 + [(2, first), (None, first), (2, second), (None, third), (None, third), (1, None), (7, "")]
    got = p.near_duplicates(spark, docs(rows), "")
    assert got.columns == docs([]).columns
    assert kept(got) == Counter({(1, first): 1, (2, second): 1, (None, third): 1, (1, None): 1})


def test_leaks_go_whatever_their_id(spark, docs, scratch):
    item, clean = text(3), text(4)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = p.benchmark_leaks(spark, docs([(None, f"{clean} {item}"), (5, item), (5, clean), (None, clean), (6, None)]), scratch)
    assert kept(got) == Counter({(5, clean): 1, (None, clean): 1, (6, None): 1})


def test_personal_data_is_marked_in_every_row(spark, docs):
    got = p.personal_spans(spark, docs([(1, "mail a.b@example.org now"), (1, "nothing here"), (None, "call +49 30 1234567"), (2, None)]), "")
    assert {(r.doc_id, r.text, r.n_chars, r._spans) for r in got.collect()} == {
        (1, "mail <email> now", 16, "a"), (1, "nothing here", 12, "a"), (None, "call <phone>", 12, "a"), (2, None, 0, "a"),
    }

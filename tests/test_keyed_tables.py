"""Tables cut by key, and stock posting on top of them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainlens.operators import warehouse as w
from chainlens.plans import warehouse_jobs as jobs
from chainlens.sources.keyed_tables import KeyedTable


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_small_load_leaves_other_parts_untouched(spark, scratch):
    schema = spark.createDataFrame([], "id long, v string").schema
    table = KeyedTable(spark, f"{scratch}/t", schema, ["id"], parts=16)

    def load(df):
        table.add(df, lambda existing, rows: w.insert_ignore(existing, rows, ["id"], ["v"])[0])

    load(spark.range(5000).select("id", F.lit("old").alias("v")))
    before = files(table.path)
    few = spark.createDataFrame([(7, "new"), (5001, "b"), (5001, "a"), (5001, "a")], schema)
    load(few)
    added = {os.path.dirname(f) for f in files(table.path) - before}
    assert before < files(table.path) and len(added) == 1
    load(few)  # a repeated load adds nothing
    got = table.read()
    assert got.count() == 5001 and [r.v for r in got.where("id in (7, 5001)").orderBy("id").collect()] == ["old", "a"]

    before = files(table.path)
    table.replace(spark.createDataFrame([(7, "changed"), (9999, "c")], schema))
    kept = files(table.path) & before
    assert {os.path.dirname(f) for f in before - kept} == {f"{table.path}/_part={p}" for p in table.parts_of(spark.createDataFrame([(7,), (9999,)], "id long"))} & {os.path.dirname(f) for f in before}
    assert table.read().count() == 5002 and table.read().where("id = 7").first().v == "changed"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posting_the_same_log_again_returns_only_what_is_rejected(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    first = jobs.stock_posting_job(spark, source, scratch).collect()
    assert {"CREATED", "REJECTED"} <= {r.posting_status for r in first}
    assert all(r.qty_after == r.qty_before + r.net_movement and (r.qty_after < 0) == (r.posting_status == "REJECTED") for r in first)
    stock = {(r.product_id, r.location_id): r for r in jobs.keyed_balances(spark, scratch).read().collect()}
    loaded = {(r.product_id, r.location_id): r for r in jobs.inventory_load_job(spark, source).collect()}
    posted = {(r.product_id, r.location_id): r for r in first}
    assert len({r.inventory_id for r in stock.values()}) == len(stock)
    for pair, row in stock.items():
        if pair in posted and posted[pair].posting_status != "REJECTED":
            assert row.qty_on_hand == posted[pair].qty_after
        else:
            assert row == loaded[pair]
    again = jobs.stock_posting_job(spark, source, scratch).collect()
    assert sorted(again) == sorted(r for r in first if r.posting_status == "REJECTED")
    assert {(r.product_id, r.location_id): r for r in jobs.keyed_balances(spark, scratch).read().collect()} == stock


def test_only_movements_after_the_last_update_are_due(spark):
    day = dt.datetime(2024, 5, 1)
    balances = spark.createDataFrame(
        [(1, "p", "A", 10, 2, day), (2, "p", "B", None, 0, day), (3, "p", "C", 1, 0, None)],
        "inventory_id long, product_id string, location_id string, qty_on_hand long, qty_allocated long, last_updated timestamp_ntz",
    )
    later = day + dt.timedelta(hours=1)
    moves = [("A", None, 4, "PICK", later), ("A", None, 4, "PICK", day), ("A", "B", 3, "transfer ", later), (None, "C", 9, "PUTAWAY", later),
             (None, "D", 2, "PUTAWAY", later), (None, "D", 2, "PUTAWAY", None), ("E", None, 1, "PICK", day)]
    log = spark.createDataFrame(
        [("p", *m) for m in moves],
        "product_id string, from_location_id string, to_location_id string, qty_changed long, transaction_type string, transaction_timestamp timestamp_ntz",
    )
    got = {r.location_id: (r.qty_before, r.net_movement, r.posting_status) for r in w.due_postings(balances, log).collect()}
    assert got == {"A": (10, -7, "UPDATED"), "B": (0, 3, "UPDATED"), "D": (0, 2, "CREATED"), "E": (0, -1, "REJECTED")}

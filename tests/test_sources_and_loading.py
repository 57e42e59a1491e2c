import os

import pytest
from pyspark.sql import functions as F

from chainlens.operators import vendors as v
from chainlens.operators import warehouse as w
from chainlens.plans import vendor_chain
from chainlens.plans.views import VIEWS, register_views
from chainlens.sources import stages
from chainlens.sources.schemas import schema_of
from chainlens.sources.stages import load_table, write_report
from chainlens.sources.tables import read_table


def test_csv_is_cast_by_column_name(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        # made-up rows for the test, columns in a different order than the schema
        f.write("seller_state,seller_id,seller_city\nSP,s1,Campinas\nNA,s2,\n")
    df = read_table(spark, path, "sellers", fmt="csv")
    assert df.columns == schema_of("sellers").fieldNames()
    rows = sorted(df.collect())
    assert rows[0].seller_id == "s1" and rows[0].seller_state == "SP"
    assert rows[1].seller_zip_code_prefix is None


def test_report_round_trip(spark, data_root, scratch):
    summary = vendor_chain.vendor_risk_summary_frame(spark, f"{data_root}/sf0.001")
    out = os.path.join(scratch, "report")
    write_report(summary, out, order_by=["seller_id"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() == summary.count()
    assert back.columns == summary.columns


def test_load_table_ignore_keeps_first_load(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "id long, name string")
    second = spark.createDataFrame([(2, "b")], "id long, name string")
    path = os.path.join(scratch, "t")
    load_table(first, "chainlens_test_table", path)
    load_table(second, "chainlens_test_table", path, mode="ignore")
    assert [r.id for r in spark.table("chainlens_test_table").collect()] == [1]
    load_table(second, "chainlens_test_table", path, mode="append")
    assert sorted(r.id for r in spark.table("chainlens_test_table").collect()) == [1, 2]
    spark.sql("DROP TABLE chainlens_test_table")


def test_views_are_registered(spark, data_root):
    names = register_views(spark, f"{data_root}/sf0.001")
    assert names == VIEWS
    for name in names:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").collect()[0].n > 0


def test_generic_top_vendors(spark):
    summary = spark.createDataFrame(
        [("a", 5.0), ("b", None), ("c", 7.0), ("d", 5.0)], "seller_id string, stockout_exposure_usd double"
    )
    got = [(r["rank"], r.seller_id) for r in v.top_vendors(summary, "stockout_exposure_usd", 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "d")]


def test_insert_ignore(spark):
    existing = spark.createDataFrame([("k1", 1)], "k string, v long")
    incoming = spark.createDataFrame(
        [("k1", 9), ("k2", 5), ("k2", 3), ("k2", 3), ("k3", -1), (None, 4), (None, 6)], "k string, v long"
    )
    broken = F.when(F.col("v") < 0, "negative")
    rows, skipped = w.insert_ignore(existing, incoming, ["k"], ["v"], broken)
    assert sorted(rows.collect(), key=lambda r: (r.k is None, r.k or "", r.v)) == [
        ("k2", 3), (None, 4), (None, 6)]
    assert sorted(tuple(r) for r in skipped.collect()) == [
        ("k1", 9, "existing_key"), ("k2", 3, "duplicate_key"), ("k2", 5, "duplicate_key"), ("k3", -1, "negative")]
    again, _ = w.insert_ignore(existing.unionByName(rows), incoming, ["k"], ["v"], broken)
    assert again.filter(F.col("k").isNotNull()).count() == 0


def test_rows_with_new_keys_load_without_being_moved(spark):
    existing = spark.createDataFrame([(-1, "a")], "k long, v string")
    incoming = spark.range(1000).select(F.col("id").alias("k"), F.lit("b").alias("v"))
    rows, _ = w.insert_ignore(existing, incoming, ["k"], [])
    assert len(rows.collect()) == 1000
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Final Plan" in plan and "hashpartitioning" not in plan.split("Initial Plan")[0]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_insert_ignore_with_two_keys_and_copies(spark, broadcast):
    """Copies, NULL keys and held keys end in the same place whether the keys are few or many."""
    schema = "a string, b string, v long"
    existing = spark.createDataFrame([("x", "1", 0), ("x", "1", 0), (None, "2", 0)], schema)
    incoming = spark.createDataFrame(
        [("x", "1", 5), ("x", "1", 5), ("x", "1", 6), ("y", "1", 7), ("y", "1", 7), ("y", "1", None), ("z", "1", None),
         (None, "2", 8), (None, "2", 8), ("x", None, 9)], schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        rows, skipped = w.insert_ignore(existing, incoming, ["a", "b"], ["v"])
        loaded, left = ([tuple(r) for r in df.collect()] for df in (rows, skipped))
        nothing = [df.count() for df in w.insert_ignore(existing, incoming.limit(0), ["a", "b"], ["v"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(loaded, key=str) == sorted(
        [("y", "1", 7), ("z", "1", None), (None, "2", 8), (None, "2", 8), ("x", None, 9)], key=str)
    assert sorted(left, key=str) == sorted(
        [("x", "1", 5, "existing_key"), ("x", "1", 5, "existing_key"), ("x", "1", 6, "duplicate_key"),
         ("y", "1", 7, "duplicate_key"), ("y", "1", None, "duplicate_key")], key=str)
    assert nothing == [0, 0]


def test_bin_assignment_preview_limit(spark):
    catalog = spark.createDataFrame([(f"p{i:03d}",) for i in range(50)], "product_id string")
    bins = spark.createDataFrame([(f"L{i}",) for i in range(7)], "location_id string")
    preview = w.assign_bins(catalog, bins, limit=10).collect()
    assert [r.product_id for r in preview] == [f"p{i:03d}" for i in range(10)]


@pytest.mark.parametrize("seed", [0, 1])
def test_bins_used_evenly(spark, seed):
    catalog = spark.range(7000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"))
    bins = spark.createDataFrame([(f"L{i}",) for i in range(7)], "location_id string")
    counts = [r[1] for r in w.assign_bins(catalog, bins, seed).groupBy("location_id").count().collect()]
    assert len(counts) == 7 and min(counts) > 800


def test_nan_is_read_as_null(spark, scratch):
    path = os.path.join(scratch, "order_payments.parquet")
    spark.createDataFrame(
        [("o1", 1, "card", 1, float("nan")), ("o1", 2, "card", 1, 5.0)], schema_of("order_payments")
    ).write.parquet(path)
    values = sorted((r.payment_value is None, r.payment_value) for r in read_table(spark, path, "order_payments").collect())
    assert values == [(False, 5.0), (True, None)]


def test_missing_columns_are_named(spark):
    from chainlens.functions.checks import MissingColumnsError

    items = spark.createDataFrame([("o1", 1, "p", 2.0)], "order_id string, order_item_id long, product_id string, price double")
    with pytest.raises(MissingColumnsError, match="distinct_items needs column\\(s\\) seller_id"):
        v.distinct_items(items)


def test_a_path_without_a_scheme_lies_in_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert stages.qualified(spark, scratch) == f"file:{scratch}"
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.made-up.link./tmp", "file:///tmp")
    conf.set("fs.defaultFS", "viewfs://made-up/")
    try:
        assert stages.qualified(spark, scratch) == f"viewfs://made-up{scratch}"
        assert stages.qualified(spark, f"file://{scratch}") == f"file:{scratch}"
    finally:
        conf.set("fs.defaultFS", before)

"""The bucketed order tables: what a load adds, and that joins on the order move no rows."""

import pytest
from pyspark.sql import functions as F

from chainlens.plans import order_tables as t
from chainlens.sources.tables import read_source


@pytest.fixture()
def database(spark, scratch):
    name = scratch.rsplit("/", 1)[1].replace("-", "_")
    t.open_order_tables(spark, name, f"{scratch}/tables", buckets=4)
    yield name


def counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_second_load_changes_nothing(spark, data_root, database, folder):
    source = f"{data_root}/{folder}"
    first = counts(t.order_table_load_job(spark, source, database))
    orders = read_source(spark, source, "shop_orders")
    for table, (rows, kept, repeated, unknown) in first.items():
        incoming = read_source(spark, source, table)
        assert (rows, kept, repeated) == (incoming.count(), incoming.distinct().count(), rows - kept)
        assert unknown == incoming.distinct().join(orders, "order_id", "left_anti").count()
        assert spark.table(f"{database}.{table}").exceptAll(incoming.distinct()).count() == 0
        assert [f.dataType for f in spark.table(f"{database}.{table}").schema] == [f.dataType for f in incoming.schema]
    assert counts(t.order_table_load_job(spark, source, database)) == first


def test_overlapping_portions_give_the_same_table(spark, data_root, database):
    incoming = read_source(spark, f"{data_root}/odd", "order_reviews")
    extra = incoming.limit(3).withColumn("order_id", F.lit(None).cast("string"))
    incoming = incoming.unionByName(extra)
    for condition in ("review_score > 3", "review_score <= 4 or review_score is null", "true"):
        t.add_rows(spark, database, "order_reviews", incoming.where(condition))
    loaded = spark.table(f"{database}.order_reviews")
    assert loaded.count() == incoming.distinct().count()
    assert incoming.distinct().exceptAll(loaded).count() == 0


def test_joins_on_the_order_move_no_rows(spark, data_root, database):
    t.order_table_load_job(spark, f"{data_root}/sf0.001", database)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = [spark.table(f"{database}.{name}") for name in ("order_items", "shop_orders", "order_payments")]
        joined = tables[0].join(tables[1], "order_id").join(tables[2], "order_id")
        per_order = joined.groupBy("order_id").agg(F.sum("payment_value"))
        assert per_order.count() > 0
        assert "Exchange" not in per_order._jdf.queryExecution().executedPlan().toString()
        # A load compares new rows with the table where it lies: only the new ones move.
        fresh = t.rows_not_in(read_source(spark, f"{data_root}/sf0.001", "order_items"), tables[0])
        plan = fresh.where("order_id is not null")._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Hot keys: results stay exact when Spark splits skewed partitions.

Made-up rows are added to the smallest real tables: one seller holding
thousands of item rows, one order with hundreds of items, and one item row
copied hundreds of times.  AQE's skew thresholds are lowered so the skew
handling runs on this small data.
"""

import contextlib

import pytest
from pyspark.sql import functions as F

from chainlens.operators import order_risk, vendors
from chainlens.plans import order_risk_chain, vendor_chain
from chainlens.sources.schemas import schema_of
from compare import diff, duck

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextlib.contextmanager
def conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed_source(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("skewed"))
    ts = F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00"))
    hot_orders = spark.range(600).select(
        F.concat(F.lit("hot-order-"), F.col("id").cast("string")).alias("order_id"),
        F.lit("c").alias("customer_id"),
        F.when(F.col("id") % 7 == 0, "canceled").otherwise("delivered").alias("order_status"),
        ts.alias("order_purchase_timestamp"),
        ts.alias("order_approved_at"),
        ts.alias("order_delivered_carrier_date"),
        (ts + F.make_interval(days=(F.col("id") % 30).cast("int"))).alias("order_delivered_customer_date"),
        (ts + F.make_interval(days=F.lit(12))).alias("order_estimated_delivery_date"),
    )
    orders = spark.read.parquet(f"{src}/shop_orders.parquet").unionByName(hot_orders)
    hot_items = spark.range(6000).select(
        F.when(F.col("id") < 500, F.lit("hot-order-1"))
        .otherwise(F.concat(F.lit("hot-order-"), (F.col("id") % 600).cast("string"))).alias("order_id"),
        (F.col("id") + 1).alias("order_item_id"),
        F.lit("hot-product").alias("product_id"),
        F.lit("hot-seller").alias("seller_id"),
        ts.alias("shipping_limit_date"),
        (F.col("id") % 50 + 1).cast("double").alias("price"),
        F.lit(1.0).alias("freight_value"),
    )
    copied = hot_items.limit(1).crossJoin(spark.range(400)).drop("id")
    items = spark.read.parquet(f"{src}/order_items.parquet").unionByName(hot_items).unionByName(copied)
    payments = spark.read.parquet(f"{src}/order_payments.parquet").unionByName(
        hot_orders.select("order_id", F.lit(1).cast("bigint").alias("payment_sequential"),
                          F.lit("card").alias("payment_type"), F.lit(1).cast("bigint").alias("payment_installments"),
                          F.lit(99.99).alias("payment_value"))
    )
    tables = {"shop_orders": orders, "order_items": items, "order_payments": payments}
    for name in ("order_reviews", "product_catalog", "sellers", "category_translation"):
        tables[name] = spark.read.parquet(f"{src}/{name}.parquet")
    for name, df in tables.items():
        df.select(*schema_of(name).fieldNames()).write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [
    (vendor_chain.vendor_risk_summary_job, vendors.VENDOR_RISK_SUMMARY_SQL),
    (vendor_chain.vendor_totals_report, vendors.VENDOR_TOTALS_SQL),
    (vendor_chain.top_vendors_by_exposure_report, vendors.TOP_VENDORS_BY_EXPOSURE_SQL),
    (order_risk_chain.item_exposure_allocation_report, order_risk.ITEM_EXPOSURE_ALLOCATION_SQL),
    (order_risk_chain.seller_exposure_summary_job, order_risk.SELLER_EXPOSURE_SUMMARY_SQL),
    (order_risk_chain.category_exposure_summary_job, order_risk.CATEGORY_EXPOSURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_give_exact_results(spark, skewed_source, query, sql):
    with conf(spark, SKEW_CONF):
        assert diff(query(spark, skewed_source), duck(skewed_source), sql) == []


def test_hot_seller_is_scored(spark, skewed_source):
    summary = vendor_chain.vendor_risk_summary_frame(spark, skewed_source)
    hot = summary.filter(F.col("seller_id") == "hot-seller").collect()
    assert len(hot) == 1 and hot[0].order_count > 500


def test_results_do_not_depend_on_partitioning(spark, data_root):
    src = f"{data_root}/sf0.01"
    base = vendor_chain.vendor_risk_summary_frame(spark, src)
    with conf(spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}):
        other = vendor_chain.vendor_risk_summary_frame(spark, src).collect()
    a = sorted(base.collect())
    b = sorted(other)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            assert u == pytest.approx(w, rel=1e-9, abs=1e-9) if isinstance(u, float) else u == w

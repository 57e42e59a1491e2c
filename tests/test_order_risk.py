import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.operators import order_risk as r
from chainlens.plans import order_risk_chain
from chainlens.sources.stages import MissingStageError

T0 = dt.datetime(2024, 3, 1)
ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"


def _flags(spark, orders, reviews, payments):
    return r.order_risk_flags(
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(reviews, "order_id string, review_score long"),
        spark.createDataFrame(payments, "order_id string, payment_sequential long, payment_value double"),
    )


def test_reasons_flags_and_exposure(spark):
    flags = _flags(
        spark,
        [("d52", "c", "delivered", T0), ("s1", "c", "shipped", T0), ("dn", "c", "delivered", T0),
         ("un", "c", "unavailable", T0), ("d52", "c", "delivered", T0)],
        [("d52", 5), ("d52", 2), ("s1", 1), ("ghost", 1), ("dn", None)],
        [("d52", 1, 10.005), ("d52", 1, 10.005), ("d52", 2, 5.0), ("s1", 1, 3.0), ("ghost", 1, 9.0)],
    )
    got = {x.order_id: (x.risk_reason, x.is_risk_flag, x.exposure_usd, x.payment_value) for x in flags.collect()}
    assert got["d52"][:2] == ("low_review", True)
    assert got["d52"][3] == pytest.approx(15.005)
    assert got["s1"] == ("none", False, 0.0, 3.0)
    assert got["dn"] == ("none", False, 0.0, 0.0)
    assert got["un"] == ("canceled", True, 0.0, 0.0)
    assert "ghost" not in got
    assert flags.count() == 4


def test_status_match_is_case_sensitive(spark):
    flags = _flags(spark, [("x", "c", "Canceled", T0)], [], [("x", 1, 5.0)])
    assert flags.collect()[0].risk_reason == "none"


def _allocated(spark, flagged_rows, item_rows):
    flagged = spark.createDataFrame(
        flagged_rows, "order_id string, is_risk_flag boolean, risk_reason string, exposure_usd double"
    )
    items = spark.createDataFrame(
        item_rows,
        "order_id string, order_item_id long, product_id string, seller_id string, price double, "
        "product_category_name string",
    )
    return r.allocate_exposure(flagged, items)


def test_allocation_rounds_each_item(spark):
    alloc = _allocated(
        spark,
        [("o", True, "canceled", 100.0), ("z", True, "canceled", 50.0)],
        [("o", i, "p", "s", 10.0, "cat") for i in (1, 2, 3)]
        + [("z", i, "p", "s", 0.0, "cat") for i in (1, 2)]
        + [("unknown", 1, "p", "s", 5.0, "cat"), ("o2", 1, "p", "s", None, None)],
    )
    got = {(x.order_id, x.order_item_id): (x.item_share, x.allocated_exposure_usd) for x in alloc.collect()}
    assert all(got[("o", i)][1] == 33.33 for i in (1, 2, 3))
    assert got[("z", 1)] == (0.0, 0.0)
    assert got[("unknown", 1)] == (1.0, None)
    assert got[("o2", 1)] == (0.0, None)


def test_summary_tier_uses_rounded_rate_and_null_category_only_counts_for_sellers(spark):
    n, flagged = 25_000, 4_999
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("order_id"),
        F.lit(1).cast("long").alias("order_item_id"),
        F.lit("p").alias("product_id"),
        F.lit("s").alias("seller_id"),
        F.lit(1.0).alias("price"),
        F.when(F.col("id") == 0, F.lit(None)).otherwise(F.lit("cat")).alias("product_category_name"),
        (F.col("id") < flagged).alias("is_risk_flag"),
        F.lit("x").alias("risk_reason"),
        F.lit(1.0).alias("exposure_usd"),
        F.lit(1.0).alias("item_share"),
        F.lit(1.0).alias("allocated_exposure_usd"),
    )
    seller = r.seller_risk_summary(rows).collect()[0]
    assert (seller.total_orders, seller.flagged_orders, seller.risk_rate, seller.risk_tier) == (
        25_000, 4_999, 0.2, "High Risk")
    assert seller.total_exposure_usd == 25_000.0
    category = r.category_risk_summary(rows).collect()[0]
    assert category.total_orders == 24_999


def test_exact_tenth_is_medium(spark):
    rows = [("c", f"o{i}", i < 45) for i in range(450)]
    df = spark.createDataFrame(rows, "product_category_name string, order_id string, is_risk_flag boolean")
    df = df.withColumn("allocated_exposure_usd", F.lit(0.0))
    got = r.exposure_summary(df, "product_category_name").collect()[0]
    assert (got.risk_rate, got.risk_tier) == (0.1, "Medium Risk")


def test_breakdown_always_has_both_reasons(spark):
    flags = _flags(spark, [("a", "c", "shipped", T0)], [], [])
    got = sorted(tuple(x) for x in r.risk_reason_breakdown(flags).collect())
    assert got == [("canceled", 0, 0.0), ("low_review", 0, 0.0)]


def test_allocation_error_is_at_most_half_a_cent_per_item(spark, data_root):
    alloc = order_risk_chain.item_exposure_allocation_report(spark, f"{data_root}/sf0.01")
    per_order = (
        alloc.filter(F.col("exposure_usd").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("allocated_exposure_usd").alias("alloc"),
            F.max("exposure_usd").alias("exposure"),
            F.sum("item_share").alias("share"),
            F.sum("price").alias("total"),
        )
    )
    bad = per_order.filter(
        (F.col("total") > 0)
        & (F.abs(F.col("alloc") - F.col("exposure")) > F.col("n") * 0.005 + 1e-9)
    ).count()
    assert bad == 0
    shares = per_order.filter((F.col("total") > 0)).select(F.max(F.abs(F.col("share") - 1))).collect()[0][0]
    assert shares < 1e-9


def test_summary_job_needs_flag_stage(spark, data_root, scratch):
    with pytest.raises(MissingStageError, match="order_risk_flag_job"):
        order_risk_chain.seller_exposure_summary_job(spark, f"{data_root}/sf0.001", scratch)
    order_risk_chain.order_risk_flag_job(spark, f"{data_root}/sf0.001", scratch)
    sellers = order_risk_chain.seller_exposure_summary_job(spark, f"{data_root}/sf0.001", scratch)
    assert sellers.count() > 0
    assert spark.read.parquet(f"{scratch}/category_risk_summary").count() > 0


def test_tier_distribution_has_a_total_row_even_when_empty(spark):
    empty = spark.createDataFrame([], "risk_tier string, total_exposure_usd double")
    assert [tuple(r) for r in r.tier_distribution(empty).collect()] == [(None, 0, 0.0)]
    summary = spark.createDataFrame(
        [("High Risk", 1.005), ("High Risk", 2.0), ("Low Risk", 0.5)], "risk_tier string, total_exposure_usd double"
    )
    got = {x.risk_tier: (x.members, x.total_exposure_usd) for x in r.tier_distribution(summary).collect()}
    assert got == {"High Risk": (2, 3.0), "Low Risk": (1, 0.5), None: (3, 3.5)}


def test_risk_score_ranks_new_orders_and_uses_only_the_past(spark, data_root):
    src = f"{data_root}/sf0.01"
    scored = order_risk_chain.order_risk_score_job(spark, src).collect()
    bad = [x.risk_score for x in scored if x.is_risk_flag]
    good = [x.risk_score for x in scored if not x.is_risk_flag]
    assert len(scored) >= 500 and all(0 <= x <= 1 for x in bad + good)
    wins = sum((a > b) + 0.5 * (a == b) for a in bad for b in good)
    assert wins >= 0.57 * len(bad) * len(good)
    flagged, items = order_risk_chain._flags(spark, src), order_risk_chain._items(spark, src)
    new = {x.order_id for x in scored}
    turned = flagged.withColumn("is_risk_flag", F.col("is_risk_flag") != F.col("order_id").isin(list(new)))
    again = {x.order_id: x.risk_score for x in r.score_new_orders(turned, items, r.seller_risk_history(turned, items)).collect()}
    assert all(abs(again[x.order_id] - x.risk_score) < 1e-9 for x in scored)

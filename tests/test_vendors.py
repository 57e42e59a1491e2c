import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chainlens.operators import vendors as v
from chainlens.plans import vendor_chain
from chainlens.sources.stages import MissingStageError

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
ORDER_SCHEMA = (
    "order_id string, order_purchase_timestamp timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
ITEM_SCHEMA = "order_id string, order_item_id long, product_id string, seller_id string, price double"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def test_lead_time_bounds_and_on_time(spark):
    d = dt.timedelta
    orders = _orders(spark, [
        ("neg", T0, T0 - d(seconds=1), None),
        ("zero", T0, T0, T0),
        ("36h", T0, T0 + d(hours=36), None),
        ("200d", T0, T0 + d(days=200), T0 + d(days=300)),
        ("200d1s", T0, T0 + d(days=200, seconds=1), None),
        ("undelivered", T0, None, None),
    ])
    items = _items(spark, [(o, 1, "p", "s", 1.0) for o in ["neg", "zero", "36h", "200d", "200d1s", "undelivered"]])
    got = {r.order_id: (r.vlt_days, r.on_time) for r in v.delivery_lead_times(items, orders).collect()}
    assert got == {"zero": (0.0, True), "36h": (1.5, False), "200d": (200.0, True)}


def test_stats_are_item_weighted(spark):
    d = dt.timedelta
    orders = _orders(spark, [("a", T0, T0 + d(days=2), None), ("b", T0, T0 + d(days=4), None),
                             ("c", T0, T0 + d(days=8), None)])
    items = _items(spark, [("a", 1, "p", "s", 1.0), ("a", 2, "p", "s", 1.0), ("b", 1, "p", "s", 1.0),
                           ("c", 1, "p", "s", 1.0)])
    stats = v.vendor_lead_time_stats(v.delivery_lead_times(items, orders)).collect()[0]
    assert stats.order_count == 3
    assert stats.avg_vlt_days == pytest.approx(4.0)
    assert stats.vlt_std_dev == pytest.approx(math.sqrt(8.0))


def test_zero_lead_times_give_zero_cv_and_few_orders_are_excluded(spark):
    orders = _orders(spark, [("a", T0, T0, None), ("b", T0, T0, None)])
    items = _items(spark, [("a", i, "p", "s", 1.0) for i in range(1, 4)] + [("b", 1, "p", "s", 1.0), ("b", 2, "p", "s", 1.0)])
    stats = v.vendor_lead_time_stats(v.delivery_lead_times(items, orders))
    row = stats.collect()[0]
    assert (row.vlt_std_dev, row.vlt_cv) == (0.0, 0.0)
    assert v.eligible_vendors(stats).count() == 0


def test_active_days_use_calendar_dates(spark):
    orders = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 23, 59)), ("b", dt.datetime(2024, 1, 2, 0, 1))],
        "order_id string, order_purchase_timestamp timestamp_ntz",
    )
    items = _items(spark, [("a", 1, "p", "s", 1.0), ("b", 1, "p", "s", 1.0)])
    row = v.vendor_daily_demand(items, orders).collect()[0]
    assert (row.total_units, row.active_days, row.avg_daily_demand) == (2, 2, 1.0)


def _stats_row(spark, seller, std, demand, mean=1.0):
    stats = spark.createDataFrame(
        [(seller, 3, mean, std, 1.0, std / mean)],
        "seller_id string, order_count long, avg_vlt_days double, vlt_std_dev double, "
        "on_time_rate double, vlt_cv double",
    )
    dem = spark.createDataFrame([(seller, 1, 1, demand)],
                                "seller_id string, total_units long, active_days long, avg_daily_demand double")
    return stats, dem


def test_safety_stock_rounds_half_to_even(spark):
    for demand, expected in ((2.5, 2.0), (3.5, 4.0)):
        stats, dem = _stats_row(spark, "s", 1.0, demand)
        got = v.safety_stock(stats, dem, z=1.0).collect()[0].safety_stock_units
        assert got == expected


def test_max_stock_adds_to_rounded_reorder_point(spark):
    safety = spark.createDataFrame(
        [("s", 3, 2.4, 0.0, 1.0, 0.0, 1, 1, 1.0, 1.0)],
        "seller_id string, order_count long, avg_vlt_days double, vlt_std_dev double, on_time_rate double, "
        "vlt_cv double, total_units long, active_days long, avg_daily_demand double, safety_stock_units double",
    )
    row = v.reorder_points(safety).collect()[0]
    assert (row.reorder_point_units, row.max_stock_level_units) == (3.0, 5.0)


def test_exposure_floor_and_missing_price(spark):
    reorder = spark.createDataFrame(
        [("covered", 5.0, 2.0), ("exposed", 1.0, 3.5), ("unpriced", 0.0, 4.0)],
        "seller_id string, safety_stock_units double, demand_during_lead_time double",
    )
    prices = spark.createDataFrame([("covered", 10.0), ("exposed", 3.0)], "seller_id string, avg_selling_price double")
    got = {r.seller_id: (r.stockout_exposure_usd, r.margin_at_risk_usd)
           for r in v.stockout_exposure(reorder, prices).collect()}
    assert got == {"covered": (0.0, 0.0), "exposed": (7.5, 2.25), "unpriced": (None, None)}


def test_risk_tier_bounds_are_strict(spark):
    cols = [c for c in v.SUMMARY_COLUMNS if c != "risk_tier"]
    base = {c: None for c in cols}
    rows = []
    for sid, on_time, cv in (("m", 0.85, 0.75), ("l", 0.92, 0.5), ("h", 0.84, 0.1)):
        r = dict(base, seller_id=sid, on_time_rate=on_time, vlt_cv=cv)
        rows.append(tuple(r[c] for c in cols))
    schema = ", ".join(
        f"{c} {'string' if c == 'seller_id' else 'bigint' if c in ('order_count', 'total_units', 'active_days') else 'double'}"
        for c in cols
    )
    df = spark.createDataFrame(rows, schema)
    got = {r.seller_id: r.risk_tier for r in v.vendor_risk_tiers(df).collect()}
    assert got == {"m": "Medium Risk", "l": "Low Risk", "h": "High Risk"}


def test_quantiles_are_exact_for_small_sellers(spark):
    rows = [("s", f"o{i}", float(x)) for i, x in enumerate([5, 1, 9, 3, 7, 2, 8, 4, 6, 10])]
    rows += [("few", "o1", 1.0), ("few", "o2", 2.0)]
    lt = spark.createDataFrame(rows, "seller_id string, order_id string, vlt_days double")
    out = v.vendor_lead_time_quantiles(lt).collect()
    assert [r.seller_id for r in out] == ["s"]
    row = out[0]
    rows = rows[:10]
    values = sorted(x for _, _, x in rows)
    n = len(values)
    assert row.item_rows == n
    assert row.vlt_p50_days == values[math.ceil(0.5 * n) - 1]
    assert row.vlt_p90_days == values[math.ceil(0.9 * n) - 1]


def test_quantiles_stay_within_rank_bounds_for_large_sellers(spark):
    n = 5000
    lt = spark.range(n).select(
        F.lit("big").alias("seller_id"),
        F.col("id").cast("string").alias("order_id"),
        ((F.col("id") * 7919) % n).cast("double").alias("vlt_days"),
    )
    row = v.vendor_lead_time_quantiles(lt).collect()[0]
    for q, value in ((0.5, row.vlt_p50_days), (0.9, row.vlt_p90_days)):
        rank = value + 1  # values are 0..n-1, each once
        assert math.floor(q * n - 0.01 * n) <= rank <= math.ceil(q * n + 0.01 * n)


def test_chain_stages_resume_and_name_missing_producer(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    with pytest.raises(MissingStageError, match="vendor_lead_time_job"):
        vendor_chain.vendor_safety_stock_job(spark, src, scratch)
    full = vendor_chain.vendor_risk_summary_job(spark, src, scratch)
    first = sorted(full.collect())
    resumed = vendor_chain.vendor_risk_summary_job(spark, src, scratch)
    assert sorted(resumed.collect()) == first
    lazy = vendor_chain.vendor_risk_summary_frame(spark, src)
    assert lazy.count() == len(first)
    assert set(r.risk_tier for r in first) <= {"High Risk", "Medium Risk", "Low Risk"}


def test_summary_resumes_after_a_missing_later_stage(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    vendor_chain.vendor_lead_time_job(spark, src, scratch)
    vendor_chain.vendor_safety_stock_job(spark, src, scratch)
    resumed = sorted(vendor_chain.vendor_risk_summary_job(spark, src, scratch).collect())
    fresh = sorted(vendor_chain.vendor_risk_summary_job(spark, src).collect())
    assert len(resumed) == len(fresh)
    for a, b in zip(resumed, fresh):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(x, float) else x == y


def test_quantiles_against_brute_force_ranks(spark, data_root):
    src = f"{data_root}/sf0.01"
    lead_times = vendor_chain.delivery_lead_times_report(spark, src)
    got = {r.seller_id: r for r in vendor_chain.vendor_lead_time_quantiles_report(spark, src).collect()}
    values = {}
    for row in lead_times.filter(F.col("seller_id").isNotNull()).select("seller_id", "vlt_days").collect():
        values.setdefault(row.seller_id, []).append(row.vlt_days)
    eligible = {r.seller_id for r in v.eligible_vendors(v.vendor_lead_time_stats(lead_times)).collect()}
    assert set(got) == eligible
    for seller, row in got.items():
        xs = sorted(values[seller])
        n = len(xs)
        assert row.item_rows == n
        for q, value in ((0.5, row.vlt_p50_days), (0.9, row.vlt_p90_days)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and any(lo <= k <= hi for k in ranks), (seller, q, value)
            if n <= 100:
                assert value == xs[math.ceil(q * n) - 1]


def test_stage_reports_round_trip(spark, data_root, scratch):
    import os

    src = f"{data_root}/sf0.001"
    run = os.path.join(scratch, "run")
    summary = vendor_chain.vendor_risk_summary_job(spark, src, run)
    written = vendor_chain.export_vendor_reports(spark, run, os.path.join(scratch, "reports"))
    assert len(written) == 4
    back = spark.read.option("header", True).option("inferSchema", True).csv(written[-1])
    assert back.count() == summary.count()
    top = back.first()
    assert top.stockout_exposure_usd == summary.agg(F.max("stockout_exposure_usd")).collect()[0][0]


def test_totals_agree_with_the_tables_they_sum_up(spark, data_root):
    src = f"{data_root}/sf0.01"
    items, orders = vendor_chain._inputs(spark, src)
    lead_times = v.delivery_lead_times(items, orders)
    stats = v.vendor_lead_time_stats(lead_times)
    summary = vendor_chain.vendor_risk_summary_frame(spark, src)
    totals = vendor_chain.vendor_totals_report(spark, src).first()
    assert totals.lead_time_rows == lead_times.count()
    assert totals.excluded_sellers == stats.filter("order_count < 3").count()
    assert totals.scored_sellers == summary.count()
    assert totals.high_risk_sellers == summary.filter("risk_tier = 'High Risk'").count()
    exposure = summary.agg(F.sum("stockout_exposure_usd")).first()[0]
    assert abs(totals.total_exposure_usd - exposure) < 0.01


def test_safety_stock_at_three_service_levels(spark):
    profile = spark.createDataFrame(
        [("s", 3, 4.0, 10.2, 2.0, 5), ("few", 2, 4.0, 10.2, 2.0, 5), (None, 9, 4.0, 10.2, 2.0, 5)],
        "seller_id string, order_count long, vlt_std_dev double, avg_vlt_days double, avg_daily_demand double, active_days long",
    )
    got = {r.service_level_pct: tuple(r)[2:] for r in v.service_level_stock(profile).collect()}
    assert got == {90: (1.28, 10.0, 30.0), 95: (1.65, 13.0, 33.0), 99: (2.33, 19.0, 39.0)}


def test_exposure_report_has_a_header_and_runs_downwards(spark, data_root, scratch):
    import glob

    got = vendor_chain.vendor_exposure_report_csv(spark, f"{data_root}/sf0.01", scratch)
    summary = spark.read.parquet(f"{scratch}/vendor_risk_summary")
    assert got.drop("line_no").exceptAll(summary).count() == 0
    rows = got.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, summary.count() + 1))
    money = [r.stockout_exposure_usd for r in rows]
    assert money == sorted(money, key=lambda x: (x is None, -(x or 0)))
    for part in glob.glob(f"{scratch}/vendor_exposure_report/part-*"):
        with open(part) as f:
            assert f.readline().strip().split(",") == summary.columns


def test_reports_cover_only_committed_stages(spark, data_root, scratch):
    import os

    run = os.path.join(scratch, "run")
    vendor_chain.vendor_lead_time_job(spark, f"{data_root}/sf0.001", run)
    written = vendor_chain.export_vendor_reports(spark, run, os.path.join(scratch, "reports"))
    assert [os.path.basename(p) for p in written] == ["vendor_lead_time"]

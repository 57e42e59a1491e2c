import datetime as dt

import pytest

from pyspark.sql import functions as F

from chainlens.operators import demand as d
from chainlens.plans import demand_jobs

SALES = (
    "date date, store_id string, product_id string, category string, units_sold long, demand long, "
    "price double, inventory_level long, units_ordered long, promotion long"
)


def _monthly(spark, rows):
    return spark.createDataFrame(
        rows,
        "year_month string, category string, total_units_sold long, total_demand long, avg_price double, "
        "avg_inventory_level double, total_units_ordered long, promo_days long",
    )


def test_moving_average_known_answer(spark):
    rows = [(f"2023-0{i + 1}", "c", 0, dem, 1.0, 1.0, 0, 0) for i, dem in enumerate([62524, 59037, 52905, 52184])]
    got = [r.moving_avg_3mo for r in d.monthly_demand_trend(_monthly(spark, rows)).orderBy("year_month").collect()]
    assert got == [62524.0, 60780.5, 58155.3, 54708.7]


def test_moving_average_counts_rows_not_months(spark):
    rows = [("2023-01", "c", 0, 10, 1.0, 1.0, 0, 0), ("2023-02", "c", 0, 20, 1.0, 1.0, 0, 0),
            ("2023-06", "c", 0, 60, 1.0, 1.0, 0, 0), ("2023-06", None, 0, 5, 1.0, 1.0, 0, 0)]
    got = {(r.year_month, r.category): r.moving_avg_3mo for r in d.monthly_demand_trend(_monthly(spark, rows)).collect()}
    assert got[("2023-06", "c")] == 30.0
    assert got[("2023-06", None)] == 5.0


def test_unmet_demand_edges(spark):
    day = dt.date(2023, 1, 1)
    rows = [(day, "s", "p1", "zero", 0, 0, 1.0, 1, 1, 1),
            (day, "s", "p2", "over", 12, 10, 1.0, 1, 1, None),
            (day, "s", "p3", "Over ", 1, 1, 1.0, 1, 1, 0)]
    got = {r.category: r for r in d.category_unmet_demand(spark.createDataFrame(rows, SALES)).collect()}
    assert got["zero"].unmet_demand_pct is None and got["zero"].promo_days == 1
    assert got["over"].unmet_demand == -2 and got["over"].unmet_demand_pct == -20.0
    assert got["over"].promo_days == 0
    assert set(got) == {"zero", "over", "Over "}


def test_kpis_are_ratio_of_sums(spark):
    summary = spark.createDataFrame([("a", 7928104, 6750876)], "category string, total_demand long, total_units_sold long")
    assert d.demand_kpis(summary).collect()[0].unmet_demand_pct == 14.85


def test_selection_sums_categories(spark):
    trend = spark.createDataFrame(
        [("2023-01", "a", 10, 10.0), ("2023-01", "b", 5, 4.5), ("2023-01", None, 1, 1.0)],
        "year_month string, category string, total_demand long, moving_avg_3mo double",
    )
    assert d.demand_vs_trend(trend, ["a", "b"]).collect()[0][1:] == (15, 14.5)
    assert d.demand_vs_trend(trend, [None]).collect()[0][1:] == (1, 1.0)
    assert d.demand_vs_trend(trend).collect()[0][1:] == (16, 15.5)


def test_jobs_register_views(spark, data_root, scratch):
    demand_jobs.monthly_category_demand_job(spark, f"{data_root}/sf0.001", scratch)
    demand_jobs.monthly_demand_trend_job(spark, f"{data_root}/sf0.001", scratch)
    n = spark.sql("SELECT count(*) FROM monthly_demand_trend").collect()[0][0]
    assert n == spark.sql("SELECT count(*) FROM monthly_category_demand").collect()[0][0] > 0


def test_duplicates_count_once(spark):
    day = dt.date(2023, 1, 1)
    row = (day, "s", "p", "c", 1, 2, 3.0, 4, 5, 1)
    out = d.monthly_category_demand(d.distinct_daily_demand(spark.createDataFrame([row, row], SALES))).collect()[0]
    assert (out.total_demand, out.promo_days) == (2, 1)
    assert out.avg_price == pytest.approx(3.0)


def test_forecast_beats_the_moving_average_and_ignores_the_backtest_months(spark, data_root):
    from chainlens.sources.tables import read_source

    daily = read_source(spark, f"{data_root}/sf0.01", "store_demand_daily")
    rows = d.store_demand_forecast(daily).collect()
    assert len(rows) == 6 * daily.select("store_id", "product_id").distinct().count()
    back = [r for r in rows if r.forecast_set == "backtest" and r.total_demand is not None]
    missed = sum(abs(r.forecast_demand - r.total_demand) for r in back)
    assert missed <= 0.5 * sum(abs(r.baseline_demand - r.total_demand) for r in back)
    changed = daily.withColumn("demand", F.when(F.col("date") >= "2024-10-01", 7 * F.col("demand")).otherwise(F.col("demand")))
    again = {(r.store_id, r.product_id, r.year_month): r for r in d.store_demand_forecast(changed.union(changed.limit(50))).collect()}
    for r in back:
        assert abs(again[r.store_id, r.product_id, r.year_month].forecast_demand - r.forecast_demand) < 1e-6


def test_forecast_of_a_new_product_is_its_recent_mean(spark):
    import datetime as dt

    rows = [(dt.date(2024, m, 1), "s", "p", q) for m, q in ((8, 1), (9, 4), (10, 6), (11, 8), (12, 10))]
    daily = spark.createDataFrame(rows, "date date, store_id string, product_id string, demand long")
    got = {r.year_month: (r.total_demand, r.baseline_demand, r.forecast_demand) for r in d.store_demand_forecast(daily).collect()}
    assert got["2024-10"] == (6, 2.5, 2.5) and got["2025-01"] == (None, 8.0, 8.0) and len(got) == 6

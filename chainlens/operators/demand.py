"""Demand trend and unmet demand from the daily store demand panel.

The panel has one row per (date, store, product).  Identical repeated rows
are removed once, up front; rows that arrive late count like any other.
Categories are grouped by their exact stored text, and a NULL category is
a group of its own.

Scale notes: every result here is an aggregate keyed by (month, category)
or category, so the partial (map-side) aggregation shrinks the panel to a
few rows per task before the single shuffle.  The moving average runs over
that monthly table, which has one row per category and month whatever the
panel size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.checks import require_columns
from chainlens.functions.frames import with_totals
from chainlens.functions.numeric import (
    count_where,
    exact_mean,
    exact_sum,
    ratio,
    round_half_up,
)

# Columns the demand jobs read.  (date, store_id, product_id) is the panel key:
# rows equal on it are copies, so deduplicating this projection is exact.
DAILY_DEMAND_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "category",
    "units_sold",
    "demand",
    "price",
    "inventory_level",
    "units_ordered",
    "promotion",
)


def distinct_daily_demand(sales: DataFrame) -> DataFrame:
    """The panel projected to the demand columns, identical repeats removed."""
    require_columns(sales, DAILY_DEMAND_COLUMNS, "distinct_daily_demand")
    return sales.select(*DAILY_DEMAND_COLUMNS).distinct()


def monthly_category_demand(sales: DataFrame) -> DataFrame:
    """Per (year_month, category): sold, demand, mean price and inventory,
    units ordered and promotion rows.  Means are unrounded.

    ``promo_days`` counts rows with promotion = 1, not distinct days.
    """
    return sales.groupBy(
        F.date_format("date", "yyyy-MM").alias("year_month"), F.col("category")
    ).agg(
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("demand").alias("total_demand"),
        exact_mean("price").alias("avg_price"),
        F.avg("inventory_level").alias("avg_inventory_level"),
        F.sum("units_ordered").alias("total_units_ordered"),
        count_where(F.col("promotion") == 1).alias("promo_days"),
    )


def category_unmet_demand(sales: DataFrame) -> DataFrame:
    """Per category: totals, unmet demand (not clipped at zero) and its
    percentage of demand, with rounded mean inventory and price."""
    agg = sales.groupBy("category").agg(
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("demand").alias("total_demand"),
        F.avg("inventory_level").alias("_avg_inventory"),
        exact_mean("price").alias("_avg_price"),
        F.sum("units_ordered").alias("total_units_ordered"),
        count_where(F.col("promotion") == 1).alias("promo_days"),
        F.count(F.lit(1)).alias("record_count"),
    )
    unmet = F.col("total_demand") - F.col("total_units_sold")
    return agg.select(
        "category",
        "total_units_sold",
        "total_demand",
        unmet.alias("unmet_demand"),
        round_half_up(ratio(unmet * 100, F.col("total_demand")), 2).alias(
            "unmet_demand_pct"
        ),
        round_half_up("_avg_inventory", 1).alias("avg_inventory_level"),
        round_half_up("_avg_price", 2).alias("avg_price"),
        "total_units_ordered",
        "promo_days",
        "record_count",
    )


def monthly_demand_trend(monthly: DataFrame, periods: int = 3) -> DataFrame:
    """Adds ``moving_avg_3mo``: mean demand over this and the previous
    ``periods - 1`` month rows of the category (rows present, not calendar
    months), rounded to one decimal."""
    w = (
        Window.partitionBy("category")
        .orderBy("year_month")
        .rowsBetween(-(periods - 1), Window.currentRow)
    )
    return monthly.select(
        "year_month",
        "category",
        "total_units_sold",
        "total_demand",
        round_half_up(F.avg("total_demand").over(w), 1).alias("moving_avg_3mo"),
        "avg_price",
        "avg_inventory_level",
        "promo_days",
    )


def demand_kpis(summary: DataFrame) -> DataFrame:
    """One row: categories, total demand and sold, and the overall unmet
    percentage as a ratio of sums (not a mean of category percentages)."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("category_count"),
        F.coalesce(F.sum("total_demand"), F.lit(0)).alias("total_demand"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).alias("total_units_sold"),
    )
    return agg.select(
        "category_count",
        "total_demand",
        "total_units_sold",
        round_half_up(
            ratio((F.col("total_demand") - F.col("total_units_sold")) * 100, "total_demand"),
            2,
        ).alias("unmet_demand_pct"),
    )


def category_filter(column: str, categories: Iterable[str | None] | None):
    """Exact-text membership that can also select the NULL category."""
    if categories is None:
        return F.lit(True)
    cats = list(categories)
    named = [c for c in cats if c is not None]
    cond = F.col(column).isin(named) if named else F.lit(False)
    if any(c is None for c in cats):
        cond = cond | F.col(column).isNull()
    return cond


def demand_vs_trend(
    trend: DataFrame, categories: Iterable[str | None] | None = None
) -> DataFrame:
    """Actual demand against its moving average per month, summed over the
    chosen categories (every category, NULL included, by default)."""
    return (
        trend.filter(category_filter("category", categories))
        .groupBy("year_month")
        .agg(
            F.sum("total_demand").alias("actual_demand"),
            exact_sum("moving_avg_3mo").alias("trend_demand"),
        )
    )


FORECAST_MONTHS = 3
GROWTH_MONTHS = 6


def store_demand_forecast(daily: DataFrame) -> DataFrame:
    """Monthly demand of every (store, product): a backtest of the latest
    three months and a forecast of the next three.

    A month's forecast is the daily demand around the same month a year
    earlier, times how the pair's last six months compare with those of a
    year before, times the days that the pair usually has rows for.  Without
    a year of history it is the mean of the latest three months, and 0
    without any.  A backtest month only uses dates before all of them.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    rows = daily.select("date", "store_id", "product_id", "demand").distinct().withColumn("month", month)
    monthly = rows.groupBy("store_id", "product_id", "month").agg(
        F.sum("demand").alias("total"), F.countDistinct("date").alias("days")
    )
    history = monthly.groupBy("store_id", "product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("total", "days")))).alias("h")
    )
    latest = rows.agg(F.max("month").alias("latest"))
    steps = F.explode(F.sequence(F.lit(1 - FORECAST_MONTHS), F.lit(FORECAST_MONTHS)))
    pairs = with_totals(history, latest).select("*", steps.alias("step")).filter(F.col("latest").isNotNull())
    future = F.col("step") > 0
    target = F.col("latest") + F.col("step")
    known = F.col("latest") - F.when(future, 0).otherwise(FORECAST_MONTHS)
    pairs = pairs.select(
        "store_id", "product_id", "h", target.alias("target"), known.alias("known"), future.alias("future"),
        F.map_filter("h", lambda m, _: m <= known).alias("past"),
    )

    def rate(first: Column, last: Column) -> Column:
        """Mean daily demand of the known months from ``first`` to ``last``."""
        months = F.map_values(F.map_filter("past", lambda m, _: m.between(first, last)))
        total = F.aggregate(months, F.lit(0.0), lambda a, x: a + F.coalesce(x["total"], F.lit(0)))
        return ratio(total, F.aggregate(months, F.lit(0), lambda a, x: a + x["days"].cast("int")))

    target, known = F.col("target"), F.col("known")
    growth = ratio(rate(known - (GROWTH_MONTHS - 1), known), rate(known - (GROWTH_MONTHS + 11), known - 12))
    growth = F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(0.5)), F.lit(2.0))
    first_day = F.make_date(F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1))
    recorded = F.aggregate(F.map_values("past"), F.lit(0), lambda a, x: a + x["days"].cast("int"))
    days = F.day(F.last_day(first_day)) * F.least(ratio(recorded, F.size("past") * 30.4375), F.lit(1.0))
    latest_three = F.slice(F.sort_array(F.map_keys("past"), False), 1, 3)
    totals = F.transform(latest_three, lambda m: F.coalesce(F.try_element_at("past", m)["total"], F.lit(0)).cast("double"))
    baseline = ratio(F.aggregate(totals, F.lit(0.0), lambda a, x: a + x), F.size(totals))
    seasonal = rate(target - 13, target - 11) * growth * days
    return pairs.select(
        "store_id",
        "product_id",
        F.date_format(first_day, "yyyy-MM").alias("year_month"),
        F.when(F.col("future"), "future").otherwise("backtest").alias("forecast_set"),
        F.try_element_at("h", target)["total"].alias("total_demand"),
        baseline.alias("baseline_demand"),
        F.greatest(F.coalesce(seasonal, baseline, F.lit(0.0)), F.lit(0.0)).alias("forecast_demand"),
    )


# Reference SQL (DuckDB) over tables registered under their source names.
# Half-away rounding of a double is done through a decimal, as SQL ROUND does.

MONTHLY_CATEGORY_DEMAND_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_demand_daily)
SELECT strftime(date, '%Y-%m') AS year_month, category,
       sum(units_sold)::BIGINT AS total_units_sold,
       sum(demand)::BIGINT AS total_demand,
       avg(price) AS avg_price,
       avg(inventory_level) AS avg_inventory_level,
       sum(units_ordered)::BIGINT AS total_units_ordered,
       count(*) FILTER (WHERE promotion = 1)::BIGINT AS promo_days
FROM s GROUP BY 1, 2
"""

CATEGORY_UNMET_DEMAND_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_demand_daily),
g AS (
  SELECT category, sum(units_sold)::BIGINT AS total_units_sold,
         sum(demand)::BIGINT AS total_demand, avg(inventory_level) AS ai,
         avg(price) AS ap, sum(units_ordered)::BIGINT AS total_units_ordered,
         count(*) FILTER (WHERE promotion = 1)::BIGINT AS promo_days,
         count(*)::BIGINT AS record_count
  FROM s GROUP BY category)
SELECT category, total_units_sold, total_demand,
       (total_demand - total_units_sold)::BIGINT AS unmet_demand,
       round(((total_demand - total_units_sold) * 100.0 / nullif(total_demand, 0))::DECIMAL(38,10), 2)::DOUBLE AS unmet_demand_pct,
       round(ai::DECIMAL(38,10), 1)::DOUBLE AS avg_inventory_level,
       round(ap::DECIMAL(38,10), 2)::DOUBLE AS avg_price,
       total_units_ordered, promo_days, record_count
FROM g
"""

MONTHLY_DEMAND_TREND_SQL = """
WITH m AS (""" + MONTHLY_CATEGORY_DEMAND_SQL + """)
SELECT year_month, category, total_units_sold, total_demand,
       round((avg(total_demand) OVER (PARTITION BY category ORDER BY year_month
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::DECIMAL(38,10), 1)::DOUBLE AS moving_avg_3mo,
       avg_price, avg_inventory_level, promo_days
FROM m
"""

DEMAND_KPIS_SQL = """
WITH c AS (""" + CATEGORY_UNMET_DEMAND_SQL + """)
SELECT count(*)::BIGINT AS category_count,
       coalesce(sum(total_demand), 0)::BIGINT AS total_demand,
       coalesce(sum(total_units_sold), 0)::BIGINT AS total_units_sold,
       round(((sum(total_demand) - sum(total_units_sold)) * 100.0 / nullif(sum(total_demand), 0))::DECIMAL(38,10), 2)::DOUBLE AS unmet_demand_pct
FROM c
"""

DEMAND_VS_TREND_SQL = """
WITH t AS (""" + MONTHLY_DEMAND_TREND_SQL + """)
SELECT year_month, sum(total_demand)::BIGINT AS actual_demand,
       sum(moving_avg_3mo) AS trend_demand
FROM t GROUP BY year_month
"""

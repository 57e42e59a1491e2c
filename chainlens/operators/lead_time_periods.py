"""Median and 90th-percentile lead time for any range of purchase dates.

Raw lead times are read once and reduced to a summary per seller and purchase
date: all values of a day with few deliveries, and evenly spaced ones with
their weights for a busy day.  Summaries of any days can be put together, so a
range is answered from them alone, and asking for further ranges changes
nothing.

Scale notes: a day's values are ranked by a global numbering, not gathered, so
a seller with a large share of all deliveries is spread over many tasks.  What
a range puts together is at most ``DAY_VALUES`` rows for each of its days and
sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows

#: Values kept of one seller's day.  A rank is then off by at most 1 % of the range's rows.
DAY_VALUES = 200
SUMMARY = "seller_id string, purchase_date date, vlt_days double, item_rows bigint"


def daily_lead_times(lead_times: DataFrame, day_values: int = DAY_VALUES) -> DataFrame:
    """Per seller and purchase date up to ``day_values`` lead times, each standing for item_rows rows.

    A day's sorted rows are cut into ``day_values`` runs of equal length, and
    the middle row of each stands for its run; a day with fewer rows keeps all.
    Rows without a seller are summarised like any other.
    """
    rows = lead_times.select("seller_id", F.to_date("order_purchase_timestamp").alias("purchase_date"), "vlt_days", "order_id", "order_item_id")
    day = ["seller_id", "purchase_date"]
    placed = number_rows(rows, [F.col(c) for c in (*day, "vlt_days", "order_id", "order_item_id")], "_place")
    days = placed.groupBy(*day).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    same_day = F.col("d.seller_id").eqNullSafe(F.col("p.seller_id")) & (F.col("d.purchase_date") == F.col("p.purchase_date"))
    placed = placed.alias("p").join(days.alias("d"), same_day).select("p.*", "_n", (F.col("_place") - F.col("_first")).alias("_rank"))
    runs = F.least("_n", F.lit(day_values))
    run = F.floor(F.col("_rank") * runs / F.col("_n"))
    # Run k holds the ranks from ceil(k n / runs) up to the next run's first.
    start, stop = F.ceil(run * F.col("_n") / runs), F.ceil((run + 1) * F.col("_n") / runs)
    middle = F.floor((start + stop - 1) / 2)
    return placed.filter(F.col("_rank") == middle).select(*day, "vlt_days", (stop - start).alias("item_rows"))


def calendar_quarters(daily: DataFrame) -> DataFrame:
    """For each calendar month with or between purchases, the three months that end with it: range_start, range_end."""
    span = daily.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).filter("first is not null")
    month = F.explode(F.expr("sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month)"))
    return span.select(month.alias("month")).select(
        F.add_months("month", -2).alias("range_start"), F.last_day("month").alias("range_end")
    )


def lead_time_periods(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows, median and 90th percentile of each seller in each range (range_start, range_end, both included).

    Exact for sellers whose days in the range were all kept whole; beyond that
    the value is one of the rows' and its rank is off by at most 1 %.  Sellers
    without rows in a range, and rows without a seller, are left out.
    """
    dates = ranges.distinct().withColumn("purchase_date", F.explode(F.expr("sequence(range_start, range_end, interval 1 day)")))
    group = ["range_start", "range_end", "seller_id"]
    values = daily.filter("seller_id is not null").join(dates, "purchase_date").groupBy(*group, "vlt_days").agg(
        F.sum("item_rows").alias("item_rows")
    )
    whole = Window.partitionBy(*group)
    until = whole.orderBy("vlt_days").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_until", F.sum("item_rows").over(until)).withColumn("_n", F.sum("item_rows").over(whole))

    def quantile(tenths: int) -> F.Column:
        return F.min(F.when(F.col("_until") * 10 >= F.col("_n") * tenths, F.col("vlt_days")))

    return values.groupBy(*group).agg(
        F.sum("item_rows").alias("item_rows"), quantile(5).alias("vlt_p50_days"), quantile(9).alias("vlt_p90_days")
    )

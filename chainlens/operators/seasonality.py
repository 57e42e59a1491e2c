"""Monthly demand split into trend, yearly season and rest.

Every step takes medians, so single odd days or months hardly move trend and
season; they stay in the rest.  A month's level is the median of its days.  The
yearly growth comes from months a year or more apart, which share their season;
less that growth, what a calendar month usually has above the others is its
season.  The trend is the smoothed level without its season.

Scale notes: the panel is first added up per category and day.  Everything
after that has one row for each day or month of a category, whatever the
number of stores and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.numeric import ratio

#: Months on either side that the trend is smoothed over; fewer near the ends, the same number on both sides.
SMOOTHED_MONTHS = 6


def monthly_levels(sales: DataFrame) -> DataFrame:
    """Per category and month: month (a running number), daily_demand (the mean
    of the days with rows) and level (their median)."""
    daily = sales.groupBy("category", "date").agg(F.sum("demand").alias("_demand"))
    return daily.groupBy("category", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.max(F.year("date") * 12 + F.month("date") - 1).alias("month"),
        ratio(F.sum("_demand"), F.count("*")).alias("daily_demand"),
        F.median(F.coalesce("_demand", F.lit(0))).alias("level"),
    )


def yearly_season(levels: DataFrame) -> DataFrame:
    """Per category and calendar month (0 to 11) the season, which adds up to 0.

    Categories in which a calendar month has rows in fewer than two years have none.
    """
    calendar = (F.col("month") % 12).alias("calendar")
    same = Window.partitionBy("category", F.col("month") % 12).orderBy("month")
    growth = (F.col("level") - F.lag("level").over(same)) / (F.col("month") - F.lag("month").over(same))
    slopes = levels.select("category", growth.alias("_growth")).groupBy("category").agg(F.median("_growth").alias("_growth"))
    level = F.col("level") - F.col("_growth") * F.col("month")
    same_category = F.col("l.category").eqNullSafe(F.col("s.category"))
    usual = (
        levels.alias("l").join(slopes.alias("s"), same_category).select("l.category", calendar, level.alias("_level"))
        .groupBy("category", "calendar").agg(F.median("_level").alias("_usual"), F.count("*").alias("_years"))
    )
    whole = Window.partitionBy("category")
    complete = (F.count("*").over(whole) == 12) & (F.min("_years").over(whole) >= 2)
    season = F.when(complete, F.col("_usual") - F.avg("_usual").over(whole)).otherwise(0.0)
    return usual.select("category", "calendar", season.alias("seasonal_demand"))


def demand_seasonality(sales: DataFrame, smoothed: int = SMOOTHED_MONTHS) -> DataFrame:
    """Per category and month: daily_demand and its trend, season and rest, which add up to it.

    ``sales`` has distinct rows with category, date and demand.  A NULL category
    is a series of its own, and a NULL demand counts as none.
    """
    levels = monthly_levels(sales)
    season = yearly_season(levels)
    same = F.col("l.category").eqNullSafe(F.col("s.category")) & (F.col("l.month") % 12 == F.col("s.calendar"))
    months = levels.alias("l").join(season.alias("s"), same).select("l.*", "seasonal_demand")
    month = F.struct("month", "year_month", "daily_demand", "seasonal_demand", (F.col("level") - F.col("seasonal_demand")).alias("plain"))
    series = months.groupBy("category").agg(F.array_sort(F.collect_list(month)).alias("series"))

    def trend(row: F.Column, place: F.Column) -> F.Column:
        reach = F.least(F.lit(smoothed), place, F.size("series") - 1 - place)
        near = F.slice("series", place - reach + 1, 2 * reach + 1)
        total = F.aggregate(near, F.lit(0.0), lambda sum_, one: sum_ + one["plain"])
        return F.struct(row.alias("row"), (total / (2 * reach + 1)).alias("trend_demand"))

    split = series.select("category", F.explode(F.transform("series", trend)).alias("_month")).select(
        "category", "_month.row.*", "_month.trend_demand"
    )
    rest = F.col("daily_demand") - F.col("trend_demand") - F.col("seasonal_demand")
    return split.select("category", "year_month", "daily_demand", "trend_demand", "seasonal_demand", rest.alias("rest_demand"))

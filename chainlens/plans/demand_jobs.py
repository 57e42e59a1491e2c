"""Demand jobs: daily store panel -> monthly and category tables.

Each job reads the panel with its declared schema, writes its table into
``out_dir`` (replacing an earlier one), registers it as a temp view for
ad-hoc SQL and returns the written table.  With no ``out_dir`` a fresh run
folder is taken under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import demand as d
from chainlens.operators.seasonality import demand_seasonality
from chainlens.sources.stages import (
    new_run_dir,
    read_stage,
    stage_exists,
    write_stage,
)
from chainlens.sources.tables import read_source

MONTHLY_VIEW = "monthly_category_demand"
CATEGORY_VIEW = "category_demand_summary"
TREND_VIEW = "monthly_demand_trend"


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return d.distinct_daily_demand(
        read_source(spark, source_dir, "store_demand_daily", d.DAILY_DEMAND_COLUMNS)
    )


def _publish(spark: SparkSession, df: DataFrame, path: str, job: str, view: str) -> DataFrame:
    write_stage(df, path)
    out = read_stage(spark, path, job)
    out.createOrReplaceTempView(view)
    return out


def monthly_category_demand_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monthly demand per category, written to ``<out_dir>/monthly_category_demand``."""
    out_dir = out_dir or new_run_dir(spark, "monthly_category_demand")
    monthly = d.monthly_category_demand(_daily(spark, source_dir))
    return _publish(
        spark, monthly, f"{out_dir}/monthly_category_demand",
        "monthly_category_demand_job", MONTHLY_VIEW,
    )


def category_unmet_demand_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Category demand summary, written to ``<out_dir>/category_demand_summary``."""
    out_dir = out_dir or new_run_dir(spark, "category_unmet_demand")
    summary = d.category_unmet_demand(_daily(spark, source_dir))
    return _publish(
        spark, summary, f"{out_dir}/category_demand_summary",
        "category_unmet_demand_job", CATEGORY_VIEW,
    )


def monthly_demand_trend_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monthly demand with its moving average, written to
    ``<out_dir>/monthly_demand_trend``.  Reuses a committed monthly table in
    ``out_dir`` when there is one."""
    out_dir = out_dir or new_run_dir(spark, "monthly_demand_trend")
    monthly_path = f"{out_dir}/monthly_category_demand"
    if stage_exists(spark, monthly_path):
        monthly = read_stage(spark, monthly_path, "monthly_category_demand_job")
    else:
        monthly = d.monthly_category_demand(_daily(spark, source_dir))
    trend = d.monthly_demand_trend(monthly)
    return _publish(
        spark, trend, f"{out_dir}/monthly_demand_trend",
        "monthly_demand_trend_job", TREND_VIEW,
    )


def demand_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline demand figures over the category summary."""
    return d.demand_kpis(d.category_unmet_demand(_daily(spark, source_dir)))


def demand_vs_trend_report(
    spark: SparkSession,
    source_dir: str,
    categories: Iterable[str | None] | None = None,
) -> DataFrame:
    """Actual demand against the moving average for chosen categories."""
    trend = d.monthly_demand_trend(d.monthly_category_demand(_daily(spark, source_dir)))
    return d.demand_vs_trend(trend, categories)


def store_demand_forecast_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes and returns the monthly demand forecast per store and product."""
    path = f"{out_dir or new_run_dir(spark, 'demand')}/store_demand_forecast"
    write_stage(d.store_demand_forecast(read_source(spark, source_dir, "store_demand_daily")), path)
    return read_stage(spark, path, "store_demand_forecast_job")


def demand_seasonality_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns each category's monthly demand as trend, yearly season and rest."""
    path = f"{out_dir or new_run_dir(spark, 'demand')}/demand_seasonality"
    write_stage(demand_seasonality(_daily(spark, source_dir)), path)
    return read_stage(spark, path, "demand_seasonality_job")

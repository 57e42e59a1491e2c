"""Vendor risk jobs: raw orders and items -> staged per-seller tables.

Stages, in order, each a Parquet table under ``out_dir``:

====================  =========================  ==========================
stage folder          written by                 needs
====================  =========================  ==========================
vendor_profile        vendor_lead_time_job       source tables
vendor_lead_time      vendor_lead_time_job       vendor_profile
vendor_safety_stock   vendor_safety_stock_job    vendor_lead_time
vendor_reorder_point  vendor_reorder_point_job   vendor_safety_stock
vendor_risk_summary   vendor_risk_summary_job    vendor_reorder_point
====================  =========================  ==========================

A stage job given an ``out_dir`` reuses the committed upstream stage there
and fails, naming the upstream job, when it is missing.  Given no
``out_dir``, a job takes a fresh run folder and runs its upstream stages
first.  The profile holds everything the later stages need per seller, so the
item table is read and joined once.  ``vendor_risk_summary_job`` resumes: it
runs only the stages that are not yet committed, so a run stopped half-way
finishes with identical results; a folder whose stages are complete keeps
its results even if the sources have changed since.

The report functions (``*_report``) compose the same operators lazily,
without writing stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows
from chainlens.operators import lead_time_periods as periods
from chainlens.operators import vendors as v
from chainlens.sources.stages import (
    new_run_dir,
    read_stage,
    stage_exists,
    write_stage,
)
from chainlens.sources.tables import read_source

PROFILE = "vendor_profile"
LEAD_TIME = "vendor_lead_time"
SAFETY = "vendor_safety_stock"
REORDER = "vendor_reorder_point"
SUMMARY = "vendor_risk_summary"
DAILY = "daily_lead_times"


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    items = v.distinct_items(read_source(spark, source_dir, "order_items", v.ITEM_COLUMNS))
    orders = v.distinct_order_times(
        read_source(spark, source_dir, "shop_orders", v.ORDER_TIME_COLUMNS)
    )
    return items, orders


def _stage(out_dir: str, name: str) -> str:
    return f"{out_dir}/{name}"


def _profile_stage(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The per-seller profile, written on first use."""
    path = _stage(out_dir, PROFILE)
    if not stage_exists(spark, path):
        write_stage(_profile(spark, source_dir), path)
    return read_stage(spark, path, "vendor_lead_time_job")


def vendor_lead_time_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Per-seller lead-time statistics of eligible sellers."""
    out_dir = out_dir or new_run_dir(spark, "vendor_chain")
    profile = _profile_stage(spark, source_dir, out_dir).filter(F.col("seller_id").isNotNull())
    write_stage(v.eligible_vendors(profile).select(*v.STATS_COLUMNS), _stage(out_dir, LEAD_TIME))
    return read_stage(spark, _stage(out_dir, LEAD_TIME), "vendor_lead_time_job")


def vendor_safety_stock_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adds unit demand rate and safety stock (z = 1.65) to the lead-time stage."""
    if out_dir is None:
        out_dir = new_run_dir(spark, "vendor_chain")
        vendor_lead_time_job(spark, source_dir, out_dir)
    stats = read_stage(spark, _stage(out_dir, LEAD_TIME), "vendor_lead_time_job")
    profile = _profile_stage(spark, source_dir, out_dir)
    demand = profile.select("seller_id", "total_units", "active_days", "avg_daily_demand")
    write_stage(v.safety_stock(stats, demand), _stage(out_dir, SAFETY))
    return read_stage(spark, _stage(out_dir, SAFETY), "vendor_safety_stock_job")


def vendor_reorder_point_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adds demand during lead time, reorder point and maximum stock level."""
    if out_dir is None:
        out_dir = new_run_dir(spark, "vendor_chain")
        vendor_lead_time_job(spark, source_dir, out_dir)
        vendor_safety_stock_job(spark, source_dir, out_dir)
    safety = read_stage(spark, _stage(out_dir, SAFETY), "vendor_safety_stock_job")
    write_stage(v.reorder_points(safety), _stage(out_dir, REORDER))
    return read_stage(spark, _stage(out_dir, REORDER), "vendor_reorder_point_job")


def vendor_risk_summary_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The whole vendor chain, resuming from the last committed stage."""
    out_dir = out_dir or new_run_dir(spark, "vendor_chain")
    steps = (
        (LEAD_TIME, vendor_lead_time_job),
        (SAFETY, vendor_safety_stock_job),
        (REORDER, vendor_reorder_point_job),
    )
    for stage, job in steps:
        if not stage_exists(spark, _stage(out_dir, stage)):
            job(spark, source_dir, out_dir)
    summary_path = _stage(out_dir, SUMMARY)
    if not stage_exists(spark, summary_path):
        reorder = read_stage(spark, _stage(out_dir, REORDER), "vendor_reorder_point_job")
        prices = _profile_stage(spark, source_dir, out_dir).select("seller_id", "avg_selling_price")
        summary = v.vendor_risk_tiers(v.stockout_exposure(reorder, prices))
        write_stage(summary, summary_path)
    return read_stage(spark, summary_path, "vendor_risk_summary_job")


# Reports composed lazily over the source tables.


def delivery_lead_times_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-level lead times and on-time flags of delivered units."""
    items, orders = _inputs(spark, source_dir)
    return v.delivery_lead_times(items, orders)


def _profile(spark: SparkSession, source_dir: str) -> DataFrame:
    items, orders = _inputs(spark, source_dir)
    return v.vendor_profile(items, orders)


def vendor_risk_summary_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor risk summary as one lazy plan (no stage tables)."""
    return v.summary_from_profile(_profile(spark, source_dir))


def top_vendors_by_exposure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest stock-out exposure."""
    return v.top_vendors_by_exposure(vendor_risk_summary_frame(spark, source_dir))


def top_vendors_by_reorder_point_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sellers with the highest reorder points."""
    return v.top_vendors_by_reorder_point(vendor_risk_summary_frame(spark, source_dir))


def vendor_totals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row run summary of the vendor chain."""
    return v.vendor_totals(_profile(spark, source_dir))


def safety_stock_by_service_level_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safety stock and reorder point per seller at 90, 95 and 99% service."""
    return v.service_level_stock(_profile(spark, source_dir))


def vendor_exposure_report_csv(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes the risk summary as a headered CSV report, highest exposure
    first, and returns it read back with each line's number.

    The report replaces an earlier one in ``out_dir``.  Its lines run on
    through its part files in the order of their names.
    """
    out_dir = out_dir or new_run_dir(spark, "vendor_chain")
    summary = vendor_risk_summary_job(spark, source_dir, out_dir)
    path = f"{out_dir}/vendor_exposure_report"
    ordered = summary.orderBy(F.col("stockout_exposure_usd").desc_nulls_last(), "seller_id")
    ordered.write.mode("overwrite").option("header", True).csv(path)
    lines = spark.read.schema(summary.schema).option("header", True).csv(path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    order = [F.col(c).asc() for c in ("_file", "_block", "_line")]
    numbered = number_rows(lines, order, "line_no").drop("_file", "_block", "_line")
    return numbered


def vendor_segment_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline vendor figures per risk tier."""
    return v.vendor_segment_kpis(vendor_risk_summary_frame(spark, source_dir))


def exposure_by_state_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-out exposure summed by seller state."""
    sellers = read_source(spark, source_dir, "sellers", ["seller_id", "seller_state"])
    return v.exposure_by_state(vendor_risk_summary_frame(spark, source_dir), sellers)


def vendor_risk_quadrant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller points for the variability-versus-volume chart."""
    return v.vendor_risk_quadrant(vendor_risk_summary_frame(spark, source_dir))


def vendor_daily_demand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller units, active calendar days and units per day."""
    items, orders = _inputs(spark, source_dir)
    return v.vendor_daily_demand(items, orders)


def vendor_selling_price_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller mean item price over every item row."""
    items, _ = _inputs(spark, source_dir)
    return v.vendor_selling_price(items)


# Stage tables exported as headered CSV reports, each in its own order.
REPORT_ORDER = {
    LEAD_TIME: ("order_count", "seller_id"),
    SAFETY: ("safety_stock_units", "seller_id"),
    REORDER: ("reorder_point_units", "seller_id"),
    SUMMARY: ("stockout_exposure_usd", "seller_id"),
}


def export_vendor_reports(spark: SparkSession, out_dir: str, report_dir: str) -> list[str]:
    """Writes every committed vendor stage of ``out_dir`` as a CSV report
    under ``report_dir`` (largest first on the stage's measure, ties by
    seller) and returns the report folders written."""
    written = []
    for stage, (measure, key) in REPORT_ORDER.items():
        path = _stage(out_dir, stage)
        if not stage_exists(spark, path):
            continue
        target = f"{report_dir}/{stage}"
        table = spark.read.parquet(path)
        table.orderBy(F.col(measure).desc_nulls_last(), F.col(key)).write.mode(
            "overwrite"
        ).option("header", True).csv(target)
        written.append(target)
    return written


def seller_monthly_lead_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lead time and on-time rate per seller."""
    return v.seller_monthly_lead_time(delivery_lead_times_report(spark, source_dir))


def category_lead_time_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time statistics per product category."""
    catalog = read_source(spark, source_dir, "product_catalog", ["product_id", "product_category_name"])
    return v.category_lead_time_risk(delivery_lead_times_report(spark, source_dir), catalog)


def vendor_lead_time_quantiles_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile lead time per eligible seller."""
    return v.vendor_lead_time_quantiles(delivery_lead_times_report(spark, source_dir))


def vendor_lead_time_periods_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, ranges: DataFrame | None = None
) -> DataFrame:
    """Median and 90th-percentile lead time per seller for ``ranges`` of purchase dates.

    The daily summaries are written once to ``out_dir`` and answer every later
    call there.  By default the ranges are the three months up to each month.
    """
    path = _stage(out_dir or new_run_dir(spark, "lead-times"), DAILY)
    if not stage_exists(spark, path):
        items, orders = _inputs(spark, source_dir)
        write_stage(periods.daily_lead_times(v.delivery_lead_times(items, orders)), path)
    daily = spark.read.schema(periods.SUMMARY).parquet(path)
    return periods.lead_time_periods(daily, ranges if ranges is not None else periods.calendar_quarters(daily))

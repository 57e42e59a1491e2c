"""Data-quality job over the marketplace order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators.quality import order_data_quality_report
from chainlens.sources.stages import new_run_dir, read_stage, write_stage
from chainlens.sources.tables import read_source

REPORT = "order_data_quality_report"


def order_data_quality_report_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Counts rule violations in the four order tables and writes the
    report to ``<out_dir>/order_data_quality_report``."""
    out_dir = out_dir or new_run_dir(spark, "quality")
    report = order_data_quality_report(
        read_source(spark, source_dir, "shop_orders"),
        read_source(spark, source_dir, "order_items"),
        read_source(spark, source_dir, "order_reviews"),
        read_source(spark, source_dir, "order_payments"),
    )
    path = f"{out_dir}/{REPORT}"
    write_stage(report, path)
    return read_stage(spark, path, "order_data_quality_report_job")

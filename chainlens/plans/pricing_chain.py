"""Pricing jobs: monthly price panel -> enriched panel -> summaries.

Stages under ``out_dir``: ``price_metrics`` (written by
``price_metrics_job``), then ``category_price_summary`` and
``product_price_summary`` (written by ``category_price_summary_job``).
Given an ``out_dir``, the summary jobs reuse the committed enriched panel
there and fail naming ``price_metrics_job`` when it is missing; given none,
they take a fresh run folder and run ``price_metrics_job`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import pricing as p
from chainlens.sources.stages import new_run_dir, read_stage, write_stage
from chainlens.sources.tables import read_source

ENRICHED = "price_metrics"
CATEGORY_SUMMARY = "category_price_summary"
PRODUCT_SUMMARY = "product_price_summary"


def _enriched(spark: SparkSession, source_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return p.enrich_prices(read_source(spark, source_dir, "retail_prices"), columns)


def _summary_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched panel with only the columns the summaries read."""
    return _enriched(spark, source_dir, p.SUMMARY_INPUT_COLUMNS)


def price_metrics_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enriches the price panel and writes ``<out_dir>/price_metrics``."""
    out_dir = out_dir or new_run_dir(spark, "pricing")
    path = f"{out_dir}/{ENRICHED}"
    write_stage(_enriched(spark, source_dir), path)
    return read_stage(spark, path, "price_metrics_job")


def _stage_enriched(spark: SparkSession, source_dir: str, out_dir: str | None) -> tuple[str, DataFrame]:
    if out_dir is None:
        out_dir = new_run_dir(spark, "pricing")
        price_metrics_job(spark, source_dir, out_dir)
    return out_dir, read_stage(spark, f"{out_dir}/{ENRICHED}", "price_metrics_job")


def category_price_summary_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes the category and product summaries; returns the category one."""
    out_dir, enriched = _stage_enriched(spark, source_dir, out_dir)
    write_stage(p.product_price_summary(enriched), f"{out_dir}/{PRODUCT_SUMMARY}")
    path = f"{out_dir}/{CATEGORY_SUMMARY}"
    write_stage(p.category_price_summary(enriched), path)
    return read_stage(spark, path, "category_price_summary_job")


def product_price_summary_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes and returns the product summary."""
    out_dir, enriched = _stage_enriched(spark, source_dir, out_dir)
    path = f"{out_dir}/{PRODUCT_SUMMARY}"
    write_stage(p.product_price_summary(enriched), path)
    return read_stage(spark, path, "product_price_summary_job")


# Reports composed lazily over the source table.


def price_gap_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the competitor price gap."""
    return p.price_gap_profile(_summary_input(spark, source_dir))


def price_position_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price records per market position."""
    return p.price_position_counts(_summary_input(spark, source_dir))


def pricing_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline pricing figures."""
    enriched = _summary_input(spark, source_dir)
    return p.pricing_kpis(p.category_price_summary(enriched), p.product_price_summary(enriched))


def price_position_by_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market position counts per category in long form."""
    return p.price_position_by_category(p.category_price_summary(_summary_input(spark, source_dir)))


def correlation_ranking_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories ranked by price-volume correlation."""
    return p.correlation_ranking(p.category_price_summary(_summary_input(spark, source_dir)))


def top_products_by_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return p.top_products(p.product_price_summary(_summary_input(spark, source_dir)))


def category_price_elasticity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price elasticity of sales volume per category."""
    return p.category_price_elasticity(read_source(spark, source_dir, "retail_prices"))

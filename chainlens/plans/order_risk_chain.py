"""Order risk jobs: raw orders, reviews, payments and items -> staged tables.

Stages under ``out_dir``:

=======================  ================================  ===================
stage folder             written by                        needs
=======================  ================================  ===================
flagged_orders           order_risk_flag_job               source tables
item_exposure            seller_exposure_summary_job       flagged_orders
seller_risk_summary      seller_exposure_summary_job       item_exposure
category_risk_summary    seller_exposure_summary_job,      flagged_orders
                         category_exposure_summary_job
=======================  ================================  ===================

Where both summaries are made, the columns they read of the item-level
allocation are written once, so the allocation is not run twice and a lost
executor only costs the current stage.  Given an ``out_dir``, a summary job fails naming
``order_risk_flag_job`` when the flag stage is missing; given none, it
takes a fresh run folder and runs the flag job first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import order_risk as r
from chainlens.plans.vendor_chain import vendor_risk_summary_frame
from chainlens.sources.stages import new_run_dir, read_stage, write_stage
from chainlens.sources.tables import read_source

FLAGGED = "flagged_orders"
ALLOCATED = "item_exposure"
SELLER_SUMMARY = "seller_risk_summary"
CATEGORY_SUMMARY = "category_risk_summary"


def _flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.order_risk_flags(
        read_source(spark, source_dir, "shop_orders", r.ORDER_COLUMNS),
        read_source(spark, source_dir, "order_reviews", ["order_id", "review_score"]),
        read_source(
            spark, source_dir, "order_payments",
            ["order_id", "payment_sequential", "payment_value"],
        ),
    )


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.distinct_items(read_source(spark, source_dir, "order_items", r.ITEM_COLUMNS))


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(
        spark, source_dir, "product_catalog", ["product_id", "product_category_name"]
    )


def order_risk_flag_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flags every order and writes ``<out_dir>/flagged_orders``."""
    out_dir = out_dir or new_run_dir(spark, "order_risk")
    path = f"{out_dir}/{FLAGGED}"
    write_stage(_flags(spark, source_dir), path)
    return read_stage(spark, path, "order_risk_flag_job")


def _allocate(spark: SparkSession, source_dir: str, out_dir: str | None) -> tuple[str, DataFrame]:
    if out_dir is None:
        out_dir = new_run_dir(spark, "order_risk")
        order_risk_flag_job(spark, source_dir, out_dir)
    flagged = read_stage(spark, f"{out_dir}/{FLAGGED}", "order_risk_flag_job")
    items, catalog = _items(spark, source_dir), _catalog(spark, source_dir)
    return out_dir, r.allocate_exposure(flagged, items, catalog).select(*r.SUMMED_COLUMNS)


def seller_exposure_summary_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocates exposure to items and writes the seller and category
    summaries; returns the seller summary."""
    out_dir, allocated = _allocate(spark, source_dir, out_dir)
    write_stage(allocated, f"{out_dir}/{ALLOCATED}")
    allocated = read_stage(spark, f"{out_dir}/{ALLOCATED}", "seller_exposure_summary_job")
    write_stage(r.category_risk_summary(allocated), f"{out_dir}/{CATEGORY_SUMMARY}")
    path = f"{out_dir}/{SELLER_SUMMARY}"
    write_stage(r.seller_risk_summary(allocated), path)
    return read_stage(spark, path, "seller_exposure_summary_job")


def category_exposure_summary_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes and returns the category summary."""
    out_dir, allocated = _allocate(spark, source_dir, out_dir)
    path = f"{out_dir}/{CATEGORY_SUMMARY}"
    write_stage(r.category_risk_summary(allocated), path)
    return read_stage(spark, path, "category_exposure_summary_job")


def order_risk_score_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learns sellers' risk from past orders, saves it as
    ``<out_dir>/seller_risk_history`` and scores the newest orders with it."""
    path = f"{out_dir or new_run_dir(spark, 'order_risk')}/seller_risk_history"
    flagged, items = _flags(spark, source_dir), _items(spark, source_dir)
    write_stage(r.seller_risk_history(flagged, items), path)
    return r.score_new_orders(flagged, items, read_stage(spark, path, "order_risk_score_job"))


# Reports composed lazily over the source tables.


def item_exposure_allocation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows with their order's exposure allocated by price share."""
    return r.allocate_exposure(
        _flags(spark, source_dir), _items(spark, source_dir), _catalog(spark, source_dir)
    )


def seller_risk_summary_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller exposure summary as one lazy plan."""
    return r.seller_risk_summary(item_exposure_allocation_report(spark, source_dir))


def category_risk_summary_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category exposure summary as one lazy plan."""
    return r.category_risk_summary(item_exposure_allocation_report(spark, source_dir))


def order_risk_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline order-risk figures over the flagged orders."""
    return r.order_risk_kpis(_flags(spark, source_dir))


def risk_reason_breakdown_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged orders and exposure for each risk reason."""
    return r.risk_reason_breakdown(_flags(spark, source_dir))


def seller_tier_distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers and exposure per risk tier, with a total row."""
    return r.tier_distribution(seller_risk_summary_frame(spark, source_dir))


def category_tier_distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories and exposure per risk tier, with a total row."""
    return r.tier_distribution(category_risk_summary_frame(spark, source_dir))


def top_risk_sellers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the most allocated exposure."""
    return r.top_risk_sellers(seller_risk_summary_frame(spark, source_dir))


def top_risk_categories_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen categories with the most allocated exposure."""
    return r.top_risk_categories(category_risk_summary_frame(spark, source_dir))


def seller_risk_quadrant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller points for the order-risk scatter chart."""
    return r.seller_risk_quadrant(seller_risk_summary_frame(spark, source_dir))


def category_exposure_english_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category summary with English category names."""
    translation = read_source(spark, source_dir, "category_translation")
    return r.translate_categories(category_risk_summary_frame(spark, source_dir), translation)


def monthly_order_exposure_trend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, flagged orders and exposure with its moving average."""
    return r.monthly_order_exposure_trend(_flags(spark, source_dir))


def state_order_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller order risk summed by seller state."""
    sellers = read_source(spark, source_dir, "sellers", ["seller_id", "seller_state"])
    return r.state_order_risk(seller_risk_summary_frame(spark, source_dir), sellers)


def seller_risk_scorecard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time risk and order risk side by side per seller, with state."""
    sellers = read_source(spark, source_dir, "sellers", ["seller_id", "seller_state"])
    return r.seller_risk_scorecard(
        vendor_risk_summary_frame(spark, source_dir),
        seller_risk_summary_frame(spark, source_dir),
        sellers,
    )

"""Named views over the demand and warehouse results, for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chainlens.operators import demand as d
from chainlens.operators import warehouse as w
from chainlens.sources.tables import read_source

VIEWS = (
    "monthly_category_demand",
    "category_demand_summary",
    "monthly_demand_trend",
    "replenishment_alerts",
    "abc_classification",
)


def register_views(spark: SparkSession, source_dir: str) -> tuple[str, ...]:
    """Registers the five views as lazy temp views over ``source_dir`` and
    returns their names.  Each query against a view runs the full plan
    through Catalyst, so filters on a view reach the source scans."""
    daily = d.distinct_daily_demand(
        read_source(spark, source_dir, "store_demand_daily", d.DAILY_DEMAND_COLUMNS)
    )
    monthly = d.monthly_category_demand(daily)
    catalog = read_source(spark, source_dir, "product_catalog")
    inventory = read_source(spark, source_dir, "inventory_levels")
    frames = {
        "monthly_category_demand": monthly,
        "category_demand_summary": d.category_unmet_demand(daily),
        "monthly_demand_trend": d.monthly_demand_trend(monthly),
        "replenishment_alerts": w.replenishment_alerts(catalog, inventory),
        "abc_classification": w.abc_classification(catalog, inventory),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return VIEWS

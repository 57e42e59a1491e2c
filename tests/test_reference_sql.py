"""Each query against its reference SQL, run by DuckDB over the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.  Only queries whose result the SQL states exactly are here;
ordered results are also checked for row order.
"""

import pytest

from chainlens.operators import demand, order_risk, pricing, quality, vendors, warehouse
from chainlens.plans import (
    demand_jobs,
    order_risk_chain,
    pricing_chain,
    quality_jobs,
    vendor_chain,
    warehouse_jobs,
)
from compare import diff, duck

CASES = [
    (demand_jobs.monthly_category_demand_job, demand.MONTHLY_CATEGORY_DEMAND_SQL),
    (demand_jobs.category_unmet_demand_job, demand.CATEGORY_UNMET_DEMAND_SQL),
    (demand_jobs.monthly_demand_trend_job, demand.MONTHLY_DEMAND_TREND_SQL),
    (demand_jobs.demand_kpis_report, demand.DEMAND_KPIS_SQL),
    (demand_jobs.demand_vs_trend_report, demand.DEMAND_VS_TREND_SQL),
    (vendor_chain.delivery_lead_times_report, vendors.DELIVERY_LEAD_TIMES_SQL),
    (vendor_chain.vendor_lead_time_job, vendors.VENDOR_LEAD_TIME_SQL),
    (vendor_chain.vendor_safety_stock_job, vendors.VENDOR_SAFETY_STOCK_SQL),
    (vendor_chain.vendor_reorder_point_job, vendors.VENDOR_REORDER_POINT_SQL),
    (vendor_chain.vendor_risk_summary_job, vendors.VENDOR_RISK_SUMMARY_SQL),
    (vendor_chain.top_vendors_by_exposure_report, vendors.TOP_VENDORS_BY_EXPOSURE_SQL),
    (vendor_chain.top_vendors_by_reorder_point_report, vendors.TOP_VENDORS_BY_REORDER_POINT_SQL),
    (vendor_chain.vendor_totals_report, vendors.VENDOR_TOTALS_SQL),
    (vendor_chain.vendor_segment_kpis_report, vendors.VENDOR_SEGMENT_KPIS_SQL),
    (vendor_chain.exposure_by_state_report, vendors.EXPOSURE_BY_STATE_SQL),
    (vendor_chain.vendor_risk_quadrant_report, vendors.VENDOR_RISK_QUADRANT_SQL),
    (vendor_chain.seller_monthly_lead_time_report, vendors.SELLER_MONTHLY_LEAD_TIME_SQL),
    (vendor_chain.vendor_daily_demand_report, vendors.VENDOR_DAILY_DEMAND_SQL),
    (vendor_chain.vendor_selling_price_report, vendors.VENDOR_SELLING_PRICE_SQL),
    (vendor_chain.category_lead_time_risk_report, vendors.CATEGORY_LEAD_TIME_RISK_SQL),
    (order_risk_chain.order_risk_flag_job, order_risk.ORDER_RISK_FLAGS_SQL),
    (order_risk_chain.item_exposure_allocation_report, order_risk.ITEM_EXPOSURE_ALLOCATION_SQL),
    (order_risk_chain.seller_exposure_summary_job, order_risk.SELLER_EXPOSURE_SUMMARY_SQL),
    (order_risk_chain.category_exposure_summary_job, order_risk.CATEGORY_EXPOSURE_SUMMARY_SQL),
    (order_risk_chain.order_risk_kpis_report, order_risk.ORDER_RISK_KPIS_SQL),
    (order_risk_chain.risk_reason_breakdown_report, order_risk.RISK_REASON_BREAKDOWN_SQL),
    (order_risk_chain.seller_tier_distribution_report, order_risk.SELLER_TIER_DISTRIBUTION_SQL),
    (order_risk_chain.category_tier_distribution_report, order_risk.CATEGORY_TIER_DISTRIBUTION_SQL),
    (order_risk_chain.top_risk_sellers_report, order_risk.TOP_RISK_SELLERS_SQL),
    (order_risk_chain.top_risk_categories_report, order_risk.TOP_RISK_CATEGORIES_SQL),
    (order_risk_chain.seller_risk_quadrant_report, order_risk.SELLER_RISK_QUADRANT_SQL),
    (order_risk_chain.category_exposure_english_report, order_risk.CATEGORY_EXPOSURE_ENGLISH_SQL),
    (order_risk_chain.monthly_order_exposure_trend_report, order_risk.MONTHLY_ORDER_EXPOSURE_TREND_SQL),
    (order_risk_chain.state_order_risk_report, order_risk.STATE_ORDER_RISK_SQL),
    (order_risk_chain.seller_risk_scorecard_report, order_risk.SELLER_RISK_SCORECARD_SQL),
    (pricing_chain.price_metrics_job, pricing.PRICE_METRICS_SQL),
    (pricing_chain.category_price_summary_job, pricing.CATEGORY_PRICE_SUMMARY_SQL),
    (pricing_chain.product_price_summary_job, pricing.PRODUCT_PRICE_SUMMARY_SQL),
    (pricing_chain.price_gap_profile_report, pricing.PRICE_GAP_PROFILE_SQL),
    (pricing_chain.price_position_counts_report, pricing.PRICE_POSITION_COUNTS_SQL),
    (pricing_chain.pricing_kpis_report, pricing.PRICING_KPIS_SQL),
    (pricing_chain.price_position_by_category_report, pricing.PRICE_POSITION_BY_CATEGORY_SQL),
    (pricing_chain.correlation_ranking_report, pricing.CORRELATION_RANKING_SQL),
    (pricing_chain.top_products_by_revenue_report, pricing.TOP_PRODUCTS_BY_REVENUE_SQL),
    (warehouse_jobs.warehouse_location_seed_job, warehouse.WAREHOUSE_LOCATION_SEED_SQL),
    (warehouse_jobs.inventory_load_job, warehouse.INVENTORY_LOAD_SQL),
    (warehouse_jobs.inventory_constraint_violations_report, warehouse.INVENTORY_CONSTRAINT_VIOLATIONS_SQL),
    (warehouse_jobs.inventory_balances_report, warehouse.INVENTORY_BALANCES_SQL),
    (warehouse_jobs.replenishment_alerts_job, warehouse.REPLENISHMENT_ALERTS_SQL),
    (warehouse_jobs.abc_classification_job, warehouse.ABC_CLASSIFICATION_SQL),
    (warehouse_jobs.slotting_recommendations_job, warehouse.SLOTTING_RECOMMENDATIONS_SQL),
    (warehouse_jobs.warehouse_kpis_report, warehouse.WAREHOUSE_KPIS_SQL),
    (warehouse_jobs.catalog_preview_report, warehouse.CATALOG_PREVIEW_SQL),
    (warehouse_jobs.stock_ledger_reconciliation_report, warehouse.STOCK_LEDGER_RECONCILIATION_SQL),
    (warehouse_jobs.movement_daily_summary_report, warehouse.MOVEMENT_DAILY_SUMMARY_SQL),
    (warehouse_jobs.stock_movement_report, warehouse.STOCK_MOVEMENT_SQL),
    (warehouse_jobs.inventory_load_rejects_report, warehouse.INVENTORY_LOAD_REJECTS_SQL),
    (vendor_chain.safety_stock_by_service_level_report, vendors.SAFETY_STOCK_BY_SERVICE_LEVEL_SQL),
    (warehouse_jobs.warehouse_constraint_report_job, warehouse.WAREHOUSE_CONSTRAINT_REPORT_SQL),
    (warehouse_jobs.warehouse_layout_seed_job, warehouse.WAREHOUSE_LAYOUT_SEED_SQL),
    (warehouse_jobs.order_stock_allocation_job, warehouse.ORDER_STOCK_ALLOCATION_SQL),
    (pricing_chain.category_price_elasticity_report, pricing.CATEGORY_PRICE_ELASTICITY_SQL),
    (quality_jobs.order_data_quality_report_job, quality.ORDER_DATA_QUALITY_REPORT_SQL),
]

ORDERED = [
    (warehouse_jobs.pick_list_job, warehouse.PICK_LIST_SQL),
    (warehouse_jobs.replenishment_worklist_report, warehouse.REPLENISHMENT_WORKLIST_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, where, query, sql):
    source = f"{data_root}/{where}"
    assert diff(query(spark, source), duck(source), sql) == []


@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_results_match_in_order(spark, data_root, query, sql):
    source = f"{data_root}/sf0.01"
    assert diff(query(spark, source), duck(source), sql, ordered=True) == []

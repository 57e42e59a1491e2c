"""Vendor lead time, replenishment policy and stock-out exposure.

Chain: item rows joined to their orders give delivery lead times; per
seller these give lead-time statistics, a unit demand rate, safety stock,
reorder point, stock-out exposure and a risk tier.

Semantics worth knowing:

* Lead-time statistics are weighted by item, not by order: an order with
  three units counts three times in the mean, deviation and on-time rate,
  but once in ``order_count``.
* "Delivered" means "has a delivery time"; the order status is not used.
* Demand and selling price use every item row, including canceled,
  undelivered and outlier orders.
* Safety stock has no demand-variance term, so exposure falls as
  lead-time variability rises (safety stock is subtracted).

Scale notes: per-seller aggregates run as partial + final aggregates; the
distinct-order count is planned by Spark as an aggregate on (seller,
order) first, so one very large seller is spread over many tasks instead
of landing in one.  Joins are on order_id or seller_id equality and are
left to the planner (size-checked broadcast or sort-merge, with AQE skew
splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.checks import require_columns
from chainlens.functions.frames import with_totals
from chainlens.functions.numeric import (
    count_where,
    exact_mean,
    exact_sum,
    ratio,
    round_half_even,
)

# Rows of order_items equal on (order_id, order_item_id) are copies, so this
# projection can be deduplicated exactly.
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price")
ORDER_TIME_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

STATS_COLUMNS = (
    "seller_id",
    "order_count",
    "avg_vlt_days",
    "vlt_std_dev",
    "on_time_rate",
    "vlt_cv",
)
SAFETY_COLUMNS = STATS_COLUMNS + (
    "total_units",
    "active_days",
    "avg_daily_demand",
    "safety_stock_units",
)
REORDER_COLUMNS = SAFETY_COLUMNS + (
    "demand_during_lead_time",
    "reorder_point_units",
    "max_stock_level_units",
)
SUMMARY_COLUMNS = REORDER_COLUMNS + (
    "avg_selling_price",
    "stockout_risk_units",
    "stockout_exposure_usd",
    "margin_at_risk_usd",
    "risk_tier",
)

# Service level -> z factor of the safety stock formula.
SERVICE_LEVEL_Z = {0.90: 1.28, 0.95: 1.65, 0.99: 2.33}

MICROS_PER_DAY = 86_400_000_000.0


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Item rows projected to the columns the vendor chain uses, copies removed.

    They are dealt out by order first, so the join with orders needs no
    second shuffle.
    """
    require_columns(order_items, ITEM_COLUMNS, "distinct_items")
    return order_items.select(*ITEM_COLUMNS).repartition("order_id").distinct()


def distinct_order_times(orders: DataFrame) -> DataFrame:
    """One row per order with its purchase, delivery and estimate times.

    Rows equal on order_id are copies, so keeping one per order_id is exact;
    grouping on order_id also leaves the rows partitioned for the join.
    """
    require_columns(orders, ORDER_TIME_COLUMNS, "distinct_order_times")
    return orders.select(*ORDER_TIME_COLUMNS).dropDuplicates(["order_id"])


def lead_time_columns(orders: DataFrame, max_days: float = 200.0) -> DataFrame:
    """Adds ``vlt_days`` (fractional days from purchase to delivery; NULL
    unless both times exist and it lies in [0, max_days]) and ``on_time``
    (delivered by the estimate; false without an estimate, never NULL)."""
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    days = F.timestamp_diff("MICROSECOND", purchased, delivered) / F.lit(MICROS_PER_DAY)
    return orders.withColumn(
        "vlt_days", F.when(days.between(0.0, max_days), days)
    ).withColumn("on_time", F.coalesce(delivered <= estimated, F.lit(False)))


def with_lead_time(orders: DataFrame, max_days: float = 200.0) -> DataFrame:
    """Keeps orders with a purchase and a delivery time and a lead time in
    [0, max_days], with ``vlt_days`` and ``on_time``."""
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return lead_time_columns(
        orders.filter(purchased.isNotNull() & delivered.isNotNull()), max_days
    ).filter(F.col("vlt_days").isNotNull())


LEAD_TIME_COLUMNS = (
    "order_id",
    "order_item_id",
    "seller_id",
    "product_id",
    "price",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "vlt_days",
    "on_time",
)


def delivery_lead_times(
    items: DataFrame, orders: DataFrame, max_days: float = 200.0
) -> DataFrame:
    """Item-level lead time in fractional days and an on-time flag.

    ``items`` and ``orders`` are the deduplicated frames above.  Orders
    without a purchase or delivery time drop, as do lead times outside
    [0, max_days]; the filter is applied on the order side before the join.
    """
    timed = with_lead_time(orders, max_days)
    return items.join(timed, "order_id", "inner").select(*LEAD_TIME_COLUMNS)


def lead_time_stats(lead_times: DataFrame, key: str) -> DataFrame:
    """Distinct orders, mean, sample deviation, on-time rate and CV per key.

    Undefined deviation (one row) and CV (mean 0) become 0.  NULL keys drop.
    """
    agg = (
        lead_times.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.avg("vlt_days").alias("avg_vlt_days"),
            F.coalesce(F.stddev_samp("vlt_days"), F.lit(0.0)).alias("vlt_std_dev"),
            F.avg(F.col("on_time").cast("double")).alias("on_time_rate"),
        )
    )
    return agg.withColumn(
        "vlt_cv", F.coalesce(ratio("vlt_std_dev", "avg_vlt_days"), F.lit(0.0))
    )


def vendor_lead_time_stats(lead_times: DataFrame) -> DataFrame:
    """Per-seller lead-time statistics (all sellers, before eligibility)."""
    return lead_time_stats(lead_times, "seller_id")


def eligible_vendors(stats: DataFrame, min_orders: int = 3) -> DataFrame:
    """Sellers with at least ``min_orders`` distinct delivered orders."""
    return stats.filter(F.col("order_count") >= min_orders)


def vendor_daily_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: units, calendar days between first and last purchase
    (inclusive) and units per day, over every item joined to its order."""
    purchased = orders.select("order_id", "order_purchase_timestamp")
    agg = (
        items.filter(F.col("seller_id").isNotNull())
        .join(purchased, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("order_item_id").alias("total_units"),
            F.min(F.to_date("order_purchase_timestamp")).alias("_first"),
            F.max(F.to_date("order_purchase_timestamp")).alias("_last"),
        )
    )
    active = (F.datediff("_last", "_first") + 1).cast("bigint")
    return agg.select(
        "seller_id",
        "total_units",
        active.alias("active_days"),
        ratio("total_units", active).alias("avg_daily_demand"),
    )


def add_safety_stock(df: DataFrame, z: float | Column = 1.65) -> DataFrame:
    """Adds z x lead-time deviation x daily demand, rounded half to even."""
    z = z if isinstance(z, Column) else F.lit(z)
    units = z * F.col("vlt_std_dev") * F.col("avg_daily_demand")
    return df.withColumn("safety_stock_units", round_half_even(units, 0))


def safety_stock(stats: DataFrame, demand: DataFrame, z: float = 1.65) -> DataFrame:
    """Lead-time statistics with the demand rate and safety stock."""
    return add_safety_stock(stats.join(demand, "seller_id", "inner"), z).select(*SAFETY_COLUMNS)


def add_reorder_columns(safety: DataFrame) -> DataFrame:
    """Adds demand during lead time (unrounded), the reorder point and the
    maximum stock level, keeping every input column.

    The maximum adds demand during lead time to the already rounded
    reorder point, then rounds again.
    """
    dlt = F.col("avg_daily_demand") * F.col("avg_vlt_days")
    return (
        safety.withColumn("demand_during_lead_time", dlt)
        .withColumn(
            "reorder_point_units",
            round_half_even(F.col("demand_during_lead_time") + F.col("safety_stock_units"), 0),
        )
        .withColumn(
            "max_stock_level_units",
            round_half_even(F.col("reorder_point_units") + F.col("demand_during_lead_time"), 0),
        )
    )


def reorder_points(safety: DataFrame) -> DataFrame:
    """Demand during lead time, reorder point and maximum stock level."""
    return add_reorder_columns(safety).select(*REORDER_COLUMNS)


def vendor_selling_price(items: DataFrame) -> DataFrame:
    """Mean non-NULL item price per seller over all item rows."""
    return (
        items.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(exact_mean("price").alias("avg_selling_price"))
    )


def add_exposure_columns(df: DataFrame, margin: float = 0.30) -> DataFrame:
    """Units at risk = max(0, demand during lead time - safety stock);
    exposure = units x mean price (2 dp, half even); margin at risk from
    the rounded exposure.  No price gives NULL money."""
    units = F.greatest(
        F.col("demand_during_lead_time") - F.col("safety_stock_units"), F.lit(0.0)
    )
    exposure = round_half_even(F.col("stockout_risk_units") * F.col("avg_selling_price"), 2)
    return (
        df.withColumn("stockout_risk_units", units)
        .withColumn("stockout_exposure_usd", exposure)
        .withColumn(
            "margin_at_risk_usd",
            round_half_even(F.col("stockout_exposure_usd") * F.lit(margin), 2),
        )
    )


def stockout_exposure(
    reorder: DataFrame, prices: DataFrame, margin: float = 0.30
) -> DataFrame:
    """Reorder points with the mean price and what a stock-out would cost."""
    return add_exposure_columns(reorder.join(prices, "seller_id", "left"), margin)


def tier_of(
    high: tuple[float, float] = (0.85, 0.75), medium: tuple[float, float] = (0.92, 0.5)
) -> Column:
    """High / Medium / Low Risk from on-time rate and CV (strict bounds)."""
    on_time, cv = F.col("on_time_rate"), F.col("vlt_cv")
    return (
        F.when((on_time < high[0]) | (cv > high[1]), "High Risk")
        .when((on_time < medium[0]) | (cv > medium[1]), "Medium Risk")
        .otherwise("Low Risk")
    )


def vendor_risk_tiers(
    exposure: DataFrame,
    high: tuple[float, float] = (0.85, 0.75),
    medium: tuple[float, float] = (0.92, 0.5),
) -> DataFrame:
    """The risk summary: exposure with each seller's tier."""
    return exposure.withColumn("risk_tier", tier_of(high, medium)).select(*SUMMARY_COLUMNS)


def vendor_risk_summary(
    orders: DataFrame, order_items: DataFrame, z: float = 1.65, margin: float = 0.30
) -> DataFrame:
    """The whole chain as one lazy plan, from raw orders and items."""
    profile = vendor_profile(distinct_items(order_items), distinct_order_times(orders))
    return summary_from_profile(profile, z, margin)


def vendor_profile(
    items: DataFrame, orders: DataFrame, max_days: float = 200.0, key: str = "seller_id"
) -> DataFrame:
    """Everything the per-seller summary needs, in one aggregate (or the same
    per product, with another ``key``).

    Items are left-joined once to their orders; conditional aggregates then
    give the lead-time statistics (rows with a lead time in range), the
    demand rate (rows whose order is known) and the mean selling price (all
    rows).  One join and one aggregation replace three aggregates and their
    joins; the single distinct count is planned by Spark per (seller, order)
    first, so a very large seller is still spread over many tasks.  Grouping
    keeps the NULL seller, whose lead-time rows count in ``vendor_totals``.
    """
    timed = lead_time_columns(orders, max_days).select(
        "order_id", "order_purchase_timestamp", "vlt_days", "on_time", F.lit(True).alias("_known")
    )
    joined = items.join(timed, "order_id", "left")
    valid = F.col("vlt_days").isNotNull()
    known = F.coalesce(F.col("_known"), F.lit(False))
    day = F.to_date("order_purchase_timestamp")
    agg = joined.groupBy(key).agg(
        F.count_if(valid).alias("lead_time_rows"),
        F.countDistinct(F.when(valid, F.col("order_id"))).alias("order_count"),
        F.avg(F.when(valid, F.col("vlt_days"))).alias("avg_vlt_days"),
        F.coalesce(F.stddev_samp(F.when(valid, F.col("vlt_days"))), F.lit(0.0)).alias("vlt_std_dev"),
        F.avg(F.when(valid, F.col("on_time").cast("double"))).alias("on_time_rate"),
        F.count(F.when(known, F.col("order_item_id"))).alias("total_units"),
        F.min(F.when(known, day)).alias("_first"),
        F.max(F.when(known, day)).alias("_last"),
        exact_mean("price").alias("avg_selling_price"),
    )
    active = (F.datediff("_last", "_first") + 1).cast("bigint")
    return (
        agg.withColumn("vlt_cv", F.coalesce(ratio("vlt_std_dev", "avg_vlt_days"), F.lit(0.0)))
        .withColumn("active_days", active)
        .withColumn("avg_daily_demand", ratio("total_units", active))
        .drop("_first", "_last")
    )


def is_eligible(min_orders: int = 3, key: str = "seller_id") -> Column:
    """A profile's seller has enough delivered orders to be scored."""
    return (
        F.col(key).isNotNull()
        & (F.col("order_count") >= min_orders)
        & F.col("active_days").isNotNull()
    )


def summary_from_profile(
    profile: DataFrame, z: float = 1.65, margin: float = 0.30, min_orders: int = 3
) -> DataFrame:
    """The per-seller risk summary of eligible sellers from ``vendor_profile``."""
    safety = add_safety_stock(profile.filter(is_eligible(min_orders)), z)
    return vendor_risk_tiers(add_exposure_columns(add_reorder_columns(safety), margin))


def vendor_totals(
    profile: DataFrame, z: float = 1.65, margin: float = 0.30, min_orders: int = 3
) -> DataFrame:
    """One-row run summary from ``vendor_profile``, in one pass: lead-time
    rows, sellers excluded for too few orders, sellers scored, total exposure
    and High Risk count."""
    money = add_exposure_columns(add_reorder_columns(add_safety_stock(profile, z)), margin)
    scored = is_eligible(min_orders)
    few = F.col("seller_id").isNotNull() & (F.col("order_count") > 0) & (F.col("order_count") < min_orders)
    exposure = F.when(scored, F.col("stockout_exposure_usd"))
    return money.withColumn("risk_tier", tier_of()).agg(
        F.coalesce(F.sum("lead_time_rows"), F.lit(0)).cast("bigint").alias("lead_time_rows"),
        count_where(few).alias("excluded_sellers"),
        count_where(scored).alias("scored_sellers"),
        round_half_even(F.coalesce(exact_sum(exposure), F.lit(0.0)), 2).alias("total_exposure_usd"),
        count_where(scored & (F.col("risk_tier") == "High Risk")).alias("high_risk_sellers"),
    )


def service_level_stock(profile: DataFrame, min_orders: int = 3) -> DataFrame:
    """Safety stock and reorder point of each eligible seller at every level
    of ``SERVICE_LEVEL_Z``: one row per seller and level."""
    levels = F.array(
        *[
            F.struct(F.lit(round(100 * level)).alias("pct"), F.lit(z).alias("z"))
            for level, z in SERVICE_LEVEL_Z.items()
        ]
    )
    rows = profile.filter(is_eligible(min_orders)).withColumn("_level", F.explode(levels))
    return add_reorder_columns(add_safety_stock(rows, F.col("_level.z"))).select(
        "seller_id",
        F.col("_level.pct").alias("service_level_pct"),
        F.col("_level.z").alias("z_factor"),
        "safety_stock_units",
        "reorder_point_units",
    )


def ranked(df: DataFrame, order_cols: list, n: int, columns: list[str], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, numbered from 1.

    The limit runs first (a top-k per task, then one merge of n rows per
    task), so the numbering window only ever sees n rows.
    """
    top = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), *columns)


def top_vendors(summary: DataFrame, by: str, n: int = 5) -> DataFrame:
    """The ``n`` sellers with the highest ``by`` (NULL last, ties by
    seller_id), numbered from 1, with all summary columns."""
    return ranked(
        summary,
        [F.col(by).desc_nulls_last(), F.col("seller_id").asc()],
        n,
        list(summary.columns),
    )


def top_vendors_by_exposure(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest stock-out exposure (NULL last)."""
    return ranked(
        summary,
        [F.col("stockout_exposure_usd").desc_nulls_last(), F.col("seller_id").asc()],
        n,
        ["seller_id", "stockout_exposure_usd", "margin_at_risk_usd", "on_time_rate",
         "vlt_cv", "risk_tier"],
    )


def top_vendors_by_reorder_point(reorder: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sellers with the highest reorder points."""
    return ranked(
        reorder,
        [F.col("reorder_point_units").desc_nulls_last(), F.col("seller_id").asc()],
        n,
        ["seller_id", "reorder_point_units", "safety_stock_units",
         "demand_during_lead_time", "max_stock_level_units"],
    )


def vendor_segment_kpis(summary: DataFrame) -> DataFrame:
    """Per risk tier: sellers, total exposure, and unweighted means of the
    sellers' mean lead time and on-time rate."""
    return summary.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        round_half_even(F.coalesce(exact_sum("stockout_exposure_usd"), F.lit(0.0)), 2).alias(
            "total_exposure_usd"
        ),
        F.avg("avg_vlt_days").alias("avg_lead_time_days"),
        F.avg("on_time_rate").alias("service_level"),
    )


def exposure_by_state(summary: DataFrame, sellers: DataFrame) -> DataFrame:
    """Stock-out exposure summed by the seller's stored state; unknown
    sellers and NULL states form one NULL group."""
    states = sellers.select("seller_id", "seller_state")
    return (
        summary.join(states, "seller_id", "left")
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("vendor_count"),
            round_half_even(
                F.coalesce(exact_sum("stockout_exposure_usd"), F.lit(0.0)), 2
            ).alias("total_exposure_usd"),
            count_where(F.col("risk_tier") == "High Risk").alias("high_risk_count"),
        )
    )


def vendor_risk_quadrant(summary: DataFrame) -> DataFrame:
    """Points for the variability-versus-volume chart; no seller left out."""
    return summary.select("seller_id", "vlt_cv", "order_count", "stockout_exposure_usd", "risk_tier")


def seller_monthly_lead_time(lead_times: DataFrame) -> DataFrame:
    """Per seller and purchase month: item rows, orders, mean lead time and
    on-time rate (unit-weighted, unrounded)."""
    return (
        lead_times.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.countDistinct("order_id").alias("orders"),
            F.avg("vlt_days").alias("avg_vlt_days"),
            F.avg(F.col("on_time").cast("double")).alias("on_time_rate"),
        )
    )


def category_lead_time_risk(lead_times: DataFrame, catalog: DataFrame) -> DataFrame:
    """The vendor lead-time measures per product category."""
    categories = catalog.select("product_id", "product_category_name")
    with_cat = lead_times.join(categories, "product_id", "inner")
    return lead_time_stats(with_cat, "product_category_name").select(
        "product_category_name", "order_count", "avg_vlt_days", "vlt_std_dev",
        "on_time_rate", "vlt_cv",
    )


def vendor_lead_time_quantiles(
    lead_times: DataFrame, min_orders: int = 3, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile lead time per eligible seller.

    Eligibility needs distinct orders, which Spark plans per (seller, order);
    it is a separate aggregate, so the ``percentile_approx`` summaries merge
    per seller before the shuffle and a very large seller is summarised in
    pieces across tasks.  The rank error is at most n / accuracy rows: exact
    for sellers with up to accuracy / 100 rows and within 1% of n beyond.
    """
    known = lead_times.filter(F.col("seller_id").isNotNull())
    eligible = (
        known.groupBy("seller_id")
        .agg(F.countDistinct("order_id").alias("_orders"))
        .filter(F.col("_orders") >= min_orders)
        .select("seller_id")
    )
    q = F.percentile_approx("vlt_days", [0.5, 0.9], accuracy)
    per_seller = known.groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_rows"), q.alias("_q"))
    per_seller = per_seller.join(eligible, "seller_id", "left_semi")
    return per_seller.select(
        "seller_id",
        "item_rows",
        F.col("_q")[0].alias("vlt_p50_days"),
        F.col("_q")[1].alias("vlt_p90_days"),
    )


# Reference SQL (DuckDB).  rhe(x, d) is written round_even(x * 10^d, 0) / 10^d.

DELIVERY_LEAD_TIMES_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
t AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.product_id, i.price,
         o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS vlt_days,
         coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS on_time
  FROM i JOIN o ON i.order_id = o.order_id)
SELECT * FROM t WHERE vlt_days BETWEEN 0 AND 200
"""

VENDOR_STATS_SQL = """
WITH lt AS (""" + DELIVERY_LEAD_TIMES_SQL + """),
s AS (
  SELECT seller_id, count(DISTINCT order_id)::BIGINT AS order_count,
         avg(vlt_days) AS avg_vlt_days,
         coalesce(stddev_samp(vlt_days), 0) AS vlt_std_dev,
         avg(on_time::INT) AS on_time_rate
  FROM lt WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT *, coalesce(vlt_std_dev / nullif(avg_vlt_days, 0), 0) AS vlt_cv FROM s
"""

VENDOR_LEAD_TIME_SQL = """
SELECT * FROM (""" + VENDOR_STATS_SQL + """) WHERE order_count >= 3
"""

VENDOR_SAFETY_STOCK_SQL = """
WITH st AS (""" + VENDOR_LEAD_TIME_SQL + """),
i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders),
d AS (
  SELECT i.seller_id, count(i.order_item_id)::BIGINT AS total_units,
         (date_diff('day', min(o.order_purchase_timestamp::DATE), max(o.order_purchase_timestamp::DATE)) + 1)::BIGINT AS active_days
  FROM i JOIN o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL GROUP BY i.seller_id)
SELECT st.*, d.total_units, d.active_days,
       d.total_units / d.active_days AS avg_daily_demand,
       round_even(1.65 * st.vlt_std_dev * (d.total_units / d.active_days), 0) + 0.0 AS safety_stock_units
FROM st JOIN d ON st.seller_id = d.seller_id
"""

VENDOR_REORDER_POINT_SQL = """
WITH s AS (""" + VENDOR_SAFETY_STOCK_SQL + """),
r AS (SELECT *, avg_daily_demand * avg_vlt_days AS demand_during_lead_time FROM s),
r2 AS (SELECT *, round_even(demand_during_lead_time + safety_stock_units, 0) + 0.0 AS reorder_point_units FROM r)
SELECT *, round_even(reorder_point_units + demand_during_lead_time, 0) + 0.0 AS max_stock_level_units FROM r2
"""

VENDOR_RISK_SUMMARY_SQL = """
WITH r AS (""" + VENDOR_REORDER_POINT_SQL + """),
p AS (SELECT seller_id, avg(price) AS avg_selling_price
      FROM (SELECT DISTINCT * FROM order_items) WHERE seller_id IS NOT NULL GROUP BY seller_id),
e AS (
  SELECT r.*, p.avg_selling_price,
         greatest(r.demand_during_lead_time - r.safety_stock_units, 0.0) AS stockout_risk_units
  FROM r LEFT JOIN p ON r.seller_id = p.seller_id),
e2 AS (SELECT *, round_even(stockout_risk_units * avg_selling_price * 100, 0) / 100 + 0.0 AS stockout_exposure_usd FROM e)
SELECT *, round_even(stockout_exposure_usd * 0.30 * 100, 0) / 100 + 0.0 AS margin_at_risk_usd,
       CASE WHEN on_time_rate < 0.85 OR vlt_cv > 0.75 THEN 'High Risk'
            WHEN on_time_rate < 0.92 OR vlt_cv > 0.5 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_tier
FROM e2
"""

TOP_VENDORS_BY_EXPOSURE_SQL = """
SELECT (row_number() OVER (ORDER BY stockout_exposure_usd DESC NULLS LAST, seller_id))::INT AS rank,
       seller_id, stockout_exposure_usd, margin_at_risk_usd, on_time_rate, vlt_cv, risk_tier
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """)
QUALIFY rank <= 10
"""

TOP_VENDORS_BY_REORDER_POINT_SQL = """
SELECT (row_number() OVER (ORDER BY reorder_point_units DESC NULLS LAST, seller_id))::INT AS rank,
       seller_id, reorder_point_units, safety_stock_units, demand_during_lead_time, max_stock_level_units
FROM (""" + VENDOR_REORDER_POINT_SQL + """)
QUALIFY rank <= 5
"""

VENDOR_TOTALS_SQL = """
SELECT (SELECT count(*) FROM (""" + DELIVERY_LEAD_TIMES_SQL + """))::BIGINT AS lead_time_rows,
       (SELECT count(*) FROM (""" + VENDOR_STATS_SQL + """) WHERE order_count < 3)::BIGINT AS excluded_sellers,
       count(*)::BIGINT AS scored_sellers,
       round_even(coalesce(sum(stockout_exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd,
       count(*) FILTER (WHERE risk_tier = 'High Risk')::BIGINT AS high_risk_sellers
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """)
"""

VENDOR_SEGMENT_KPIS_SQL = """
SELECT risk_tier, count(*)::BIGINT AS vendor_count,
       round_even(coalesce(sum(stockout_exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd,
       avg(avg_vlt_days) AS avg_lead_time_days, avg(on_time_rate) AS service_level
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """) GROUP BY risk_tier
"""

EXPOSURE_BY_STATE_SQL = """
SELECT s.seller_state, count(*)::BIGINT AS vendor_count,
       round_even(coalesce(sum(v.stockout_exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd,
       count(*) FILTER (WHERE v.risk_tier = 'High Risk')::BIGINT AS high_risk_count
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """) v LEFT JOIN sellers s ON v.seller_id = s.seller_id
GROUP BY s.seller_state
"""

VENDOR_RISK_QUADRANT_SQL = """
SELECT seller_id, vlt_cv, order_count, stockout_exposure_usd, risk_tier
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """)
"""

VENDOR_DAILY_DEMAND_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders),
d AS (
  SELECT i.seller_id, count(i.order_item_id)::BIGINT AS total_units,
         (date_diff('day', min(o.order_purchase_timestamp::DATE), max(o.order_purchase_timestamp::DATE)) + 1)::BIGINT AS active_days
  FROM i JOIN o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL GROUP BY i.seller_id)
SELECT seller_id, total_units, active_days, total_units / active_days AS avg_daily_demand FROM d
"""

VENDOR_SELLING_PRICE_SQL = """
SELECT seller_id, sum(price::DECIMAL(28,10))::DOUBLE / count(price) AS avg_selling_price
FROM (SELECT DISTINCT * FROM order_items) WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

SELLER_MONTHLY_LEAD_TIME_SQL = """
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(*)::BIGINT AS item_rows, count(DISTINCT order_id)::BIGINT AS orders,
       avg(vlt_days) AS avg_vlt_days, avg(on_time::INT) AS on_time_rate
FROM (""" + DELIVERY_LEAD_TIMES_SQL + """) WHERE seller_id IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_LEAD_TIME_RISK_SQL = """
WITH lt AS (""" + DELIVERY_LEAD_TIMES_SQL + """),
c AS (
  SELECT p.product_category_name, count(DISTINCT lt.order_id)::BIGINT AS order_count,
         avg(vlt_days) AS avg_vlt_days, coalesce(stddev_samp(vlt_days), 0) AS vlt_std_dev,
         avg(on_time::INT) AS on_time_rate
  FROM lt JOIN product_catalog p ON lt.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL GROUP BY 1)
SELECT *, coalesce(vlt_std_dev / nullif(avg_vlt_days, 0), 0) AS vlt_cv FROM c
"""

SAFETY_STOCK_BY_SERVICE_LEVEL_SQL = f"""
WITH r AS ({VENDOR_REORDER_POINT_SQL}),
l(service_level_pct, z_factor) AS (VALUES (90, 1.28::DOUBLE), (95, 1.65::DOUBLE), (99, 2.33::DOUBLE)),
s AS (SELECT *, round_even(z_factor * vlt_std_dev * avg_daily_demand, 0) AS stock FROM r, l)
SELECT seller_id, service_level_pct, z_factor, stock AS safety_stock_units,
       round_even(demand_during_lead_time + stock, 0) AS reorder_point_units
FROM s
"""

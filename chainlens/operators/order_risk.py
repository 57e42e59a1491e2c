"""Order risk flags and exposure allocation.

An order is at risk when it is canceled or unavailable, or delivered with
a low review.  Its payment total is the exposure, which is spread over the
order's items in proportion to price and summed per seller and per
product category.

Semantics worth knowing:

* Each item's allocation is rounded separately, with no remainder fix, so
  an order's allocations can miss its exposure by cents.
* Items of orders unknown to the order table get NULL exposure but still
  count in their seller's and category's order totals.
* The risk tier is taken from the rate rounded to 4 decimals, with
  inclusive bounds.
* An order spanning several sellers or categories counts once in each.

Scale notes: reviews and payments are reduced to one row per order before
joining (so the join never fans out), and the three order-level frames are
all partitioned on order_id, so their joins add no further shuffle.
Distinct-order counts per seller or category are computed in two levels -
first per (group, order), then per group - so a seller holding a large
share of all orders is spread over many tasks, and the second level is a
partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.checks import require_columns
from chainlens.functions.frames import with_totals
from chainlens.functions.numeric import (
    EXACT_SUM_TYPE,
    count_where,
    exact_mean,
    exact_sum,
    ratio,
    round_half_even,
)
from chainlens.operators.vendors import VENDOR_RISK_SUMMARY_SQL, ranked

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price")
FLAGGED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "review_score",
    "payment_value",
    "is_risk_flag",
    "risk_reason",
    "exposure_usd",
)
ALLOCATED_COLUMNS = ITEM_COLUMNS + (
    "product_category_name",
    "is_risk_flag",
    "risk_reason",
    "exposure_usd",
    "item_share",
    "allocated_exposure_usd",
)
# What the per-seller and per-category summaries read of it.
SUMMED_COLUMNS = ("order_id", "seller_id", "product_category_name", "is_risk_flag", "allocated_exposure_usd")
SUMMARY_MEASURES = ("total_orders", "total_exposure_usd", "flagged_orders", "risk_rate", "risk_tier")

CANCELED_STATUSES = ("canceled", "unavailable")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order (rows equal on order_id are copies)."""
    require_columns(orders, ORDER_COLUMNS, "distinct_orders")
    return orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])


def worst_review(order_reviews: DataFrame) -> DataFrame:
    """Lowest non-NULL review score per order (repeats do not change a minimum)."""
    require_columns(order_reviews, ("order_id", "review_score"), "worst_review")
    return order_reviews.groupBy("order_id").agg(
        F.min("review_score").cast("double").alias("review_score")
    )


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Sum of non-NULL payment values per order over distinct
    (order_id, payment_sequential) payments; NULL when all are NULL."""
    require_columns(
        order_payments, ("order_id", "payment_sequential", "payment_value"), "order_payment_totals"
    )
    payments = order_payments.select("order_id", "payment_sequential", "payment_value").dropDuplicates(
        ["order_id", "payment_sequential"]
    )
    return payments.groupBy("order_id").agg(exact_sum("payment_value").alias("payment_value"))


def with_risk_flags(
    df: DataFrame,
    low_review: int = 2,
    canceled: tuple[str, ...] = CANCELED_STATUSES,
) -> DataFrame:
    """Adds risk_reason, is_risk_flag and exposure_usd to rows carrying
    order_status, review_score and payment_value (NULL payment -> 0)."""
    status = F.col("order_status")
    reason = (
        F.when(status.isin(*canceled), "canceled")
        .when((status == "delivered") & (F.col("review_score") <= low_review), "low_review")
        .otherwise("none")
    )
    return (
        df.withColumn("payment_value", F.coalesce(F.col("payment_value"), F.lit(0.0)))
        .withColumn("risk_reason", reason)
        .withColumn("is_risk_flag", F.col("risk_reason") != "none")
        .withColumn(
            "exposure_usd",
            F.when(F.col("is_risk_flag"), round_half_even("payment_value", 2)).otherwise(0.0),
        )
        .select(*FLAGGED_COLUMNS)
    )


def flag_orders(
    orders: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    low_review: int = 2,
    canceled: tuple[str, ...] = CANCELED_STATUSES,
) -> DataFrame:
    """Risk reason, flag and exposure per order.

    ``orders`` has one row per order, ``reviews`` and ``payments`` are the
    per-order frames of ``worst_review`` and ``order_payment_totals``.
    """
    joined = orders.join(reviews, "order_id", "left").join(payments, "order_id", "left")
    return with_risk_flags(joined, low_review, canceled)


def order_risk_flags(
    orders: DataFrame, order_reviews: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Flags from the raw order, review and payment tables."""
    return flag_orders(
        distinct_orders(orders), worst_review(order_reviews), order_payment_totals(order_payments)
    )


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Item rows projected to the allocation columns, copies removed.

    The rows are dealt out by order first; removing copies, adding up an
    order's prices and joining its flags then share that one shuffle.
    """
    require_columns(order_items, ITEM_COLUMNS, "distinct_items")
    return order_items.select(*ITEM_COLUMNS).repartition("order_id").distinct()


def items_with_category(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the product category, keeping items whose product is unknown."""
    return items.join(
        catalog.select("product_id", "product_category_name"), "product_id", "left"
    )


def allocate_exposure(
    flagged: DataFrame, items: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Spreads each order's exposure over its items in proportion to price.

    ``items`` are distinct item rows, best dealt out by order as
    ``distinct_items`` leaves them; their category comes from ``catalog`` or,
    without one, from the items themselves.
    """
    order_price = F.sum("price").over(Window.partitionBy("order_id"))
    share = F.coalesce(ratio("price", "_order_price"), F.lit(0.0))
    allocated = (
        items.withColumn("_order_price", F.when(F.col("order_id").isNotNull(), order_price))
        .join(flagged.select("order_id", "is_risk_flag", "risk_reason", "exposure_usd"), "order_id", "left")
        .withColumn("item_share", share)
        .withColumn(
            "allocated_exposure_usd",
            round_half_even(F.col("item_share") * F.col("exposure_usd"), 2),
        )
    )
    if catalog is not None:
        allocated = items_with_category(allocated, catalog)
    return allocated.select(*ALLOCATED_COLUMNS)


SCORED_DAYS = 90
PRIOR_ORDERS = 20.0


def seller_risk_history(
    flagged: DataFrame, items: DataFrame, scored_days: int = SCORED_DAYS, prior_orders: float = PRIOR_ORDERS
) -> DataFrame:
    """The risk model: each seller's share of flagged orders before the
    scored days, drawn towards the share of all orders as if
    ``prior_orders`` average ones had been added.

    The row with a NULL seller holds the overall share; it stands for orders
    whose sellers have no history.
    """
    earlier = with_totals(flagged, _scored_from(flagged, scored_days)).filter(
        F.to_date("order_purchase_timestamp") < F.col("_from")
    )
    overall = earlier.agg(F.coalesce(F.avg(F.col("is_risk_flag").cast("double")), F.lit(0.5)).alias("_overall"))
    sellers = items.select("order_id", "seller_id").filter(F.col("seller_id").isNotNull()).distinct()
    history = sellers.join(earlier.select("order_id", "is_risk_flag"), "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("is_risk_flag")).alias("flagged")
    )
    share = (F.col("flagged") + prior_orders * F.col("_overall")) / (F.col("orders") + prior_orders)
    known = with_totals(history, overall).select("seller_id", share.alias("risk"))
    return known.unionByName(overall.select(F.lit(None).cast("string").alias("seller_id"), F.col("_overall").alias("risk")))


def _scored_from(flagged: DataFrame, scored_days: int) -> DataFrame:
    """The first purchase date of the orders to score, in one row."""
    return flagged.agg(F.date_sub(F.max(F.to_date("order_purchase_timestamp")), scored_days - 1).alias("_from"))


def score_new_orders(
    flagged: DataFrame, items: DataFrame, history: DataFrame, scored_days: int = SCORED_DAYS
) -> DataFrame:
    """Chance that each order of the latest ``scored_days`` ends flagged: the
    mean risk of its sellers.  Only earlier orders and what is known at
    purchase count; the actual outcome is returned beside it."""
    new = with_totals(flagged, _scored_from(flagged, scored_days)).filter(
        F.to_date("order_purchase_timestamp") >= F.col("_from")
    )
    sellers = items.select("order_id", "seller_id").filter(F.col("seller_id").isNotNull()).distinct()
    overall = history.filter(F.col("seller_id").isNull()).agg(F.max("risk").alias("_overall"))
    risks = sellers.join(history.filter(F.col("seller_id").isNotNull()), "seller_id", "left")
    risks = with_totals(risks, overall).groupBy("order_id").agg(
        exact_mean(F.coalesce("risk", "_overall")).alias("_risk")
    )
    return with_totals(new.join(risks, "order_id", "left"), overall).select(
        "order_id", F.coalesce("_risk", "_overall").alias("risk_score"), "is_risk_flag"
    )


def risk_tier(rate: F.Column, high: float = 0.20, medium: float = 0.10) -> F.Column:
    """High / Medium / Low from a rounded rate, inclusive bounds."""
    return (
        F.when(rate >= high, "High Risk").when(rate >= medium, "Medium Risk").otherwise("Low Risk")
    )


def exposure_per_order(allocated: DataFrame, *keys: str) -> DataFrame:
    """Flag and allocated exposure of each order within its ``keys`` (which include the order)."""
    return allocated.groupBy(*keys).agg(
        F.max("is_risk_flag").alias("_flag"),
        F.sum(F.col("allocated_exposure_usd").cast(EXACT_SUM_TYPE)).alias("_exp"),
    )


def with_risk_rate(totals: DataFrame, *keys: str, high: float = 0.20, medium: float = 0.10) -> DataFrame:
    """Rounded exposure, risk rate and tier from total_orders, flagged_orders and _exposure."""
    rate = round_half_even(ratio("flagged_orders", "total_orders"), 4)
    return totals.select(
        *keys,
        "total_orders",
        round_half_even("_exposure", 2).alias("total_exposure_usd"),
        "flagged_orders",
        rate.alias("risk_rate"),
    ).withColumn("risk_tier", risk_tier(F.col("risk_rate"), high, medium))


def exposure_summary(
    allocated: DataFrame, key: str, high: float = 0.20, medium: float = 0.10
) -> DataFrame:
    """Per non-NULL ``key``: distinct orders, allocated exposure, distinct
    flagged orders, rounded risk rate and tier."""
    per_order = exposure_per_order(allocated.filter(F.col(key).isNotNull()), key, "order_id")
    agg = per_order.groupBy(key).agg(
        F.count("order_id").alias("total_orders"),
        F.coalesce(F.sum("_exp").cast("double"), F.lit(0.0)).alias("_exposure"),
        count_where(F.col("_flag")).alias("flagged_orders"),
    )
    return with_risk_rate(agg, key, high=high, medium=medium)


def seller_risk_summary(allocated: DataFrame) -> DataFrame:
    """Exposure summary per seller (NULL sellers left out)."""
    return exposure_summary(allocated, "seller_id")


def category_risk_summary(allocated: DataFrame) -> DataFrame:
    """Exposure summary per product category (items without a category left out)."""
    return exposure_summary(allocated, "product_category_name")


def order_risk_kpis(flagged: DataFrame) -> DataFrame:
    """One row: orders, flagged orders, flag rate and order-level exposure.

    ``flagged`` has one row per order (as ``flag_orders`` builds it), so
    counting rows counts distinct orders without another shuffle.
    """
    agg = flagged.agg(
        F.count("order_id").alias("total_orders"),
        count_where(F.col("is_risk_flag")).alias("flagged_orders"),
        F.coalesce(exact_sum("exposure_usd"), F.lit(0.0)).alias("_exposure"),
    )
    return agg.select(
        "total_orders",
        "flagged_orders",
        ratio("flagged_orders", "total_orders").alias("flag_rate"),
        round_half_even("_exposure", 2).alias("total_exposure_usd"),
    )


def risk_reason_breakdown(flagged: DataFrame) -> DataFrame:
    """Exactly two rows, canceled and low_review: orders and exposure."""
    def orders_with(reason: str):
        return count_where(F.col("risk_reason") == reason)

    def exposure_of(reason: str):
        return F.coalesce(
            exact_sum(F.when(F.col("risk_reason") == reason, F.col("exposure_usd"))), F.lit(0.0)
        )

    wide = flagged.agg(
        orders_with("canceled").alias("c_orders"),
        exposure_of("canceled").alias("c_exp"),
        orders_with("low_review").alias("l_orders"),
        exposure_of("low_review").alias("l_exp"),
    )
    long = wide.selectExpr(
        "stack(2, 'canceled', c_orders, c_exp, 'low_review', l_orders, l_exp) "
        "AS (risk_reason, orders, exposure_usd)"
    )
    return long.select(
        "risk_reason",
        F.col("orders").cast("bigint").alias("orders"),
        round_half_even("exposure_usd", 2).alias("exposure_usd"),
    )


def tier_distribution(summary: DataFrame) -> DataFrame:
    """Members and exposure per tier, plus a total row with a NULL tier.

    The total is a global aggregate, so it is present (0 members) even when
    the summary is empty.
    """
    measures = [
        F.count(F.lit(1)).alias("members"),
        round_half_even(F.coalesce(exact_sum("total_exposure_usd"), F.lit(0.0)), 2).alias(
            "total_exposure_usd"
        ),
    ]
    per_tier = summary.filter(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(*measures)
    total = summary.agg(*measures).select(
        F.lit(None).cast("string").alias("risk_tier"), "members", "total_exposure_usd"
    )
    return per_tier.unionByName(total)


def top_risk_sellers(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most allocated exposure, ties by seller_id."""
    return ranked(
        summary,
        [F.col("total_exposure_usd").desc_nulls_last(), F.col("seller_id").asc()],
        n,
        ["seller_id", "total_exposure_usd", "risk_rate", "risk_tier"],
    )


def top_risk_categories(summary: DataFrame, n: int = 15, include=None) -> DataFrame:
    """The ``n`` categories with the most allocated exposure, optionally among ``include``."""
    if include is not None:
        summary = summary.filter(F.col("product_category_name").isin(list(include)))
    return ranked(
        summary,
        [F.col("total_exposure_usd").desc_nulls_last(), F.col("product_category_name").asc()],
        n,
        ["product_category_name", "total_exposure_usd", "risk_rate", "risk_tier"],
    )


def seller_risk_quadrant(summary: DataFrame) -> DataFrame:
    """Points for the risk-rate versus volume chart; every seller kept."""
    return summary.select("seller_id", "risk_rate", "total_orders", "total_exposure_usd", "risk_tier")


def translate_categories(summary: DataFrame, translation: DataFrame) -> DataFrame:
    """Adds ``category_english``, falling back to the stored name."""
    names = translation.select("product_category_name", "product_category_name_english")
    return summary.join(names, "product_category_name", "left").select(
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "category_english"
        ),
        *SUMMARY_MEASURES,
    )


def monthly_order_exposure_trend(flagged: DataFrame, periods: int = 3) -> DataFrame:
    """Orders, flagged orders and exposure per purchase month, with a moving
    average of exposure over this and the previous month rows.

    ``flagged`` has one row per order.  The window runs over the monthly
    aggregate (one row per month, a few hundred at most), never over order
    rows, so its single partition stays small at any data size.
    """
    monthly = flagged.groupBy(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month")
    ).agg(
        F.count("order_id").alias("orders"),
        count_where(F.col("is_risk_flag")).alias("flagged_orders"),
        round_half_even(F.coalesce(exact_sum("exposure_usd"), F.lit(0.0)), 2).alias("exposure_usd"),
    )
    w = Window.orderBy("year_month").rowsBetween(-(periods - 1), Window.currentRow)
    exact = F.avg(F.col("exposure_usd").cast(EXACT_SUM_TYPE)).over(w).cast("double")
    return monthly.withColumn("moving_avg_exposure_3mo", round_half_even(exact, 2))


def state_order_risk(seller_summary: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller risk summed by stored seller state (unknown or NULL -> NULL)."""
    states = sellers.select("seller_id", "seller_state")
    return (
        seller_summary.join(states, "seller_id", "left")
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.sum("total_orders").alias("seller_orders"),
            F.sum("flagged_orders").alias("flagged_orders"),
            round_half_even(F.coalesce(exact_sum("total_exposure_usd"), F.lit(0.0)), 2).alias(
                "total_exposure_usd"
            ),
            count_where(F.col("risk_tier") == "High Risk").alias("high_risk_sellers"),
        )
    )


def seller_risk_scorecard(
    vendor_summary: DataFrame, seller_summary: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Lead-time risk and order risk side by side for every seller present
    in either summary, with the seller's state."""
    lead = vendor_summary.select(
        "seller_id",
        F.col("risk_tier").alias("vendor_risk_tier"),
        "stockout_exposure_usd",
        "on_time_rate",
    )
    order = seller_summary.select(
        "seller_id",
        F.col("risk_tier").alias("order_risk_tier"),
        F.col("total_exposure_usd").alias("order_exposure_usd"),
        "risk_rate",
    )
    states = sellers.select("seller_id", "seller_state")
    return (
        lead.join(order, "seller_id", "full_outer")
        .join(states, "seller_id", "left")
        .select(
            "seller_id", "seller_state", "vendor_risk_tier", "stockout_exposure_usd",
            "on_time_rate", "order_risk_tier", "order_exposure_usd", "risk_rate",
        )
    )


# Reference SQL (DuckDB).  rhe(x, d) is written round_even(x * 10^d, 0) / 10^d.

ORDER_RISK_FLAGS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM shop_orders),
r AS (SELECT order_id, min(review_score)::DOUBLE AS review_score FROM order_reviews GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS payment_value
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id),
f AS (
  SELECT o.*, r.review_score, coalesce(p.payment_value, 0.0) AS payment_value,
         CASE WHEN o.order_status IN ('canceled', 'unavailable') THEN 'canceled'
              WHEN o.order_status = 'delivered' AND r.review_score <= 2 THEN 'low_review'
              ELSE 'none' END AS risk_reason
  FROM o LEFT JOIN r ON o.order_id = r.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, review_score, payment_value,
       risk_reason <> 'none' AS is_risk_flag, risk_reason,
       CASE WHEN risk_reason <> 'none' THEN round_even(payment_value * 100, 0) / 100 + 0.0 ELSE 0.0 END AS exposure_usd
FROM f
"""

ITEM_EXPOSURE_ALLOCATION_SQL = """
WITH f AS (""" + ORDER_RISK_FLAGS_SQL + """),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM order_items),
t AS (SELECT order_id, sum(price) AS tot FROM i GROUP BY order_id),
a AS (
  SELECT i.*, c.product_category_name, f.is_risk_flag, f.risk_reason, f.exposure_usd,
         coalesce(CASE WHEN t.tot <> 0 THEN i.price / t.tot END, 0.0) AS item_share
  FROM i LEFT JOIN product_catalog c ON i.product_id = c.product_id
  LEFT JOIN f ON i.order_id = f.order_id LEFT JOIN t ON i.order_id = t.order_id)
SELECT *, round_even(item_share * exposure_usd * 100, 0) / 100 + 0.0 AS allocated_exposure_usd FROM a
"""


def _summary_sql(key: str) -> str:
    return """
WITH a AS (""" + ITEM_EXPOSURE_ALLOCATION_SQL + """),
g AS (
  SELECT """ + key + """, count(DISTINCT order_id)::BIGINT AS total_orders,
         coalesce(sum(allocated_exposure_usd), 0) AS e,
         count(DISTINCT CASE WHEN is_risk_flag THEN order_id END)::BIGINT AS flagged_orders
  FROM a WHERE """ + key + """ IS NOT NULL GROUP BY 1),
h AS (
  SELECT """ + key + """, total_orders, round_even(e * 100, 0) / 100 + 0.0 AS total_exposure_usd,
         flagged_orders, round_even(flagged_orders / total_orders * 10000, 0) / 10000 + 0.0 AS risk_rate
  FROM g)
SELECT *, CASE WHEN risk_rate >= 0.2 THEN 'High Risk' WHEN risk_rate >= 0.1 THEN 'Medium Risk'
               ELSE 'Low Risk' END AS risk_tier
FROM h
"""


SELLER_EXPOSURE_SUMMARY_SQL = _summary_sql("seller_id")
CATEGORY_EXPOSURE_SUMMARY_SQL = _summary_sql("product_category_name")

ORDER_RISK_KPIS_SQL = """
SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
       count(DISTINCT CASE WHEN is_risk_flag THEN order_id END)::BIGINT AS flagged_orders,
       count(DISTINCT CASE WHEN is_risk_flag THEN order_id END) / nullif(count(DISTINCT order_id), 0) AS flag_rate,
       round_even(coalesce(sum(exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd
FROM (""" + ORDER_RISK_FLAGS_SQL + """)
"""

RISK_REASON_BREAKDOWN_SQL = """
WITH f AS (""" + ORDER_RISK_FLAGS_SQL + """),
r AS (SELECT * FROM (VALUES ('canceled'), ('low_review')) v(risk_reason))
SELECT r.risk_reason, count(DISTINCT f.order_id)::BIGINT AS orders,
       round_even(coalesce(sum(f.exposure_usd), 0) * 100, 0) / 100 + 0.0 AS exposure_usd
FROM r LEFT JOIN f ON f.risk_reason = r.risk_reason GROUP BY r.risk_reason
"""


def _tier_distribution_sql(summary_sql: str) -> str:
    return """
SELECT risk_tier, count(*)::BIGINT AS members,
       round_even(coalesce(sum(total_exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd
FROM (""" + summary_sql + """) GROUP BY ROLLUP (risk_tier)
"""


SELLER_TIER_DISTRIBUTION_SQL = _tier_distribution_sql(SELLER_EXPOSURE_SUMMARY_SQL)
CATEGORY_TIER_DISTRIBUTION_SQL = _tier_distribution_sql(CATEGORY_EXPOSURE_SUMMARY_SQL)

TOP_RISK_SELLERS_SQL = """
SELECT (row_number() OVER (ORDER BY total_exposure_usd DESC NULLS LAST, seller_id))::INT AS rank,
       seller_id, total_exposure_usd, risk_rate, risk_tier
FROM (""" + SELLER_EXPOSURE_SUMMARY_SQL + """) QUALIFY rank <= 10
"""

TOP_RISK_CATEGORIES_SQL = """
SELECT (row_number() OVER (ORDER BY total_exposure_usd DESC NULLS LAST, product_category_name))::INT AS rank,
       product_category_name, total_exposure_usd, risk_rate, risk_tier
FROM (""" + CATEGORY_EXPOSURE_SUMMARY_SQL + """) QUALIFY rank <= 15
"""

SELLER_RISK_QUADRANT_SQL = """
SELECT seller_id, risk_rate, total_orders, total_exposure_usd, risk_tier
FROM (""" + SELLER_EXPOSURE_SUMMARY_SQL + """)
"""

CATEGORY_EXPOSURE_ENGLISH_SQL = """
SELECT s.product_category_name,
       coalesce(t.product_category_name_english, s.product_category_name) AS category_english,
       s.total_orders, s.total_exposure_usd, s.flagged_orders, s.risk_rate, s.risk_tier
FROM (""" + CATEGORY_EXPOSURE_SUMMARY_SQL + """) s
LEFT JOIN category_translation t ON s.product_category_name = t.product_category_name
"""

MONTHLY_ORDER_EXPOSURE_TREND_SQL = """
WITH m AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
         count(DISTINCT order_id)::BIGINT AS orders,
         count(DISTINCT CASE WHEN is_risk_flag THEN order_id END)::BIGINT AS flagged_orders,
         round_even(coalesce(sum(exposure_usd), 0) * 100, 0) / 100 + 0.0 AS exposure_usd
  FROM (""" + ORDER_RISK_FLAGS_SQL + """) GROUP BY 1)
SELECT *, round_even(avg(exposure_usd::DECIMAL(28,10)) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE * 100, 0) / 100 + 0.0
          AS moving_avg_exposure_3mo
FROM m
"""

SELLER_RISK_SCORECARD_SQL = """
SELECT coalesce(v.seller_id, s.seller_id) AS seller_id, st.seller_state,
       v.risk_tier AS vendor_risk_tier, v.stockout_exposure_usd, v.on_time_rate,
       s.risk_tier AS order_risk_tier, s.total_exposure_usd AS order_exposure_usd, s.risk_rate
FROM (""" + VENDOR_RISK_SUMMARY_SQL + """) v
FULL OUTER JOIN (""" + SELLER_EXPOSURE_SUMMARY_SQL + """) s ON v.seller_id = s.seller_id
LEFT JOIN sellers st ON coalesce(v.seller_id, s.seller_id) = st.seller_id
"""

STATE_ORDER_RISK_SQL = """
SELECT st.seller_state, count(*)::BIGINT AS sellers, sum(s.total_orders)::BIGINT AS seller_orders,
       sum(s.flagged_orders)::BIGINT AS flagged_orders,
       round_even(coalesce(sum(s.total_exposure_usd), 0) * 100, 0) / 100 + 0.0 AS total_exposure_usd,
       count(*) FILTER (WHERE s.risk_tier = 'High Risk')::BIGINT AS high_risk_sellers
FROM (""" + SELLER_EXPOSURE_SUMMARY_SQL + """) s LEFT JOIN sellers st ON s.seller_id = st.seller_id
GROUP BY st.seller_state
"""

"""Integrity checks of the marketplace order tables, run before the risk jobs.

The report has exactly one row per (table, rule), with the number of
violating rows (0 if none), so it can be compared run over run.

Scale notes: per table, one aggregate over its distinct rows gives the
distinct count and a conditional count per rule, and a plain count gives
the total (repeated rows are the difference); the "unknown order" rules are
anti-joins against the distinct order ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.numeric import count_where

MICROS_PER_DAY = 86_400_000_000.0


def _rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turns a one-row frame with one column per rule into (table, rule, n) rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(
        f"stack({len(rules)}, {pairs}) AS (rule, violating_rows)"
    ).select(
        F.lit(table).alias("table_name"),
        "rule",
        F.col("violating_rows").cast("bigint").alias("violating_rows"),
    )


def order_data_quality_report(
    orders: DataFrame,
    order_items: DataFrame,
    order_reviews: DataFrame,
    order_payments: DataFrame,
    max_lead_days: float = 200.0,
) -> DataFrame:
    """Counts of rows breaking the integrity rules, 13 rows in all.

    * ``repeated_row``: rows that copy an earlier identical row (a row
      present three times counts 2), for all four tables.
    * ``unknown_order``: item, review and payment rows whose order_id is not
      in the order table.
    * orders: delivered before purchase, lead time over ``max_lead_days``,
      status delivered without a delivery time (distinct rows).
    * items: NULL price, NULL seller; reviews: NULL score (distinct rows).
    """
    order_ids = orders.select("order_id").distinct()

    def checked(df: DataFrame, rules: dict) -> DataFrame:
        """One row: repeated rows and the count of distinct rows breaking
        each rule.  Rows are told apart by a 256-bit hash taken at the scan,
        so no text is shuffled."""
        marked = df.select(
            F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("_row"),
            *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in rules.items()],
        )
        distinct = marked.groupBy("_row", *rules).agg(F.count(F.lit(1)).alias("_copies"))
        return distinct.agg(
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_row"),
            *[count_where(F.col(name)).alias(name) for name in rules],
        )

    def unknown(df: DataFrame) -> DataFrame:
        return df.select("order_id").join(order_ids, "order_id", "left_anti").agg(
            F.count(F.lit(1)).alias("unknown_order")
        )

    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    lead_days = F.timestamp_diff("MICROSECOND", purchased, delivered) / F.lit(MICROS_PER_DAY)
    order_rules = {
        "delivered_before_purchase": delivered < purchased,
        "lead_time_over_200_days": lead_days > max_lead_days,
        "delivered_without_time": (F.col("order_status") == "delivered") & delivered.isNull(),
    }
    item_rules = {
        "null_price": F.col("price").isNull(),
        "null_seller": F.col("seller_id").isNull(),
    }
    review_rules = {"null_score": F.col("review_score").isNull()}

    parts = [
        _rows("shop_orders", checked(orders, order_rules), ["repeated_row", *order_rules]),
        _rows("order_items", checked(order_items, item_rules), ["repeated_row", *item_rules]),
        _rows("order_items", unknown(order_items), ["unknown_order"]),
        _rows("order_reviews", checked(order_reviews, review_rules), ["repeated_row", *review_rules]),
        _rows("order_reviews", unknown(order_reviews), ["unknown_order"]),
        _rows("order_payments", checked(order_payments, {}), ["repeated_row"]),
        _rows("order_payments", unknown(order_payments), ["unknown_order"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB).

ORDER_DATA_QUALITY_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
ids AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT 'shop_orders' AS table_name, 'repeated_row' AS rule,
       ((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o))::BIGINT AS violating_rows
UNION ALL SELECT 'shop_orders', 'delivered_before_purchase',
       (SELECT count(*) FROM o WHERE order_delivered_customer_date < order_purchase_timestamp)::BIGINT
UNION ALL SELECT 'shop_orders', 'lead_time_over_200_days',
       (SELECT count(*) FROM o WHERE date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 > 200)::BIGINT
UNION ALL SELECT 'shop_orders', 'delivered_without_time',
       (SELECT count(*) FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)::BIGINT
UNION ALL SELECT 'order_items', 'repeated_row',
       ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT
UNION ALL SELECT 'order_items', 'unknown_order',
       (SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM ids) OR order_id IS NULL)::BIGINT
UNION ALL SELECT 'order_items', 'null_price',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items) WHERE price IS NULL)::BIGINT
UNION ALL SELECT 'order_items', 'null_seller',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items) WHERE seller_id IS NULL)::BIGINT
UNION ALL SELECT 'order_reviews', 'repeated_row',
       ((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)))::BIGINT
UNION ALL SELECT 'order_reviews', 'unknown_order',
       (SELECT count(*) FROM order_reviews WHERE order_id NOT IN (SELECT order_id FROM ids) OR order_id IS NULL)::BIGINT
UNION ALL SELECT 'order_reviews', 'null_score',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NULL)::BIGINT
UNION ALL SELECT 'order_payments', 'repeated_row',
       ((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)))::BIGINT
UNION ALL SELECT 'order_payments', 'unknown_order',
       (SELECT count(*) FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM ids) OR order_id IS NULL)::BIGINT
"""

"""Competitive price position and price summaries.

The monthly product price panel is enriched with the gap between a
product's price (and freight) and the mean of its competitors', and a
market-position label; summaries per category and per product report
volume, revenue, gaps, positions and the price-volume correlation.

Semantics worth knowing:

* The competitor mean skips NULL competitors; all NULL gives NULL.
* The label is taken from the gap after rounding; a NULL gap is
  "At Market".
* Summary means of gaps average the already rounded gaps.
* Sums and means of money are taken over exact decimals, so a mean that
  lands exactly on a rounding tie rounds the same way whatever the
  partitioning (a float sum would flip such ties with row order).
* The correlation is NULL (never an error) for groups with under 5 rows,
  under 2 distinct prices, or constant quantity.  It is built from the
  regression sums, because ``corr`` raises on constant input under ANSI
  mode.  "At least 2 distinct prices" is tested as min < max, which needs
  no distinct aggregation.

Scale notes: each summary is one hash aggregate with a map-side partial
step, so one very large category is combined in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.checks import require_columns
from chainlens.functions.frames import with_totals
from chainlens.functions.numeric import (
    count_where,
    exact_mean,
    exact_sum,
    pearson,
    ratio,
    round_half_even,
    row_mean,
)
from chainlens.operators.vendors import ranked

PRICE_COMPETITORS = ("comp_1", "comp_2", "comp_3")
FREIGHT_COMPETITORS = ("fp1", "fp2", "fp3")

SUMMARY_MEASURES = (
    "total_qty",
    "total_revenue",
    "avg_unit_price",
    "avg_freight_price",
    "avg_price_vs_competitor",
    "avg_freight_vs_competitor",
    "above_market_count",
    "at_market_count",
    "below_market_count",
    "price_volume_correlation",
    "avg_product_score",
    "avg_customers",
    "holiday_qty_share",
    "record_count",
)


def price_position(
    prices: DataFrame,
    competitors: tuple[str, ...] = PRICE_COMPETITORS,
    tolerance: float = 5.0,
) -> DataFrame:
    """Adds the competitor mean, the rounded gap and the market position."""
    gap = F.col("price_vs_competitor")
    position = (
        F.when(gap > tolerance, "Above Market")
        .when(gap < -tolerance, "Below Market")
        .otherwise("At Market")
    )
    return (
        prices.withColumn("avg_competitor_price", row_mean(competitors))
        .withColumn(
            "price_vs_competitor",
            round_half_even(F.col("unit_price") - F.col("avg_competitor_price"), 2),
        )
        .withColumn("price_position", position)
    )


def freight_position(
    prices: DataFrame, competitors: tuple[str, ...] = FREIGHT_COMPETITORS
) -> DataFrame:
    """Adds the competitor freight mean and the rounded freight gap."""
    return prices.withColumn("avg_competitor_freight", row_mean(competitors)).withColumn(
        "freight_vs_competitor",
        round_half_even(F.col("freight_price") - F.col("avg_competitor_freight"), 2),
    )


# Panel columns the summaries read.  (product_id, month_year) is the panel
# key: rows equal on it are copies, so deduplicating this projection is exact
# and lets the scan skip the other columns.
SUMMARY_INPUT_COLUMNS = (
    "product_id", "month_year", "product_category_name", "qty", "total_price",
    "freight_price", "unit_price", "product_score", "customers", "holiday", "month",
    "year", "comp_1", "comp_2", "comp_3", "fp1", "fp2", "fp3",
)


def enrich_prices(retail_prices: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct panel rows with price and freight position and revenue
    (the stated total price, not recomputed).  Input columns are kept, or
    only ``columns`` (which must include the panel key) when given."""
    require_columns(retail_prices, columns or SUMMARY_INPUT_COLUMNS, "enrich_prices")
    panel = retail_prices.select(*columns) if columns is not None else retail_prices
    return freight_position(price_position(panel.distinct())).withColumn(
        "revenue", F.col("total_price")
    )


def correlation_expr(min_rows: int = 5):
    """Aggregate: Pearson r of unit_price and qty over complete pairs, 3 dp;
    NULL with under ``min_rows`` rows (all rows count), under 2 distinct
    prices (tested as min < max) or constant quantity."""
    price = F.col("unit_price")
    enough = (F.count(F.lit(1)) >= min_rows) & (F.min(price) < F.max(price))
    return F.when(enough, round_half_even(pearson("qty", "unit_price"), 3))


def price_volume_correlation(enriched: DataFrame, by: str, min_rows: int = 5) -> DataFrame:
    """Price-volume correlation per non-NULL ``by`` value."""
    return (
        enriched.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(correlation_expr(min_rows).alias("price_volume_correlation"))
    )


def _summary_aggs(min_rows: int = 5) -> list:
    qty = F.col("qty")
    position = F.col("price_position")
    total_qty = F.sum(qty)
    return [
        total_qty.alias("total_qty"),
        round_half_even(exact_sum("revenue"), 2).alias("total_revenue"),
        round_half_even(exact_mean("unit_price"), 2).alias("avg_unit_price"),
        round_half_even(exact_mean("freight_price"), 2).alias("avg_freight_price"),
        round_half_even(exact_mean("price_vs_competitor"), 2).alias("avg_price_vs_competitor"),
        round_half_even(exact_mean("freight_vs_competitor"), 2).alias("avg_freight_vs_competitor"),
        count_where(position == "Above Market").alias("above_market_count"),
        count_where(position == "At Market").alias("at_market_count"),
        count_where(position == "Below Market").alias("below_market_count"),
        correlation_expr(min_rows).alias("price_volume_correlation"),
        round_half_even(exact_mean("product_score"), 2).alias("avg_product_score"),
        round_half_even(F.avg("customers"), 2).alias("avg_customers"),
        F.when(
            total_qty > 0,
            round_half_even(
                ratio(F.coalesce(F.sum(F.when(F.col("holiday") == 1, qty)), F.lit(0)), total_qty), 4
            ),
        )
        .otherwise(0.0)
        .alias("holiday_qty_share"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def category_price_summary(enriched: DataFrame) -> DataFrame:
    """The 14 measures per non-NULL category."""
    return (
        enriched.filter(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(*_summary_aggs())
    )


def product_price_summary(
    enriched: DataFrame, order_by: tuple[str, ...] = ("year", "month")
) -> DataFrame:
    """The 14 measures per product, then the category of its first row in
    ``order_by`` order (by default the earliest year and month)."""
    first_category = F.min_by("product_category_name", F.struct(*order_by))
    return (
        enriched.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*_summary_aggs(), first_category.alias("product_category_name"))
    )


def price_gap_profile(enriched: DataFrame) -> DataFrame:
    """One row: records, distinct categories, min / max / mean gap."""
    return enriched.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("product_category_name").alias("category_count"),
        F.min("price_vs_competitor").alias("min_gap"),
        F.max("price_vs_competitor").alias("max_gap"),
        exact_mean("price_vs_competitor").alias("mean_gap"),
    )


def price_position_counts(enriched: DataFrame) -> DataFrame:
    """Price records per market position."""
    return enriched.groupBy("price_position").agg(F.count(F.lit(1)).alias("records"))


def pricing_kpis(category_summary: DataFrame, product_summary: DataFrame) -> DataFrame:
    """Total revenue, categories, products and the unweighted mean of the
    categories' mean gaps."""
    cats = category_summary.agg(
        round_half_even(F.coalesce(exact_sum("total_revenue"), F.lit(0.0)), 2).alias("total_revenue"),
        F.count(F.lit(1)).alias("category_count"),
        round_half_even(exact_mean("avg_price_vs_competitor"), 2).alias("mean_category_gap"),
    )
    prods = product_summary.agg(F.count(F.lit(1)).alias("product_count"))
    return with_totals(cats, prods).select(
        "total_revenue", "category_count", "product_count", "mean_category_gap"
    )


def price_position_by_category(category_summary: DataFrame) -> DataFrame:
    """The three position counts per category as rows."""
    long = category_summary.unpivot(
        ["product_category_name"],
        ["above_market_count", "at_market_count", "below_market_count"],
        "_measure",
        "records",
    )
    position = (
        F.when(F.col("_measure") == "above_market_count", "Above Market")
        .when(F.col("_measure") == "at_market_count", "At Market")
        .otherwise("Below Market")
    )
    return long.select("product_category_name", position.alias("price_position"), "records")


def correlation_ranking(category_summary: DataFrame) -> DataFrame:
    """Every category ranked by correlation, most positive first, NULL last
    (categories are few, so a plain window numbers them)."""
    order = [
        F.col("price_volume_correlation").desc_nulls_last(),
        F.col("product_category_name").asc(),
    ]
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return category_summary.withColumn("rank", rank).select(
        "rank", "product_category_name", "price_volume_correlation", "record_count"
    )


def category_price_elasticity(prices: DataFrame, min_records: int = 5) -> DataFrame:
    """Per category, the percentage by which volume moves when a product's
    own price moves by one percent.

    The slope of log quantity on log price with a level of its own for each
    product: products' co-moments are taken around their own means and added
    up, so one aggregate per product feeds one per category.  NULL with fewer
    than ``min_records`` rows or if no product ever changes its price.
    """
    rows = prices.select("product_category_name", "product_id", "month_year", "qty", "unit_price").filter(
        F.col("product_category_name").isNotNull() & (F.col("qty") > 0) & (F.col("unit_price") > 0)
    )
    price, qty, n = F.log("unit_price"), F.log("qty"), F.count(F.lit(1))
    moved = F.max("unit_price") > F.min("unit_price")
    per_product = rows.distinct().groupBy("product_category_name", "product_id").agg(
        n.alias("n"),
        F.when(moved, F.covar_pop(price, qty) * n).otherwise(0.0).alias("together"),
        F.when(moved, F.var_pop(price) * n).otherwise(0.0).alias("alone"),
    )
    slope = ratio(F.sum("together"), F.sum("alone"))
    return per_product.groupBy("product_category_name").agg(
        F.sum("n").alias("price_records"),
        F.count(F.lit(1)).alias("products"),
        F.when(F.sum("n") >= min_records, slope).alias("elasticity"),
    )


def top_products(product_summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties by product_id."""
    return ranked(
        product_summary,
        [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()],
        n,
        ["product_id", "product_category_name", "total_revenue", "total_qty"],
    )


# Reference SQL (DuckDB).  rhe(x, d) is written round_even(x * 10^d, 0) / 10^d.

PRICE_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM retail_prices),
a AS (
  SELECT *,
    (coalesce(comp_1, 0) + coalesce(comp_2, 0) + coalesce(comp_3, 0))
      / nullif((comp_1 IS NOT NULL)::INT + (comp_2 IS NOT NULL)::INT + (comp_3 IS NOT NULL)::INT, 0) AS avg_competitor_price,
    (coalesce(fp1, 0) + coalesce(fp2, 0) + coalesce(fp3, 0))
      / nullif((fp1 IS NOT NULL)::INT + (fp2 IS NOT NULL)::INT + (fp3 IS NOT NULL)::INT, 0) AS avg_competitor_freight
  FROM p),
b AS (
  SELECT *, round_even((unit_price - avg_competitor_price) * 100, 0) / 100 + 0.0 AS price_vs_competitor,
         round_even((freight_price - avg_competitor_freight) * 100, 0) / 100 + 0.0 AS freight_vs_competitor
  FROM a)
SELECT product_id, product_category_name, month_year, qty, total_price, freight_price, unit_price,
       product_weight_g, product_score, customers, weekday, weekend, holiday, month, year, volume,
       comp_1, ps1, fp1, comp_2, ps2, fp2, comp_3, ps3, fp3, lag_price,
       avg_competitor_price, price_vs_competitor,
       CASE WHEN price_vs_competitor > 5 THEN 'Above Market'
            WHEN price_vs_competitor < -5 THEN 'Below Market' ELSE 'At Market' END AS price_position,
       avg_competitor_freight, freight_vs_competitor, total_price AS revenue
FROM b
"""


def _price_summary_sql(key: str, extra: str = "") -> str:
    return """
WITH e AS (""" + PRICE_METRICS_SQL + """)
SELECT """ + key + """,
  sum(qty)::BIGINT AS total_qty,
  round_even(sum(revenue::DECIMAL(28,10))::DOUBLE * 100, 0) / 100 + 0.0 AS total_revenue,
  round_even(sum(unit_price::DECIMAL(28,10))::DOUBLE / count(unit_price) * 100, 0) / 100 + 0.0 AS avg_unit_price,
  round_even(sum(freight_price::DECIMAL(28,10))::DOUBLE / count(freight_price) * 100, 0) / 100 + 0.0 AS avg_freight_price,
  round_even(sum(price_vs_competitor::DECIMAL(28,10))::DOUBLE / count(price_vs_competitor) * 100, 0) / 100 + 0.0 AS avg_price_vs_competitor,
  round_even(sum(freight_vs_competitor::DECIMAL(28,10))::DOUBLE / count(freight_vs_competitor) * 100, 0) / 100 + 0.0 AS avg_freight_vs_competitor,
  count(*) FILTER (WHERE price_position = 'Above Market')::BIGINT AS above_market_count,
  count(*) FILTER (WHERE price_position = 'At Market')::BIGINT AS at_market_count,
  count(*) FILTER (WHERE price_position = 'Below Market')::BIGINT AS below_market_count,
  CASE WHEN count(*) >= 5 AND count(DISTINCT unit_price) >= 2
            AND regr_sxx(qty, unit_price) > 0 AND regr_syy(qty, unit_price) > 0
       THEN round_even(regr_sxy(qty, unit_price) / sqrt(regr_sxx(qty, unit_price) * regr_syy(qty, unit_price)) * 1000, 0) / 1000 + 0.0
  END AS price_volume_correlation,
  round_even(sum(product_score::DECIMAL(28,10))::DOUBLE / count(product_score) * 100, 0) / 100 + 0.0 AS avg_product_score,
  round_even(avg(customers) * 100, 0) / 100 + 0.0 AS avg_customers,
  CASE WHEN sum(qty) > 0
       THEN round_even(coalesce(sum(qty) FILTER (WHERE holiday = 1), 0) / sum(qty) * 10000, 0) / 10000 + 0.0
       ELSE 0.0 END AS holiday_qty_share,
  count(*)::BIGINT AS record_count""" + extra + """
FROM e WHERE """ + key + """ IS NOT NULL GROUP BY """ + key + """
"""


CATEGORY_PRICE_SUMMARY_SQL = _price_summary_sql("product_category_name")
PRODUCT_PRICE_SUMMARY_SQL = _price_summary_sql(
    "product_id",
    ",\n  arg_min_null(product_category_name, year * 100 + month) AS product_category_name",
)

PRICE_GAP_PROFILE_SQL = """
SELECT count(*)::BIGINT AS record_count, count(DISTINCT product_category_name)::BIGINT AS category_count,
       min(price_vs_competitor) AS min_gap, max(price_vs_competitor) AS max_gap,
       avg(price_vs_competitor) AS mean_gap
FROM (""" + PRICE_METRICS_SQL + """)
"""

PRICE_POSITION_COUNTS_SQL = """
SELECT price_position, count(*)::BIGINT AS records FROM (""" + PRICE_METRICS_SQL + """) GROUP BY 1
"""

PRICING_KPIS_SQL = """
SELECT round_even(coalesce(sum(total_revenue::DECIMAL(28,10))::DOUBLE, 0) * 100, 0) / 100 + 0.0 AS total_revenue,
       count(*)::BIGINT AS category_count,
       (SELECT count(*) FROM (""" + PRODUCT_PRICE_SUMMARY_SQL + """))::BIGINT AS product_count,
       round_even(sum(avg_price_vs_competitor::DECIMAL(28,10))::DOUBLE / count(avg_price_vs_competitor) * 100, 0) / 100 + 0.0 AS mean_category_gap
FROM (""" + CATEGORY_PRICE_SUMMARY_SQL + """)
"""

PRICE_POSITION_BY_CATEGORY_SQL = """
WITH c AS (""" + CATEGORY_PRICE_SUMMARY_SQL + """)
SELECT product_category_name, 'Above Market' AS price_position, above_market_count AS records FROM c
UNION ALL SELECT product_category_name, 'At Market', at_market_count FROM c
UNION ALL SELECT product_category_name, 'Below Market', below_market_count FROM c
"""

CORRELATION_RANKING_SQL = """
SELECT (row_number() OVER (ORDER BY price_volume_correlation DESC NULLS LAST, product_category_name))::INT AS rank,
       product_category_name, price_volume_correlation, record_count
FROM (""" + CATEGORY_PRICE_SUMMARY_SQL + """)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id))::INT AS rank,
       product_id, product_category_name, total_revenue, total_qty
FROM (""" + PRODUCT_PRICE_SUMMARY_SQL + """) QUALIFY rank <= 10
"""

CATEGORY_PRICE_ELASTICITY_SQL = """
WITH r AS (
  SELECT DISTINCT product_category_name, product_id, month_year, ln(qty) AS q, ln(unit_price) AS p, unit_price
  FROM retail_prices WHERE product_category_name IS NOT NULL AND qty > 0 AND unit_price > 0),
c AS (SELECT *, q - avg(q) OVER w AS dq, p - avg(p) OVER w AS dp,
             max(unit_price) OVER w > min(unit_price) OVER w AS moved
      FROM r WINDOW w AS (PARTITION BY product_category_name, product_id))
SELECT product_category_name, count(*)::BIGINT AS price_records, count(DISTINCT product_id)::BIGINT AS products,
       CASE WHEN count(*) >= 5 AND bool_or(moved)
            THEN sum(dq * dp) FILTER (WHERE moved) / sum(dp * dp) FILTER (WHERE moved) END AS elasticity
FROM c GROUP BY 1
"""

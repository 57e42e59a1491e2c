"""Products that are ordered together, and one aisle for each group of them.

Scale notes: a product in fewer orders than a pair needs cannot be in a pair
and is dropped before any pair is formed.  Pairs are formed within an order,
from the few products it has, so a product in a third of all orders adds as
many rows as it has orders.  Groups are found by letting each product's link jump
to where the next one leads, which doubles its length every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows
from chainlens.sources.stages import new_run_dir, write_stage

MIN_ORDERS = 3


def product_pairs(items: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every two products that share at least ``min_orders`` orders: companion_id,
    product_id and orders_together.

    Products rank by the number of their orders, ties by id; the companion is the
    higher one.  companion_rank is its rank, from 1.  Repeated rows, further units
    and rows without a product change nothing.
    """
    held = items.select("order_id", "product_id").filter(F.col("product_id").isNotNull()).distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("_orders"))
    ranked = number_rows(orders, [F.col("_orders").desc(), F.col("product_id").asc()], "_rank")
    ranked = ranked.filter(F.col("_orders") >= min_orders).select("product_id", "_rank")
    baskets = held.join(ranked, "product_id").groupBy("order_id").agg(F.sort_array(F.collect_set("_rank")).alias("_basket"))

    def with_later(rank: F.Column, place: F.Column) -> F.Column:
        later = F.slice("_basket", place + 2, F.size("_basket"))
        return F.transform(later, lambda other: F.struct(rank.alias("companion_rank"), other.alias("_rank")))

    pairs = baskets.filter(F.size("_basket") > 1).select(F.explode(F.flatten(F.transform("_basket", with_later))).alias("_pair"))
    counted = pairs.groupBy("_pair.companion_rank", "_pair._rank").agg(F.count("*").alias("orders_together"))
    companions = ranked.select(F.col("product_id").alias("companion_id"), F.col("_rank").alias("companion_rank"))
    return counted.filter(F.col("orders_together") >= min_orders).join(ranked, "_rank").join(companions, "companion_rank").select(
        "companion_id", "product_id", "orders_together", "companion_rank"
    )


def companion_groups(pairs: DataFrame) -> DataFrame:
    """Each product's companion, the one it shares the most orders with (ties go
    to the higher rank), and its anchor, where the companions lead."""
    spark = pairs.sparkSession
    best = F.max(F.struct("orders_together", (-F.col("companion_rank")).alias("_order"), "companion_id")).alias("_best")
    groups = pairs.groupBy("product_id").agg(best).select(
        "product_id", "_best.companion_id", "_best.orders_together", F.col("_best.companion_id").alias("anchor_id")
    )
    while True:
        path = new_run_dir(spark, "companions")
        write_stage(groups, path)
        groups = spark.read.schema(groups.schema).parquet(path)
        onward = groups.select(F.col("product_id").alias("anchor_id"), F.col("anchor_id").alias("_onward"))
        if groups.join(onward, "anchor_id", "left_semi").isEmpty():
            return groups
        groups = groups.join(onward, "anchor_id", "left").select(
            "product_id", "companion_id", "orders_together", F.coalesce("_onward", "anchor_id").alias("anchor_id")
        )


def companion_slots(groups: DataFrame, balances: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds the zone and aisle where a group's anchor has most of its stock
    (NULL quantities last, ties by smallest inventory_id); NULL if it has none."""
    place = locations.select("location_id", "aisle")
    first = F.min(F.struct(F.col("qty_on_hand").isNull(), -F.col("qty_on_hand"), "inventory_id", "zone", "aisle")).alias("_first")
    stocked = balances.join(place, "location_id").groupBy(F.col("product_id").alias("anchor_id")).agg(first)
    return groups.join(stocked, "anchor_id", "left").select(
        "product_id", "companion_id", "orders_together", "anchor_id",
        F.col("_first.zone").alias("target_zone"), F.col("_first.aisle").alias("target_aisle"),
    )

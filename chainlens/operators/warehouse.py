"""Warehouse operations: bins, stock balances, picking, replenishment,
ABC classes, slotting and the movement ledger.

Semantics worth knowing:

* The pick route is a plain ascending sort by zone, aisle, rack, shelf and
  bin, with no alternating direction; it ignores ``is_active``.
* ABC classes rank SKUs by units on hand (not sales) and cut on the share
  of SKUs with at least as many units; ties share the highest position,
  so a lone SKU or an all-tied catalog is Class C.
* A SKU with no stock row is critical under default thresholds in the
  replenishment alerts, but absent from the ABC classes.
* Movement types are compared trimmed and upper-cased; dock names and
  NULL locations are not bins.

Scale notes: stock is aggregated per SKU (partial aggregation) before it
meets the catalog, so a SKU stocked in many bins never fans out a join.
The ABC share needs a global cumulative count; it is taken over the
histogram of distinct unit totals with a range-partitioned running total
(``functions.ordering``), never with a single-partition window over SKUs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.checks import require_columns
from chainlens.functions.frames import with_totals
from chainlens.functions.numeric import count_where, round_half_up
from chainlens.functions.ordering import carry_forward, number_rows, running_total
from chainlens.sources.stages import new_run_dir, write_stage

INVENTORY_COLUMNS = (
    "inventory_id",
    "product_id",
    "location_id",
    "qty_on_hand",
    "qty_allocated",
    "last_updated",
)
LOCATION_COLUMNS = ("location_id", "zone", "aisle", "rack", "shelf", "bin", "is_active")

# Location names that are docks, not storage bins.
DOCKS = ("SUPPLIER_DOCK", "RECEIVING_DOCK")
# Movement types that take stock out of their source bin.
OUTBOUND_TYPES = ("PICK", "TRANSFER")

# Order statuses whose units still have to leave the warehouse.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing")

CRITICAL = "CRITICAL: Safety Stock Breached"
WARNING = "WARNING: Reorder Point Hit"
HEALTHY = "HEALTHY"

ABC_LABELS = ("Class A (Fast Mover)", "Class B (Medium Mover)", "Class C (Slow Mover)")
SLOTTING_LABELS = (
    "Class A (Fast Mover -> Slot near Dock / Zone A)",
    "Class B (Medium Mover -> Zone B/C)",
    "Class C (Slow Mover -> Upper Racks / Zone D)",
)


# Bin dimension ----------------------------------------------------------------


def default_layout(
    spark: SparkSession,
    warehouse: str = "WH1",
    zones: Sequence[str] = ("A", "B", "C", "D"),
    aisles: int = 5,
    racks: int = 5,
) -> DataFrame:
    """A layout frame (warehouse, zone, aisles, racks), one row per zone."""
    zone_array = F.array(*[F.lit(z) for z in zones])
    return spark.range(1).select(
        F.lit(warehouse).alias("warehouse"),
        F.explode(zone_array).alias("zone"),
        F.lit(aisles).alias("aisles"),
        F.lit(racks).alias("racks"),
    )


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def location_hierarchy(layout: DataFrame) -> DataFrame:
    """Expands a layout into one bin per (zone, aisle, rack), with one shelf
    and one bin each: ids like WH1-ZA-A01-R02-B01."""
    expanded = layout.select(
        "warehouse",
        "zone",
        F.explode(F.sequence(F.lit(1), F.col("aisles").cast("int"))).alias("_a"),
        "racks",
    ).select(
        "warehouse",
        "zone",
        "_a",
        F.explode(F.sequence(F.lit(1), F.col("racks").cast("int"))).alias("_r"),
    )
    a, r = _two_digits(F.col("_a")), _two_digits(F.col("_r"))
    return expanded.select(
        F.concat_ws("-", "warehouse", F.concat(F.lit("Z"), "zone"), F.concat(F.lit("A"), a),
                    F.concat(F.lit("R"), r), F.lit("B01")).alias("location_id"),
        F.concat(F.lit("Zone-"), "zone").alias("zone"),
        F.concat(F.lit("Aisle-"), a).alias("aisle"),
        F.concat(F.lit("Rack-"), r).alias("rack"),
        F.lit("Shelf-01").alias("shelf"),
        F.lit("Bin-01").alias("bin"),
        F.lit(1).cast("bigint").alias("is_active"),
    )


def insert_ignore(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    broken: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rows skipped with the rule each broke).

    ``broken`` names the rule a row breaks, or is NULL.  Among the other rows
    one row per key is taken, the first in ``order_by`` order (NULL last), and
    none whose key ``existing`` already has.  NULL keys never conflict.  Every
    incoming row is in exactly one of the two results, also if it is repeated.

    Most keys come once and are new, so their rows load as they are.  The other
    keys are found first, by counting keys alone, and written to the shared
    folder: their size is then known, and the full rows stay where they are
    unless such keys are many.  The winner per key is a ``min`` over a struct of
    the row, which combines map-side, so a key repeated very many times is still
    reduced in parallel.
    """
    columns, keys = list(incoming.columns), list(keys)
    rule = F.lit(None).cast("string") if broken is None else broken
    checked = incoming.withColumn("rule", rule)
    valid = checked.filter(F.col("rule").isNull()).drop("rule")
    contested = _contested_keys(existing, valid, keys)
    alone = valid.join(contested, keys, "left_anti")
    keyed = valid.join(contested, keys).groupBy(*columns, "_taken").agg(F.count(F.lit(1)).alias("_copies"))
    order = [part for c in (*order_by, *columns) for part in (F.col(c).isNull(), F.col(c))]
    row = F.struct(*[part.alias(f"c{k}") for k, part in enumerate(order)])
    winners = keyed.groupBy(*keys).agg(F.min(row).alias("_first"))
    judged = keyed.join(winners, keys)
    loads = ~F.col("_taken") & row.eqNullSafe(F.col("_first"))
    fresh = alone.select(*columns).unionByName(judged.filter(loads).select(*columns))
    skipped = judged.withColumn("_skipped", F.col("_copies").cast("int") - F.when(loads, 1).otherwise(0)).filter("_skipped > 0")
    why = F.when(F.col("_taken") & row.eqNullSafe(F.col("_first")), "existing_key").otherwise("duplicate_key")
    skipped = skipped.select(*columns, F.explode(F.array_repeat(why, F.col("_skipped"))).alias("rule"))
    return fresh, checked.filter(F.col("rule").isNotNull()).unionByName(skipped)


def _contested_keys(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that several incoming rows have, or that ``existing`` has (``_taken``), written; none with a NULL."""
    spark = incoming.sparkSession
    filled = F.least(*[F.col(k).isNotNull() for k in keys], F.lit(True))
    counts = incoming.filter(filled).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    held = existing.select(*keys).distinct().withColumn("_held", F.lit(True))
    found = counts.join(held, keys, "left").withColumn("_taken", F.col("_held").isNotNull())
    contested = found.filter("_rows > 1 or _taken").select(*keys, "_taken")
    path = new_run_dir(spark, "contested-keys")
    write_stage(contested, path)
    return spark.read.schema(contested.schema).parquet(path)


def new_rows_only(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not present yet (existing keys win).
    NULL keys never match, so they always count as new."""
    return incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def assign_bins(
    catalog: DataFrame, locations: DataFrame, seed: int = 0, limit: int | None = None
) -> DataFrame:
    """One bin per SKU, chosen by a seeded hash of the product id.

    Bins are numbered 1..n in location_id order; a SKU goes to bin
    ``hash(product_id, seed) mod n + 1``.  The choice depends only on the inputs and the seed, so it survives retries
    and repartitioning, and the hash spreads SKUs evenly over bins.
    """
    bins = locations.select("location_id").distinct()
    numbered = number_rows(bins, [F.col("location_id")], "_slot")
    n_bins = locations.select("location_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    skus = with_totals(catalog.select("product_id").filter(F.col("product_id").isNotNull()), n_bins)
    slot = F.pmod(F.xxhash64("product_id", F.lit(seed)), F.col("_n")) + 1
    assigned = (
        skus.withColumn("_slot", slot)
        .join(numbered, "_slot", "inner")
        .select("product_id", "location_id")
    )
    return assigned.orderBy("product_id").limit(limit) if limit is not None else assigned


# Loading and data quality ---------------------------------------------------------


def split_inventory_load(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejected rows with the rule each broke).

    Invalid: NULL product or location, or a negative quantity (NULL
    quantities pass).  Among valid rows the smallest inventory_id wins per
    (product_id, location_id), NULL ids last; loaded keys win over new rows.
    """
    null_key = F.col("product_id").isNull() | F.col("location_id").isNull()
    negative = F.coalesce(
        (F.col("qty_on_hand") < 0) | (F.col("qty_allocated") < 0), F.lit(False)
    )
    rule = F.when(null_key, "null_key").when(negative, "negative_quantity")
    rows = incoming.select(*INVENTORY_COLUMNS)
    return insert_ignore(existing, rows, ["product_id", "location_id"], ["inventory_id"], rule)


def inventory_constraint_violations(
    inventory: DataFrame, catalog: DataFrame, locations: DataFrame
) -> DataFrame:
    """(inventory_id, rule) for every broken key, uniqueness, quantity and
    reference rule; a clean row gives no rows."""
    keys = ["product_id", "location_id"]
    inv = inventory.select(*INVENTORY_COLUMNS)
    repeated_pairs = (
        inv.filter(F.col("product_id").isNotNull() & F.col("location_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    duplicate = inv.join(repeated_pairs, keys, "left_semi").select(
        "inventory_id", F.lit("duplicate_product_location").alias("rule")
    )
    negative = inv.filter(
        F.coalesce((F.col("qty_on_hand") < 0) | (F.col("qty_allocated") < 0), F.lit(False))
    ).select("inventory_id", F.lit("negative_quantity").alias("rule"))
    unknown_product = inv.join(
        catalog.select("product_id"), "product_id", "left_anti"
    ).select("inventory_id", F.lit("unknown_product").alias("rule"))
    unknown_location = inv.join(
        locations.select("location_id"), "location_id", "left_anti"
    ).select("inventory_id", F.lit("unknown_location").alias("rule"))
    return duplicate.unionByName(negative).unionByName(unknown_product).unionByName(unknown_location)


#: Columns besides the first that a warehouse table does not allow to be NULL.
REQUIRED_COLUMNS = {
    "warehouse_locations": ("zone", "aisle", "rack", "shelf", "bin"),
    "product_catalog": (),
    "inventory_levels": (),
    "inventory_transactions": ("qty_changed", "transaction_type"),
}


def missing_value(columns: Sequence[str]) -> Column:
    """True if any of the columns is NULL."""
    return F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False), F.lit(False))


def broken_rules(
    rows: DataFrame, table: str, key: str, more: dict[str, Column] | None = None
) -> DataFrame:
    """(table_name, rule, row_key, violating_rows) of one table's broken rules.

    The primary key is broken by a NULL key and by one that stands on several
    rows.  ``more`` adds rules as conditions on a row.  All rules are counted
    in one aggregate per key.
    """
    rules = {"not_null": missing_value(REQUIRED_COLUMNS[table]), **(more or {})}
    counts = rows.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), *[count_where(broken).alias(name) for name, broken in rules.items()]
    )
    primary = F.when(F.col("_key").isNull() | (F.col("_rows") > 1), F.col("_rows")).otherwise(0)
    found = F.array(
        F.struct(F.lit("primary_key").alias("rule"), primary.alias("n")),
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n")) for name in rules],
    )
    return (
        counts.select("_key", F.explode(F.filter(found, lambda x: x["n"] > 0)).alias("x"))
        .select(F.lit(table).alias("table_name"), "x.rule", F.col("_key").cast("string").alias("row_key"),
                F.col("x.n").cast("bigint").alias("violating_rows"))
    )


def warehouse_constraint_report(
    locations: DataFrame, catalog: DataFrame, inventory: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Every key, NOT NULL, uniqueness, quantity and reference rule broken in
    the four warehouse tables, with the number of rows that break it."""
    pair = ["product_id", "location_id"]
    repeated = inventory.dropna(subset=pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    stock = (
        inventory.join(repeated, pair, "left")
        .join(catalog.select("product_id", F.lit(True).alias("_sku")).distinct(), "product_id", "left")
        .join(locations.select("location_id", F.lit(True).alias("_bin")).distinct(), "location_id", "left")
    )
    rules = {
        "unique": F.col("_n").isNotNull(),
        "check": F.coalesce(F.col("qty_on_hand") < 0, F.lit(False)) | F.coalesce(F.col("qty_allocated") < 0, F.lit(False)),
        "foreign_key": (F.col("product_id").isNotNull() & F.col("_sku").isNull())
        | (F.col("location_id").isNotNull() & F.col("_bin").isNull()),
    }
    return (
        broken_rules(locations, "warehouse_locations", "location_id")
        .unionByName(broken_rules(catalog, "product_catalog", "product_id"))
        .unionByName(broken_rules(stock, "inventory_levels", "inventory_id", rules))
        .unionByName(broken_rules(transactions, "inventory_transactions", "transaction_id"))
    )


def bins_of_layout(layout: DataFrame) -> DataFrame:
    """Bins of a layout table (warehouse, zone, aisle_count, rack_count); a
    zone without both counts from 1 to 99 has none."""
    open_zone = F.col("aisle_count").between(1, 99) & F.col("rack_count").between(1, 99)
    zones = layout.filter(open_zone).select(
        "warehouse", "zone", F.col("aisle_count").alias("aisles"), F.col("rack_count").alias("racks")
    )
    return location_hierarchy(zones.distinct()).dropDuplicates(["location_id"])


def allocate_stock(open_units: DataFrame, stock: DataFrame) -> DataFrame:
    """Gives each open unit the next available piece of its product.

    ``open_units`` has order_id, order_item_id, product_id and
    order_purchase_timestamp, and queues by time, order and item; ``stock``
    is a pick list and queues in walking order.  Unit k of a product takes its
    k-th piece.  Both queues are merged by that number, with each stock row at
    its first piece, and the last stock row seen is carried forward to the
    units: no unit is paired with another row, and a product that very many
    orders want is spread over many tasks.
    """
    wanted = open_units.filter(F.col("product_id").isNotNull())
    queue = number_rows(
        wanted, [F.col(c) for c in ("product_id", "order_purchase_timestamp", "order_id", "order_item_id")], "_place"
    )
    pieces = running_total(
        stock, [F.col("product_id"), *[F.col(c) for c in PICK_ORDER if c != "product_id"]], F.col("qty_available"), "_until"
    )
    first_unit = queue.groupBy("product_id").agg((F.min("_place") - 1).alias("_start"))
    first_piece = pieces.groupBy("product_id").agg(F.min(F.col("_until") - F.col("qty_available")).alias("_start"))
    units = queue.join(first_unit, "product_id").select(
        "product_id", (F.col("_place") - F.col("_start")).alias("_place"), "order_id", "order_item_id"
    )
    until = F.col("_until") - F.col("_start")
    rows = pieces.join(first_piece, "product_id").select(
        "product_id",
        (until - F.col("qty_available") + 1).alias("_place"),
        F.struct("product_id", until.alias("until"), "inventory_id", "location_id").alias("_row"),
    )
    merged = carry_forward(
        rows.unionByName(units, allowMissingColumns=True),
        [F.col("product_id"), F.col("_place"), F.col("_row").isNull()],
        F.col("_row"),
        "_last",
    ).filter(F.col("_row").isNull())
    # A stock row reaches the units of later products too, and those beyond its last piece.
    meets = (F.col("_last.product_id") == F.col("product_id")) & (F.col("_place") <= F.col("_last.until"))
    served = merged.select("order_id", "order_item_id", "product_id", F.when(meets, F.col("_last")).alias("_last"))
    unknown = open_units.filter(F.col("product_id").isNull()).select("order_id", "order_item_id", "product_id")
    return served.unionByName(unknown, allowMissingColumns=True).select(
        "order_id", "order_item_id", "product_id",
        F.when(F.col("_last").isNotNull(), "ALLOCATED").otherwise("SHORT").alias("pick_status"),
        "_last.inventory_id", "_last.location_id",
    )


def replenishment_policy(catalog: DataFrame, profile: DataFrame, inventory: DataFrame) -> DataFrame:
    """Thresholds of every SKU from its own sales and lead times, and what to
    buy now.

    ``profile`` has a product's measures with its safety stock and reorder
    columns, for products with enough delivered orders; the others keep the
    catalog's thresholds.
    """
    own = profile.select(
        "product_id",
        F.lit("computed").alias("_source"),
        F.col("safety_stock_units").cast("bigint").alias("_safety"),
        F.col("reorder_point_units").cast("bigint").alias("_reorder"),
        F.col("max_stock_level_units").cast("bigint").alias("_max"),
        "avg_daily_demand",
        "avg_vlt_days",
    )
    skus = catalog.join(own, "product_id", "left")
    computed = F.col("_source").isNotNull()
    for name, value in (("safety_stock", "_safety"), ("reorder_point", "_reorder"), ("max_stock", "_max")):
        skus = skus.withColumn(name, F.when(computed, F.col(value)).otherwise(F.col(name)))
    policy = skus.select(
        "product_id", F.coalesce("_source", F.lit("catalog")).alias("policy_source"), "avg_daily_demand", "avg_vlt_days"
    )
    alerts = replenishment_alerts(skus, inventory)
    return policy.join(alerts, "product_id").select(
        "product_id", "policy_source", "avg_daily_demand", "avg_vlt_days", "safety_stock", "reorder_point",
        "max_stock", "total_available", "target_po_reorder_qty", "inventory_health_status",
    )


def receiving_movements(
    balances: DataFrame, movement_log: DataFrame, as_of: Column
) -> DataFrame:
    """One RECEIVING movement from the supplier dock per loaded balance with
    a known on-hand quantity, with new ids above the log's largest id.

    The ids are unique but not dense, so no row has to move to be numbered;
    write the result before reading it twice."""
    start = movement_log.agg(
        F.coalesce(F.max("transaction_id"), F.lit(0)).cast("bigint").alias("_start")
    )
    rows = with_totals(balances.filter(F.col("qty_on_hand").isNotNull()), start)
    numbered = rows.withColumn(
        "transaction_id", F.col("_start") + 1 + F.monotonically_increasing_id()
    )
    return numbered.select(
        "transaction_id",
        "product_id",
        F.lit("SUPPLIER_DOCK").alias("from_location_id"),
        F.col("location_id").alias("to_location_id"),
        F.col("qty_on_hand").alias("qty_changed"),
        F.lit("RECEIVING").alias("transaction_type"),
        as_of.cast("timestamp_ntz").alias("transaction_timestamp"),
    )


# Balances, picking and replenishment ------------------------------------------------


def inventory_balances(
    inventory: DataFrame, catalog: DataFrame, locations: DataFrame, limit: int | None = None
) -> DataFrame:
    """Balance rows whose SKU and bin both exist, with category, zone,
    reorder point and available quantity (may be negative).  ``limit``
    gives a preview of the first rows by inventory_id; by default the whole
    table is returned."""
    cat = catalog.select("product_id", "product_category_name", "reorder_point")
    loc = locations.select("location_id", "zone")
    balances = (
        inventory.select(*INVENTORY_COLUMNS)
        .join(cat, "product_id", "inner")
        .join(loc, "location_id", "inner")
        .select(
            "inventory_id",
            "product_id",
            "product_category_name",
            "location_id",
            "zone",
            "qty_on_hand",
            "qty_allocated",
            (F.col("qty_on_hand") - F.col("qty_allocated")).alias("qty_available"),
            "reorder_point",
        )
    )
    return balances.orderBy("inventory_id").limit(limit) if limit is not None else balances


PICK_ORDER = ("zone", "aisle", "rack", "shelf", "bin", "location_id", "product_id", "inventory_id")


def pick_list(
    inventory: DataFrame,
    catalog: DataFrame,
    locations: DataFrame,
    max_pick: int = 5,
    order_reference: str = "PICK_ORDER_9901",
    limit: int | None = None,
) -> DataFrame:
    """Every balance with stock available, up to ``max_pick`` units each, in
    walking order (a distributed range sort).  ``limit`` keeps only the
    first stops of the route, for a preview."""
    cat = catalog.select("product_id", "product_category_name")
    loc = locations.select("location_id", "zone", "aisle", "rack", "shelf", "bin")
    available = F.col("qty_on_hand") - F.col("qty_allocated")
    route = (
        inventory.select(*INVENTORY_COLUMNS)
        .join(cat, "product_id", "inner")
        .join(loc, "location_id", "inner")
        .withColumn("qty_available", available)
        .filter(F.col("qty_available") > 0)
        .select(
            "zone", "aisle", "rack", "shelf", "bin", "location_id", "product_id",
            "product_category_name", "qty_on_hand", "qty_allocated", "qty_available",
            F.least(F.lit(max_pick).cast("bigint"), F.col("qty_available")).alias("qty_to_pick"),
            F.lit(order_reference).alias("order_reference"),
            "inventory_id",
        )
        .orderBy(*PICK_ORDER)
    )
    return route.limit(limit) if limit is not None else route


def stock_by_sku(inventory: DataFrame) -> DataFrame:
    """Per product: on-hand, allocated and available totals over its rows."""
    require_columns(inventory, ("product_id", "qty_on_hand", "qty_allocated"), "stock_by_sku")
    both = F.col("qty_on_hand").isNotNull() & F.col("qty_allocated").isNotNull()
    return inventory.groupBy("product_id").agg(
        F.sum("qty_on_hand").alias("_on_hand"),
        F.sum("qty_allocated").alias("_allocated"),
        F.sum(F.when(both, F.col("qty_on_hand") - F.col("qty_allocated"))).alias("_available"),
    )


def replenishment_alerts(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every catalog SKU with stock totals (0 if unstocked), purchase
    quantity and health status.  A NULL threshold never matches."""
    stock = stock_by_sku(inventory)
    available = F.col("total_available")
    status = (
        F.when(available <= F.col("safety_stock"), CRITICAL)
        .when(available <= F.col("reorder_point"), WARNING)
        .otherwise(HEALTHY)
    )
    target = F.when(available <= F.col("reorder_point"), F.col("max_stock") - available).otherwise(
        F.lit(0).cast("bigint")
    )
    return (
        catalog.select(
            "product_id", "product_category_name", "safety_stock", "reorder_point", "max_stock"
        )
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "product_category_name",
            F.coalesce("_on_hand", F.lit(0)).alias("total_on_hand"),
            F.coalesce("_allocated", F.lit(0)).alias("total_allocated"),
            F.coalesce("_available", F.lit(0)).alias("total_available"),
            "safety_stock",
            "reorder_point",
            "max_stock",
        )
        .withColumn("target_po_reorder_qty", target)
        .withColumn("inventory_health_status", status)
    )


def replenishment_worklist(alerts: DataFrame, scope: str = "unhealthy") -> DataFrame:
    """Alerts to act on, most depleted first, numbered from 1.

    Scopes: ``unhealthy`` (status not HEALTHY), ``stocked`` (on hand > 0),
    ``all``.  The numbering is a distributed running count.
    """
    if scope == "unhealthy":
        alerts = alerts.filter(F.col("inventory_health_status") != HEALTHY)
    elif scope == "stocked":
        alerts = alerts.filter(F.col("total_on_hand") > 0)
    elif scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    order = [F.col("total_available").asc(), F.col("product_id").asc()]
    return (
        number_rows(alerts, order, "seq")
        .select(F.col("seq").cast("int").alias("seq"), "product_id", "inventory_health_status", "total_available", "target_po_reorder_qty")
        .orderBy("seq")
    )


def abc_classification(
    catalog: DataFrame,
    inventory: DataFrame,
    a: float = 0.20,
    b: float = 0.50,
    default_weight: float = 100.0,
    labels: Sequence[str] = ABC_LABELS,
) -> DataFrame:
    """ABC class of each stocked catalog SKU by units on hand.

    p = (SKUs with at least as many units) / (stocked SKUs); SKUs whose
    units are all NULL come last with p = 1.  The cumulative count is taken
    over the histogram of distinct totals, which is then joined back.
    """
    units = inventory.groupBy("product_id").agg(F.sum("qty_on_hand").alias("total_units"))
    skus = catalog.select("product_id", "product_category_name", "product_weight_g").join(
        units, "product_id", "inner"
    )
    histogram = (
        skus.filter(F.col("total_units").isNotNull())
        .groupBy("total_units")
        .agg(F.count(F.lit(1)).alias("_skus"))
    )
    at_least = running_total(
        histogram, [F.col("total_units").desc()], F.col("_skus"), "_at_least"
    ).select("total_units", "_at_least")
    n_skus = skus.agg(F.count(F.lit(1)).alias("_n"))
    p = F.coalesce(F.col("_at_least") / F.col("_n"), F.lit(1.0))
    label = F.when(F.col("_p") <= a, labels[0]).when(F.col("_p") <= b, labels[1]).otherwise(labels[2])
    weight = F.coalesce(F.col("product_weight_g"), F.lit(default_weight))
    return (
        with_totals(skus.join(at_least, "total_units", "left"), n_skus)
        .withColumn("_p", p)
        .select(
            "product_id",
            "product_category_name",
            "total_units",
            (F.col("total_units") * weight).alias("total_weight_volume"),
            round_half_up(F.col("_p") * 100, 2).alias("percentile_rank"),
            label.alias("abc_velocity_class"),
        )
    )


def slotting_recommendations(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """ABC classes with slotting advice in the label."""
    return abc_classification(catalog, inventory, labels=SLOTTING_LABELS)


def warehouse_kpis(catalog: DataFrame, inventory: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: catalog SKUs, units on hand and critical alerts."""
    skus = catalog.agg(F.count(F.lit(1)).alias("total_skus"))
    on_hand = inventory.agg(F.coalesce(F.sum("qty_on_hand"), F.lit(0)).alias("total_on_hand"))
    critical = alerts.agg(
        count_where(F.col("inventory_health_status").startswith("CRITICAL")).alias("critical_alerts")
    )
    return with_totals(skus, on_hand, critical)


def catalog_preview(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalog SKUs with the smallest product_id and their thresholds."""
    return (
        catalog.select("product_id", "product_category_name", "product_weight_g", "reorder_point", "safety_stock")
        .orderBy(F.col("product_id").asc_nulls_last())
        .limit(n)
    )


# Movement ledger ---------------------------------------------------------------------


def normalized_type() -> Column:
    """The movement type trimmed and upper-cased."""
    return F.upper(F.trim(F.col("transaction_type")))


def movements_at_bins(transactions: DataFrame, docks: Sequence[str] = DOCKS) -> DataFrame:
    """Each movement once for every bin it changes: product_id, location_id,
    transaction_timestamp and the quantity moved in (_in) and out (_out).

    Inbound counts every movement into a bin (a signed CYCLE_COUNT adds its
    quantity); outbound counts PICK and TRANSFER out of a bin.
    """

    def is_bin(c: Column) -> Column:
        return c.isNotNull() & ~c.isin(*docks)

    t = transactions.withColumn("_type", normalized_type())
    none, moved = F.lit(0).cast("bigint"), F.col("qty_changed")
    when = [c for c in ("transaction_timestamp",) if c in transactions.columns]
    inbound = t.filter(is_bin(F.col("to_location_id"))).select(
        "product_id", F.col("to_location_id").alias("location_id"), *when, moved.alias("_in"), none.alias("_out")
    )
    outbound = t.filter(is_bin(F.col("from_location_id")) & F.col("_type").isin(*OUTBOUND_TYPES)).select(
        "product_id", F.col("from_location_id").alias("location_id"), *when, none.alias("_in"), moved.alias("_out")
    )
    return inbound.unionByName(outbound)


def bin_movements(transactions: DataFrame, docks: Sequence[str] = DOCKS) -> DataFrame:
    """Per (product, bin) inbound, outbound and net movement."""
    require_columns(
        transactions,
        ("product_id", "from_location_id", "to_location_id", "qty_changed", "transaction_type"),
        "bin_movements",
    )
    return (
        movements_at_bins(transactions, docks)
        .groupBy("product_id", "location_id")
        .agg(F.sum("_in").alias("inbound"), F.sum("_out").alias("outbound"))
        .withColumn("net_movement", F.col("inbound") - F.col("outbound"))
    )


def due_postings(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """What the movements since each balance's last update make of it.

    One row per (product, bin) with such movements: the balance's columns
    (NULL if there is none), qty_before, net_movement, qty_after,
    posting_status and _latest, the time of the last of these movements.
    Movements without a time, and balances without one, are never due.
    ``balances`` has one row per pair.
    """
    pair = ["product_id", "location_id"]
    held = balances.select(*INVENTORY_COLUMNS, F.lit(True).alias("_held"))
    moves = movements_at_bins(transactions).filter(F.col("transaction_timestamp").isNotNull())
    # Movements of one time are added up first, so a busy pair meets its balance in few rows.
    moves = moves.groupBy(*pair, "transaction_timestamp").agg(F.sum(F.col("_in") - F.col("_out")).alias("_net"))
    due = moves.join(held, pair, "left").filter(
        F.col("_held").isNull() | (F.col("transaction_timestamp") > F.col("last_updated"))
    )
    others = [c for c in INVENTORY_COLUMNS if c not in pair]
    sums = due.groupBy(*pair).agg(
        F.sum("_net").alias("net_movement"), F.max("transaction_timestamp").alias("_latest"),
        F.max("_held").alias("_held"), *[F.max(c).alias(c) for c in others],
    )
    before = F.coalesce("qty_on_hand", F.lit(0)).cast("bigint")
    status = F.when(F.col("qty_after") < 0, "REJECTED").when(F.col("_held"), "UPDATED").otherwise("CREATED")
    return (
        sums.withColumn("qty_before", before)
        .withColumn("qty_after", F.col("qty_before") + F.col("net_movement"))
        .withColumn("posting_status", status)
    )


def posted_balances(postings: DataFrame, balances: DataFrame) -> DataFrame:
    """The balance rows that accepted postings leave; new ones get ids above all others."""
    top = balances.agg(F.coalesce(F.max("inventory_id"), F.lit(0)).alias("_top"))
    accepted = with_totals(postings.filter(F.col("posting_status") != "REJECTED"), top)
    new_id = F.col("_top") + 1 + F.monotonically_increasing_id()
    created = F.col("posting_status") == "CREATED"
    return accepted.select(
        F.when(created, new_id).otherwise(F.col("inventory_id")).alias("inventory_id"),
        "product_id",
        "location_id",
        F.col("qty_after").alias("qty_on_hand"),
        F.when(created, F.lit(0).cast("bigint")).otherwise(F.col("qty_allocated")).alias("qty_allocated"),
        F.col("_latest").alias("last_updated"),
    )


def stock_ledger_reconciliation(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Recorded on-hand stock against the net of logged movements per bin."""
    on_hand = inventory.groupBy("product_id", "location_id").agg(
        F.sum("qty_on_hand").alias("_on_hand")
    )
    moves = bin_movements(transactions).select("product_id", "location_id", "net_movement")
    joined = on_hand.join(moves, ["product_id", "location_id"], "full_outer")
    oh = F.coalesce(F.col("_on_hand"), F.lit(0)).cast("bigint")
    net = F.coalesce(F.col("net_movement"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "location_id",
        oh.alias("on_hand"),
        net.alias("net_movement"),
        (oh - net).alias("difference"),
    )


def movement_daily_summary(transactions: DataFrame) -> DataFrame:
    """Movements and quantity per calendar day and normalized type."""
    return transactions.groupBy(
        F.to_date("transaction_timestamp").alias("movement_date"),
        normalized_type().alias("transaction_type"),
    ).agg(F.count(F.lit(1)).alias("movements"), F.sum("qty_changed").alias("total_qty"))


# Reference SQL (DuckDB).

WAREHOUSE_LOCATION_SEED_SQL = """
WITH z AS (SELECT unnest(['A', 'B', 'C', 'D']) AS z),
a AS (SELECT unnest(range(1, 6)) AS a),
r AS (SELECT unnest(range(1, 6)) AS r),
n AS (
  SELECT 'WH1-Z' || z || '-A' || lpad(a::VARCHAR, 2, '0') || '-R' || lpad(r::VARCHAR, 2, '0') || '-B01' AS location_id,
         'Zone-' || z AS zone, 'Aisle-' || lpad(a::VARCHAR, 2, '0') AS aisle,
         'Rack-' || lpad(r::VARCHAR, 2, '0') AS rack, 'Shelf-01' AS shelf, 'Bin-01' AS bin, 1::BIGINT AS is_active
  FROM z, a, r)
SELECT * FROM warehouse_locations
UNION ALL
SELECT * FROM n WHERE location_id NOT IN (SELECT location_id FROM warehouse_locations)
"""

INVENTORY_LOAD_SQL = """
WITH v AS (
  SELECT * FROM inventory_levels
  WHERE product_id IS NOT NULL AND location_id IS NOT NULL
    AND coalesce(qty_on_hand, 0) >= 0 AND coalesce(qty_allocated, 0) >= 0)
SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY inventory_id) = 1
"""

INVENTORY_LOAD_REJECTS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN product_id IS NULL OR location_id IS NULL THEN 'null_key'
                 WHEN coalesce(qty_on_hand < 0 OR qty_allocated < 0, false) THEN 'negative_quantity' END AS rule
  FROM inventory_levels),
v AS (SELECT *, row_number() OVER (PARTITION BY product_id, location_id ORDER BY inventory_id) AS rn
      FROM c WHERE rule IS NULL)
SELECT inventory_id, product_id, location_id, qty_on_hand, qty_allocated, last_updated, rule FROM c WHERE rule IS NOT NULL
UNION ALL
SELECT inventory_id, product_id, location_id, qty_on_hand, qty_allocated, last_updated, 'duplicate_key' FROM v WHERE rn > 1
"""

INVENTORY_CONSTRAINT_VIOLATIONS_SQL = """
SELECT inventory_id, 'duplicate_product_location' AS rule FROM inventory_levels
WHERE (product_id, location_id) IN (
  SELECT (product_id, location_id) FROM inventory_levels GROUP BY product_id, location_id HAVING count(*) > 1)
UNION ALL
SELECT inventory_id, 'negative_quantity' FROM inventory_levels WHERE qty_on_hand < 0 OR qty_allocated < 0
UNION ALL
SELECT inventory_id, 'unknown_product' FROM inventory_levels i
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = i.product_id)
UNION ALL
SELECT inventory_id, 'unknown_location' FROM inventory_levels i
WHERE NOT EXISTS (SELECT 1 FROM warehouse_locations l WHERE l.location_id = i.location_id)
"""

INVENTORY_BALANCES_SQL = """
SELECT i.inventory_id, i.product_id, c.product_category_name, i.location_id, l.zone,
       i.qty_on_hand, i.qty_allocated, i.qty_on_hand - i.qty_allocated AS qty_available, c.reorder_point
FROM inventory_levels i JOIN product_catalog c ON i.product_id = c.product_id
JOIN warehouse_locations l ON i.location_id = l.location_id
"""

PICK_LIST_SQL = """
SELECT l.zone, l.aisle, l.rack, l.shelf, l.bin, i.location_id, i.product_id, c.product_category_name,
       i.qty_on_hand, i.qty_allocated, i.qty_on_hand - i.qty_allocated AS qty_available,
       least(5, i.qty_on_hand - i.qty_allocated)::BIGINT AS qty_to_pick,
       'PICK_ORDER_9901' AS order_reference, i.inventory_id
FROM inventory_levels i JOIN product_catalog c ON i.product_id = c.product_id
JOIN warehouse_locations l ON i.location_id = l.location_id
WHERE i.qty_on_hand - i.qty_allocated > 0
ORDER BY l.zone, l.aisle, l.rack, l.shelf, l.bin, i.location_id, i.product_id, i.inventory_id
"""

REPLENISHMENT_ALERTS_SQL = """
WITH s AS (
  SELECT product_id, sum(qty_on_hand) AS oh, sum(qty_allocated) AS al,
         sum(CASE WHEN qty_on_hand IS NOT NULL AND qty_allocated IS NOT NULL THEN qty_on_hand - qty_allocated END) AS av
  FROM inventory_levels GROUP BY product_id),
j AS (
  SELECT c.product_id, c.product_category_name, coalesce(s.oh, 0)::BIGINT AS total_on_hand,
         coalesce(s.al, 0)::BIGINT AS total_allocated, coalesce(s.av, 0)::BIGINT AS total_available,
         c.safety_stock, c.reorder_point, c.max_stock
  FROM product_catalog c LEFT JOIN s ON c.product_id = s.product_id)
SELECT *, (CASE WHEN total_available <= reorder_point THEN max_stock - total_available ELSE 0 END)::BIGINT AS target_po_reorder_qty,
       CASE WHEN total_available <= safety_stock THEN 'CRITICAL: Safety Stock Breached'
            WHEN total_available <= reorder_point THEN 'WARNING: Reorder Point Hit'
            ELSE 'HEALTHY' END AS inventory_health_status
FROM j
"""

REPLENISHMENT_WORKLIST_SQL = """
SELECT (row_number() OVER (ORDER BY total_available, product_id))::INT AS seq, product_id,
       inventory_health_status, total_available, target_po_reorder_qty
FROM (""" + REPLENISHMENT_ALERTS_SQL + """) WHERE inventory_health_status <> 'HEALTHY'
ORDER BY seq
"""


def _abc_sql(a_label: str, b_label: str, c_label: str) -> str:
    return """
WITH u AS (SELECT product_id, sum(qty_on_hand) AS total_units FROM inventory_levels GROUP BY product_id),
s AS (
  SELECT c.product_id, c.product_category_name, u.total_units, c.product_weight_g
  FROM product_catalog c JOIN u ON c.product_id = u.product_id),
p AS (
  SELECT *, CASE WHEN total_units IS NULL THEN 1.0
                 ELSE (SELECT count(*) FROM s s2 WHERE s2.total_units >= s.total_units) / (SELECT count(*) FROM s)
            END AS p
  FROM s)
SELECT product_id, product_category_name, total_units,
       total_units * coalesce(product_weight_g, 100) AS total_weight_volume,
       round((p * 100)::DECIMAL(38,10), 2)::DOUBLE AS percentile_rank,
       CASE WHEN p <= 0.2 THEN '""" + a_label + """' WHEN p <= 0.5 THEN '""" + b_label + """'
            ELSE '""" + c_label + """' END AS abc_velocity_class
FROM p
"""


ABC_CLASSIFICATION_SQL = _abc_sql(*ABC_LABELS)
SLOTTING_RECOMMENDATIONS_SQL = _abc_sql(*SLOTTING_LABELS)

WAREHOUSE_KPIS_SQL = """
SELECT (SELECT count(*) FROM product_catalog)::BIGINT AS total_skus,
       (SELECT coalesce(sum(qty_on_hand), 0) FROM inventory_levels)::BIGINT AS total_on_hand,
       (SELECT count(*) FROM (""" + REPLENISHMENT_ALERTS_SQL + """) WHERE inventory_health_status LIKE 'CRITICAL%')::BIGINT AS critical_alerts
"""

CATALOG_PREVIEW_SQL = """
SELECT product_id, product_category_name, product_weight_g, reorder_point, safety_stock
FROM product_catalog ORDER BY product_id LIMIT 10
"""

_MOVES_SQL = """
WITH t AS (SELECT *, upper(trim(transaction_type)) AS ty FROM inventory_transactions),
m AS (
  SELECT product_id, to_location_id AS location_id, qty_changed AS i, 0 AS o FROM t
  WHERE to_location_id IS NOT NULL AND to_location_id NOT IN ('SUPPLIER_DOCK', 'RECEIVING_DOCK')
  UNION ALL
  SELECT product_id, from_location_id, 0, qty_changed FROM t
  WHERE from_location_id IS NOT NULL AND from_location_id NOT IN ('SUPPLIER_DOCK', 'RECEIVING_DOCK')
    AND ty IN ('PICK', 'TRANSFER')),
g AS (SELECT product_id, location_id, sum(i)::BIGINT AS inbound, sum(o)::BIGINT AS outbound FROM m GROUP BY 1, 2)
"""

STOCK_MOVEMENT_SQL = _MOVES_SQL + """
SELECT product_id, location_id, inbound, outbound, (inbound - outbound)::BIGINT AS net_movement FROM g
"""

STOCK_LEDGER_RECONCILIATION_SQL = _MOVES_SQL + """,
h AS (SELECT product_id, location_id, sum(qty_on_hand) AS oh FROM inventory_levels GROUP BY 1, 2)
SELECT coalesce(h.product_id, g.product_id) AS product_id, coalesce(h.location_id, g.location_id) AS location_id,
       coalesce(h.oh, 0)::BIGINT AS on_hand, coalesce(g.inbound - g.outbound, 0)::BIGINT AS net_movement,
       (coalesce(h.oh, 0) - coalesce(g.inbound - g.outbound, 0))::BIGINT AS difference
FROM h FULL OUTER JOIN g ON h.product_id = g.product_id AND h.location_id = g.location_id
"""

MOVEMENT_DAILY_SUMMARY_SQL = """
SELECT transaction_timestamp::DATE AS movement_date, upper(trim(transaction_type)) AS transaction_type,
       count(*)::BIGINT AS movements, sum(qty_changed)::BIGINT AS total_qty
FROM inventory_transactions GROUP BY 1, 2
"""

WAREHOUSE_CONSTRAINT_REPORT_SQL = """
WITH k AS (
  SELECT 'warehouse_locations' AS table_name, location_id AS row_key, false AS u, false AS c, false AS f,
         zone IS NULL OR aisle IS NULL OR rack IS NULL OR shelf IS NULL OR bin IS NULL AS m FROM warehouse_locations
  UNION ALL SELECT 'product_catalog', product_id, false, false, false, false FROM product_catalog
  UNION ALL SELECT 'inventory_transactions', transaction_id::VARCHAR, false, false, false,
         qty_changed IS NULL OR transaction_type IS NULL FROM inventory_transactions
  UNION ALL SELECT 'inventory_levels', inventory_id::VARCHAR,
         product_id IS NOT NULL AND location_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id, location_id) > 1,
         coalesce(qty_on_hand < 0, false) OR coalesce(qty_allocated < 0, false),
         (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL))
         OR (location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM warehouse_locations WHERE location_id IS NOT NULL)),
         false FROM inventory_levels),
g AS (SELECT table_name, row_key, count(*) AS n, count_if(u) AS u, count_if(c) AS c, count_if(f) AS f, count_if(m) AS m
      FROM k GROUP BY ALL)
SELECT table_name, 'primary_key' AS rule, row_key, n::BIGINT AS violating_rows FROM g WHERE n > 1 OR row_key IS NULL
UNION ALL SELECT table_name, 'unique', row_key, u::BIGINT FROM g WHERE u > 0
UNION ALL SELECT table_name, 'check', row_key, c::BIGINT FROM g WHERE c > 0
UNION ALL SELECT table_name, 'foreign_key', row_key, f::BIGINT FROM g WHERE f > 0
UNION ALL SELECT table_name, 'not_null', row_key, m::BIGINT FROM g WHERE m > 0
"""

WAREHOUSE_LAYOUT_SEED_SQL = """
WITH z AS (SELECT DISTINCT * FROM warehouse_layout WHERE aisle_count BETWEEN 1 AND 99 AND rack_count BETWEEN 1 AND 99),
a AS (SELECT *, unnest(range(1, aisle_count + 1)) AS a FROM z),
r AS (SELECT *, unnest(range(1, rack_count + 1)) AS r FROM a),
t AS (SELECT *, lpad(a::VARCHAR, 2, '0') AS aa, lpad(r::VARCHAR, 2, '0') AS rr FROM r),
n AS (SELECT DISTINCT warehouse || '-Z' || zone || '-A' || aa || '-R' || rr || '-B01' AS location_id, 'Zone-' || zone AS zone,
             'Aisle-' || aa AS aisle, 'Rack-' || rr AS rack, 'Shelf-01' AS shelf, 'Bin-01' AS bin, 1::BIGINT AS is_active FROM t)
SELECT * FROM warehouse_locations
UNION ALL SELECT * FROM n WHERE location_id NOT IN (SELECT location_id FROM warehouse_locations)
"""

ORDER_STOCK_ALLOCATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders
           WHERE order_status IN ('created', 'approved', 'invoiced', 'processing')),
u AS (SELECT DISTINCT order_id, order_item_id, product_id, order_purchase_timestamp FROM order_items JOIN o USING (order_id)),
q AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_purchase_timestamp, order_id, order_item_id) AS k FROM u),
b AS (SELECT i.product_id, i.inventory_id, i.location_id, qty_on_hand - qty_allocated AS n,
             sum(qty_on_hand - qty_allocated) OVER (PARTITION BY i.product_id
               ORDER BY zone, aisle, rack, shelf, bin, i.location_id, inventory_id) AS until
      FROM inventory_levels i JOIN product_catalog USING (product_id) JOIN warehouse_locations USING (location_id)
      WHERE qty_on_hand - qty_allocated > 0)
SELECT order_id, order_item_id, q.product_id, CASE WHEN inventory_id IS NULL THEN 'SHORT' ELSE 'ALLOCATED' END AS pick_status,
       inventory_id, location_id
FROM q LEFT JOIN b ON q.product_id = b.product_id AND k > until - n AND k <= until
"""

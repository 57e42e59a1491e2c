"""Warehouse jobs: bin seeding, repeat-safe stock loads, movement logging
and the operational reports.

Tables under ``out_dir``:

========================  ==================================================
warehouse_locations       bin dimension; created from the source table, then
                          seeded bins are inserted unless their id exists
inventory_levels          balance table; created empty, then loaded with
                          insert-ignore semantics
inventory_rejects         rows skipped by the last load, with the rule broken
inventory_transactions    receipts added to the movement log; the log is the
                          source log with these rows
receiving_batch           the receipts of the last receiving run
replenishment_alerts      alert table
========================  ==================================================

Loads are repeat-safe: a second run with the same ``out_dir`` adds nothing
(existing keys win).  Receiving is a plain append, as a movement log is: a
second run logs every receipt again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.frames import with_totals
from chainlens.operators import companions, picking
from chainlens.operators import vendors as v
from chainlens.operators import warehouse as w
from chainlens.sources.keyed_tables import KeyedTable
from chainlens.sources.schemas import schema_of
from chainlens.sources.stages import (
    append_stage,
    new_run_dir,
    read_stage,
    stage_exists,
    write_stage,
)
from chainlens.sources.tables import read_source

LOCATIONS = "warehouse_locations"
BALANCES = "inventory_levels"
REJECTS = "inventory_rejects"
MOVEMENTS = "inventory_transactions"
RECEIPTS = "receiving_batch"
ALERTS = "replenishment_alerts"

ALERTS_VIEW = "replenishment_alerts"
ABC_VIEW = "abc_classification"


def _table(spark: SparkSession, out_dir: str, name: str, producer: str) -> DataFrame:
    return read_stage(spark, f"{out_dir}/{name}", producer, schema_of(name))


def _create_from(spark: SparkSession, out_dir: str, name: str, initial: DataFrame) -> None:
    path = f"{out_dir}/{name}"
    if not stage_exists(spark, path):
        write_stage(initial, path)


def warehouse_location_seed_job(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    layout: DataFrame | None = None,
) -> DataFrame:
    """Creates the bin table if absent and inserts the layout's bins whose
    location_id is not present yet.  Returns the whole bin table."""
    bins = w.location_hierarchy(layout if layout is not None else w.default_layout(spark))
    return _seed(spark, source_dir, out_dir, bins)


def _seed(spark: SparkSession, source_dir: str, out_dir: str | None, bins: DataFrame) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    _create_from(spark, out_dir, LOCATIONS, read_source(spark, source_dir, LOCATIONS))
    existing = _table(spark, out_dir, LOCATIONS, "warehouse_location_seed_job")
    new_bins = w.new_rows_only(existing, bins, ["location_id"])
    append_stage(new_bins.select(*w.LOCATION_COLUMNS), f"{out_dir}/{LOCATIONS}")
    return _table(spark, out_dir, LOCATIONS, "warehouse_location_seed_job")


def sku_bin_assignment_report(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """One bin per catalog SKU, repeatable for a given seed."""
    return w.assign_bins(
        read_source(spark, source_dir, "product_catalog", ["product_id"]),
        read_source(spark, source_dir, LOCATIONS, ["location_id"]),
        seed,
    )


def inventory_load_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Loads stock balance rows into the balance table with insert-ignore
    semantics; skipped rows go to ``inventory_rejects`` with their rule.
    Returns the whole balance table."""
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    empty = spark.createDataFrame([], schema_of(BALANCES))
    _create_from(spark, out_dir, BALANCES, empty)
    existing = _table(spark, out_dir, BALANCES, "inventory_load_job")
    incoming = read_source(spark, source_dir, BALANCES)
    fresh, rejected = w.split_inventory_load(existing, incoming)
    write_stage(rejected, f"{out_dir}/{REJECTS}")
    append_stage(fresh, f"{out_dir}/{BALANCES}")
    return _table(spark, out_dir, BALANCES, "inventory_load_job")


def inventory_load_rejects_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Runs the balance load and returns the rows it skipped, with the rule
    each broke (null_key, negative_quantity, duplicate_key, existing_key)."""
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    inventory_load_job(spark, source_dir, out_dir)
    return read_stage(spark, f"{out_dir}/{REJECTS}", "inventory_load_job")


def _movement_log(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The source movement log with the receipts logged under ``out_dir``."""
    log = read_source(spark, source_dir, MOVEMENTS)
    if not stage_exists(spark, f"{out_dir}/{MOVEMENTS}"):
        return log
    return log.unionByName(_table(spark, out_dir, MOVEMENTS, "receiving_log_job"))


def receiving_log_job(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Appends one RECEIVING movement per loaded balance to the movement
    log and returns this run's movements.

    Given an ``out_dir``, the loaded balance table must be there (else the
    error names ``inventory_load_job``); given none, a fresh run folder is
    taken and the load runs first.  ``as_of`` defaults to the current time,
    fixed once per run so retried tasks write the same value.
    """
    if out_dir is None:
        out_dir = new_run_dir(spark, "warehouse")
        inventory_load_job(spark, source_dir, out_dir)
    balances = _table(spark, out_dir, BALANCES, "inventory_load_job")
    log = _movement_log(spark, source_dir, out_dir)
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    receipts = w.receiving_movements(balances, log, F.lit(stamp))
    batch_path = f"{out_dir}/{RECEIPTS}"
    write_stage(receipts, batch_path)
    batch = read_stage(spark, batch_path, "receiving_log_job", schema_of(MOVEMENTS))
    append_stage(batch, f"{out_dir}/{MOVEMENTS}")
    return batch


def warehouse_layout_seed_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seeds the bins of every warehouse from the layout table, keeping bins
    already present.  Returns the whole bin table."""
    layout = read_source(spark, source_dir, "warehouse_layout")
    return _seed(spark, source_dir, out_dir, w.bins_of_layout(layout))


def warehouse_table_load_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Loads the raw exports into the four warehouse tables under ``out_dir``.

    A table is created with its declared column types if it is absent.  Rows
    that break a rule go to ``<table>_rejects`` with the rule; loaded keys win
    over new rows, so a repeated load adds nothing.  Returns one row per table
    with its input, table and rejected rows.
    """
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    counts = []
    for table, required in w.REQUIRED_COLUMNS.items():
        path, incoming = f"{out_dir}/{table}", read_source(spark, source_dir, table)
        _create_from(spark, out_dir, table, spark.createDataFrame([], schema_of(table)))
        existing = _table(spark, out_dir, table, "warehouse_table_load_job")
        if table == BALANCES:
            fresh, rejected = w.split_inventory_load(existing, incoming)
        else:
            key = incoming.columns[0]
            rule = F.when(F.col(key).isNull(), "null_key").when(w.missing_value(required), "not_null")
            fresh, rejected = w.insert_ignore(existing, incoming, [key], [], rule)
        write_stage(rejected, f"{path}_rejects")
        append_stage(fresh, path)
        loaded = _table(spark, out_dir, table, "warehouse_table_load_job")
        one = with_totals(
            incoming.agg(F.count(F.lit(1)).alias("input_rows")), loaded.agg(F.count(F.lit(1)).alias("table_rows"))
        )
        counts.append(one.select(F.lit(table).alias("table_name"), "*", (F.col("input_rows") - F.col("table_rows")).alias("rejected_rows")))
    return reduce(DataFrame.unionByName, counts)


def keyed_balances(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The bin balances under ``out_dir`` as a table that is updated in place."""
    return KeyedTable(spark, f"{out_dir}/posted_{BALANCES}", schema_of(BALANCES), ["product_id", "location_id"])


def stock_posting_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brings on-hand stock up to date with the movements logged since each balance's last update.

    Loads the balances of ``source_dir`` first, keeping those already posted,
    then rewrites the parts of the balance table that have postings.  Returns
    one row per product and bin with such movements; posting the same log again
    returns only what is rejected, because stock cannot fall below zero.
    """
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    table = keyed_balances(spark, out_dir)
    table.add(read_source(spark, source_dir, BALANCES), lambda existing, rows: w.split_inventory_load(existing, rows)[0])
    path = new_run_dir(spark, "postings")
    write_stage(w.due_postings(table.read(), read_source(spark, source_dir, MOVEMENTS)), path)
    postings = read_stage(spark, path, "stock_posting_job")
    # Ids of new balances are given once, in the written rows.
    write_stage(w.posted_balances(postings, table.read()), f"{path}-balances")
    table.replace(read_stage(spark, f"{path}-balances", "stock_posting_job", schema_of(BALANCES)))
    return postings.select("product_id", "location_id", "qty_before", "net_movement", "qty_after", "posting_status")


def warehouse_constraint_report_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes and returns the rules broken in the four warehouse tables."""
    path = f"{out_dir or new_run_dir(spark, 'warehouse')}/constraint_report"
    inventory, catalog, locations = _wh(spark, source_dir)
    write_stage(w.warehouse_constraint_report(locations, catalog, inventory, read_source(spark, source_dir, MOVEMENTS)), path)
    return read_stage(spark, path, "warehouse_constraint_report_job")


def order_stock_allocation_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reserves stock for every unit on orders not yet shipped, oldest order
    first; writes and returns the allocation."""
    path = f"{out_dir or new_run_dir(spark, 'warehouse')}/order_stock_allocation"
    orders = read_source(spark, source_dir, "shop_orders", ["order_id", "order_status", "order_purchase_timestamp"])
    waiting = orders.filter(F.col("order_status").isin(*w.OPEN_STATUSES)).dropDuplicates(["order_id"]).drop("order_status")
    items = read_source(spark, source_dir, "order_items", ["order_id", "order_item_id", "product_id"]).distinct()
    write_stage(w.allocate_stock(items.join(waiting, "order_id"), pick_list_job(spark, source_dir)), path)
    return read_stage(spark, path, "order_stock_allocation_job")


def pick_trip_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, limit_g: float = picking.LOAD_LIMIT_G
) -> DataFrame:
    """Trips of at most ``limit_g`` for the stock reserved for open orders;
    reserves it first if ``out_dir`` holds no allocation."""
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    if not stage_exists(spark, f"{out_dir}/order_stock_allocation"):
        order_stock_allocation_job(spark, source_dir, out_dir)
    units = read_stage(spark, f"{out_dir}/order_stock_allocation", "order_stock_allocation_job")
    _, catalog, locations = _wh(spark, source_dir)
    route = picking.serpentine_route(units.filter("pick_status = 'ALLOCATED'"), catalog, locations)
    return picking.pick_trips(route, limit_g)


def companion_slotting_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names one aisle for products that are often ordered together; writes
    every pair of them to ``product_pairs``."""
    path = f"{out_dir or new_run_dir(spark, 'warehouse')}/product_pairs"
    write_stage(companions.product_pairs(read_source(spark, source_dir, "order_items", ["order_id", "product_id"])), path)
    groups = companions.companion_groups(read_stage(spark, path, "companion_slotting_job"))
    inventory, catalog, locations = _wh(spark, source_dir)
    return companions.companion_slots(groups, w.inventory_balances(inventory, catalog, locations), locations)


def sku_replenishment_policy_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Thresholds per SKU from its own sales and lead times, with what to buy
    now; writes and returns the policy."""
    path = f"{out_dir or new_run_dir(spark, 'warehouse')}/sku_replenishment_policy"
    items = v.distinct_items(read_source(spark, source_dir, "order_items", v.ITEM_COLUMNS))
    orders = v.distinct_order_times(read_source(spark, source_dir, "shop_orders", v.ORDER_TIME_COLUMNS))
    measures = v.vendor_profile(items, orders, key="product_id").filter(v.is_eligible(key="product_id"))
    inventory, catalog, _ = _wh(spark, source_dir)
    profile = v.add_reorder_columns(v.add_safety_stock(measures))
    write_stage(w.replenishment_policy(catalog, profile, inventory), path)
    return read_stage(spark, path, "sku_replenishment_policy_job")


def _wh(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_source(spark, source_dir, BALANCES),
        read_source(spark, source_dir, "product_catalog"),
        read_source(spark, source_dir, LOCATIONS),
    )


def inventory_constraint_violations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock balance rows breaking key, quantity or reference rules."""
    inventory, catalog, locations = _wh(spark, source_dir)
    return w.inventory_constraint_violations(inventory, catalog, locations)


def inventory_balances_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live stock balances of known SKUs in known bins."""
    inventory, catalog, locations = _wh(spark, source_dir)
    return w.inventory_balances(inventory, catalog, locations)


def pick_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pick list, sorted in walking order."""
    inventory, catalog, locations = _wh(spark, source_dir)
    return w.pick_list(inventory, catalog, locations)


def replenishment_alerts_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes the alert table and registers it as a view."""
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    inventory, catalog, _ = _wh(spark, source_dir)
    path = f"{out_dir}/{ALERTS}"
    write_stage(w.replenishment_alerts(catalog, inventory), path)
    alerts = read_stage(spark, path, "replenishment_alerts_job")
    alerts.createOrReplaceTempView(ALERTS_VIEW)
    return alerts


def replenishment_worklist_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs needing replenishment, most depleted first."""
    inventory, catalog, _ = _wh(spark, source_dir)
    return w.replenishment_worklist(w.replenishment_alerts(catalog, inventory))


def abc_classification_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ABC classes, registered as a view."""
    inventory, catalog, _ = _wh(spark, source_dir)
    abc = w.abc_classification(catalog, inventory)
    abc.createOrReplaceTempView(ABC_VIEW)
    return abc


def slotting_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ABC classes with slotting advice per stocked SKU."""
    inventory, catalog, _ = _wh(spark, source_dir)
    return w.slotting_recommendations(catalog, inventory)


def warehouse_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse overview figures."""
    inventory, catalog, _ = _wh(spark, source_dir)
    return w.warehouse_kpis(catalog, inventory, w.replenishment_alerts(catalog, inventory))


def catalog_preview_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten catalog SKUs by product_id."""
    return w.catalog_preview(read_source(spark, source_dir, "product_catalog"))


def stock_ledger_reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded stock against the net of logged movements per bin."""
    return w.stock_ledger_reconciliation(
        read_source(spark, source_dir, BALANCES, ["product_id", "location_id", "qty_on_hand"]),
        read_source(spark, source_dir, MOVEMENTS),
    )


def movement_daily_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements and quantity per day and type."""
    return w.movement_daily_summary(read_source(spark, source_dir, MOVEMENTS))


def stock_movement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (product, bin) inbound, outbound and net movement (batch)."""
    return w.bin_movements(read_source(spark, source_dir, MOVEMENTS))

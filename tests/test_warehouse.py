import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlens.functions.ordering import carry_forward, number_rows, running_total
from chainlens.operators import warehouse as w
from chainlens.plans import warehouse_jobs
from chainlens.sources.schemas import schema_of

CATALOG = schema_of("product_catalog")
INVENTORY = schema_of("inventory_levels")


def _catalog(spark, rows):
    """rows: (product_id, safety, reorder, max, weight)."""
    return spark.createDataFrame(
        [(p, "cat", wt, None, None, None, rp, ss, mx) for p, ss, rp, mx, wt in rows], CATALOG
    )


def _inventory(spark, rows):
    """rows: (inventory_id, product_id, location_id, on_hand, allocated)."""
    return spark.createDataFrame([r + (None,) for r in rows], INVENTORY)


def test_replenishment_status_and_quantity(spark):
    catalog = _catalog(spark, [(p, 20, 50, 500, 1.0) for p in ("p20", "p50", "p51", "none", "neg")]
                       + [("nulls", None, None, None, 1.0)])
    inventory = _inventory(spark, [(1, "p20", "L", 20, 0), (2, "p50", "L", 30, 0), (3, "p50", "M", 20, 0),
                                   (4, "p51", "L", 51, 0), (5, "neg", "L", 0, 2), (6, "nulls", "L", 1, None)])
    got = {r.product_id: (r.inventory_health_status, r.target_po_reorder_qty, r.total_available)
           for r in w.replenishment_alerts(catalog, inventory).collect()}
    assert got["p20"] == (w.CRITICAL, 480, 20)
    assert got["p50"] == (w.WARNING, 450, 50)
    assert got["p51"] == (w.HEALTHY, 0, 51)
    assert got["none"] == (w.CRITICAL, 500, 0)
    assert got["neg"] == (w.CRITICAL, 502, -2)
    assert got["nulls"] == (w.HEALTHY, 0, 0)


def test_worklist_order_and_numbering(spark):
    alerts = spark.createDataFrame(
        [(f"p{i:02d}", w.CRITICAL if i % 2 else w.HEALTHY, 10 - i, 5) for i in range(10)]
        + [("a", w.WARNING, 9, 1), ("b", w.WARNING, 9, 1)],
        "product_id string, inventory_health_status string, total_available long, target_po_reorder_qty long",
    )
    got = [(r.seq, r.product_id) for r in w.replenishment_worklist(alerts).collect()]
    assert got == [(1, "p09"), (2, "p07"), (3, "p05"), (4, "p03"), (5, "a"), (6, "b"), (7, "p01")]


def test_pick_quantities_and_walking_order(spark):
    catalog = _catalog(spark, [("p", 1, 1, 1, 1.0)])
    locations = spark.createDataFrame(
        [("L1", "Zone-B", "Aisle-01", "Rack-01", "Shelf-01", "Bin-01", 0),
         ("L2", "Zone-A", "Aisle-02", "Rack-01", "Shelf-01", "Bin-01", 1),
         ("L3", "Zone-A", "Aisle-01", "Rack-01", "Shelf-01", "Bin-01", 1)],
        schema_of("warehouse_locations"),
    )
    inventory = _inventory(spark, [(1, "p", "L1", 9, 0), (2, "p", "L2", 3, 0), (3, "p", "L3", 5, 5),
                                   (4, "p", "L3", 10, 1), (5, "p", "L9", 10, 0)])
    got = [(r.location_id, r.qty_to_pick) for r in w.pick_list(inventory, catalog, locations).collect()]
    assert got == [("L3", 5), ("L2", 3), ("L1", 5)]


def _abc(spark, totals):
    catalog = _catalog(spark, [(f"p{i}", 1, 1, 1, None if i == 0 else 2.0) for i in range(len(totals))])
    inventory = _inventory(spark, [(i, f"p{i}", "L", t, 0) for i, t in enumerate(totals)])
    return {r.product_id: r for r in w.abc_classification(catalog, inventory).collect()}


def test_abc_classes(spark):
    distinct = _abc(spark, list(range(10, 110, 10)))
    classes = sorted(r.abc_velocity_class[:7] for r in distinct.values())
    assert classes.count("Class A") == 2 and classes.count("Class B") == 3 and classes.count("Class C") == 5
    assert distinct["p9"].percentile_rank == 10.0
    assert distinct["p0"].total_weight_volume == 1000.0
    equal = _abc(spark, [7] * 10)
    assert {r.abc_velocity_class for r in equal.values()} == {"Class C (Slow Mover)"}
    assert {r.abc_velocity_class for r in _abc(spark, [3]).values()} == {"Class C (Slow Mover)"}


def test_abc_matches_cume_dist(spark, data_root):
    from chainlens.sources.tables import read_source

    src = f"{data_root}/sf0.01"
    catalog = read_source(spark, src, "product_catalog")
    inventory = read_source(spark, src, "inventory_levels")
    abc = w.abc_classification(catalog, inventory)
    units = inventory.groupBy("product_id").agg(F.sum("qty_on_hand").alias("u"))
    skus = catalog.join(units, "product_id").filter(F.col("u").isNotNull())
    expected = skus.select(
        "product_id",
        F.cume_dist().over(Window.orderBy(F.col("u").desc())).alias("p"),
    )
    joined = abc.join(expected, "product_id").select(
        F.max(F.abs(F.col("percentile_rank") - F.round(F.col("p") * 100, 2))).alias("d")
    )
    assert joined.collect()[0].d == 0.0


def test_running_total_matches_single_partition_window(spark):
    df = spark.range(1000).select(F.col("id"), ((F.col("id") * 37) % 11).alias("v"))
    got = running_total(df, [F.col("v").desc(), F.col("id").asc()], F.col("v"), "rt", partitions=5)
    w1 = Window.orderBy(F.col("v").desc(), F.col("id").asc()).rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("rt2", F.sum("v").over(w1))
    assert got.join(expected, "id").filter(F.col("rt") != F.col("rt2")).count() == 0
    numbered = number_rows(df, [F.col("id").asc()], "n", partitions=3)
    assert numbered.filter(F.col("n") != F.col("id") + 1).count() == 0


def test_insert_ignore_load_is_repeat_safe(spark, scratch):
    import os

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = [(3, "p", "L", 1, 0), (1, "p", "L", 2, 0), (2, "q", "L", -1, 0), (4, None, "L", 1, 0),
            (5, "r", "L", None, None)]
    _inventory(spark, rows).write.parquet(f"{src}/inventory_levels.parquet")
    out = os.path.join(scratch, "out")
    first = sorted(r.inventory_id for r in warehouse_jobs.inventory_load_job(spark, src, out).collect())
    assert first == [1, 5]
    rejects = {(r.inventory_id, r.rule) for r in spark.read.parquet(f"{out}/inventory_rejects").collect()}
    assert rejects == {(3, "duplicate_key"), (2, "negative_quantity"), (4, "null_key")}
    again = sorted(r.inventory_id for r in warehouse_jobs.inventory_load_job(spark, src, out).collect())
    assert again == first


def test_every_balance_row_is_loaded_or_rejected_once(spark):
    rows = [(1, "p", "L", 1, 0), (1, "p", "L", 1, 0), (None, "q", "L", 1, 0), (None, "r", "L", 1, 0),
            (7, "r", "L", 1, 0), (None, None, "L", 1, 0), (3, "p", "L", 2, 0)]
    incoming = _inventory(spark, rows)
    fresh, rejected = w.split_inventory_load(_inventory(spark, []), incoming)
    assert {(r.inventory_id, r.product_id) for r in fresh.collect()} == {(1, "p"), (None, "q"), (7, "r")}
    everything = fresh.unionByName(rejected.drop("rule"))
    assert everything.exceptAll(incoming).count() == 0 and incoming.exceptAll(everything).count() == 0


@pytest.mark.parametrize("partitions", [None, 50])
def test_numbering_is_exact_over_many_partitions(spark, partitions):
    wide = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    got = number_rows(wide, [F.col("k").asc()], "n", partitions)
    n, distinct, low, high = got.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert (n, distinct, low, high) == (300_000, 300_000, 1, 300_000)
    w1 = Window.partitionBy(F.floor(F.col("n") / 1000)).orderBy("n")
    assert got.withColumn("before", F.lag("k").over(w1)).filter("before >= k").count() == 0


def test_worklist_and_receipts_stay_unique_at_size(spark):
    ids = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("product_id"), "id")
    alerts = ids.select(
        "product_id", F.lit(w.CRITICAL).alias("inventory_health_status"), (F.col("id") % 7).alias("total_available"),
        F.lit(5).alias("target_po_reorder_qty"),
    )
    seq = w.replenishment_worklist(alerts).agg(F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(seq) == (300_000, 1, 300_000)
    balances = ids.select(
        F.col("id").alias("inventory_id"), "product_id", F.lit("L").alias("location_id"), F.lit(1).cast("long").alias("qty_on_hand")
    )
    log = spark.createDataFrame([(41,)], "transaction_id long")
    new = w.receiving_movements(balances.repartition(9), log, F.lit(dt.datetime(2025, 1, 1)))
    assert tuple(new.agg(F.countDistinct("transaction_id"), F.min("transaction_id")).first()) == (300_000, 42)


def test_location_seed_is_repeat_safe(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    first = warehouse_jobs.warehouse_location_seed_job(spark, src, scratch)
    n_source = spark.read.parquet(f"{src}/warehouse_locations.parquet").count()
    assert first.count() == n_source + 100
    assert first.filter(F.col("location_id") == "WH1-ZA-A01-R02-B01").collect()[0].rack == "Rack-02"
    assert warehouse_jobs.warehouse_location_seed_job(spark, src, scratch).count() == n_source + 100


def test_bin_assignment_is_repeatable_and_spread(spark, data_root):
    src = f"{data_root}/sf0.01"
    a = warehouse_jobs.sku_bin_assignment_report(spark, src)
    b = warehouse_jobs.sku_bin_assignment_report(spark, src)
    catalog = spark.read.parquet(f"{src}/product_catalog.parquet")
    locations = spark.read.parquet(f"{src}/warehouse_locations.parquet")
    assert a.count() == catalog.count() == a.select("product_id").distinct().count()
    assert a.join(locations, "location_id", "left_anti").count() == 0
    assert a.exceptAll(b).count() == 0
    other = warehouse_jobs.sku_bin_assignment_report(spark, src, seed=7)
    assert other.exceptAll(a).count() > 0


def test_receiving_log_appends_new_ids(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    stamp = dt.datetime(2025, 1, 1, 8, 0)
    warehouse_jobs.inventory_load_job(spark, src, scratch)
    first = warehouse_jobs.receiving_log_job(spark, src, scratch, as_of=stamp)
    existing_max = spark.read.parquet(f"{src}/inventory_transactions.parquet").agg(F.max("transaction_id")).collect()[0][0]
    ids = [r.transaction_id for r in first.collect()]
    assert len(ids) == len(set(ids)) and min(ids) == existing_max + 1
    assert first.filter(F.col("transaction_timestamp") != F.lit(stamp)).count() == 0
    loaded = spark.read.parquet(f"{scratch}/inventory_levels").filter(F.col("qty_on_hand").isNotNull())
    assert len(ids) == loaded.count()
    receipts = first.select(
        "product_id", F.col("to_location_id").alias("location_id"), F.col("qty_changed").alias("qty_on_hand")
    )
    assert receipts.exceptAll(loaded.select("product_id", "location_id", "qty_on_hand")).count() == 0
    assert loaded.select("product_id", "location_id", "qty_on_hand").exceptAll(receipts).count() == 0
    assert {(r.from_location_id, r.transaction_type) for r in first.collect()} == {("SUPPLIER_DOCK", "RECEIVING")}
    second = warehouse_jobs.receiving_log_job(spark, src, scratch, as_of=stamp)
    assert second.agg(F.min("transaction_id")).collect()[0][0] == max(ids) + 1
    log = spark.read.parquet(f"{scratch}/inventory_transactions")
    assert log.filter(F.col("transaction_type") == "RECEIVING").count() >= 2 * len(ids)


def test_ledger_counts_cycle_counts_and_skips_docks(spark):
    t = spark.createDataFrame(
        [(1, "p", "SUPPLIER_DOCK", "B1", 10, "RECEIVING", None),
         (2, "p", "B1", None, 3, " pick", None),
         (3, "p", "B1", "B2", 2, "TRANSFER", None),
         (4, "p", None, "B2", -1, "CYCLE_COUNT", None),
         (5, "p", "RECEIVING_DOCK", "B3", 4, "PUTAWAY", None)],
        schema_of("inventory_transactions"),
    )
    inv = _inventory(spark, [(1, "p", "B1", 5, 0), (2, "p", "B9", 7, 0)])
    got = {r.location_id: (r.on_hand, r.net_movement, r.difference)
           for r in w.stock_ledger_reconciliation(inv, t).collect()}
    assert got == {"B1": (5, 5, 0), "B2": (0, 1, -1), "B3": (0, 4, -4), "B9": (7, 0, 7)}


def test_previews_are_heads_of_the_full_results(spark, data_root):
    from chainlens.sources.tables import read_source

    src = f"{data_root}/sf0.01"
    inv, cat, loc = (read_source(spark, src, t) for t in ("inventory_levels", "product_catalog", "warehouse_locations"))
    full_route = [r.inventory_id for r in w.pick_list(inv, cat, loc).collect()]
    assert [r.inventory_id for r in w.pick_list(inv, cat, loc, limit=50).collect()] == full_route[:50]
    ids = sorted(r.inventory_id for r in w.inventory_balances(inv, cat, loc).collect())
    assert [r.inventory_id for r in w.inventory_balances(inv, cat, loc, limit=10).collect()] == ids[:10]


def test_receiving_needs_the_loaded_balance_table(spark, data_root, scratch):
    from chainlens.sources.stages import MissingStageError

    with pytest.raises(MissingStageError, match="inventory_load_job"):
        warehouse_jobs.receiving_log_job(spark, f"{data_root}/sf0.001", scratch)


def test_constraint_report_names_every_broken_rule(spark):
    bins = spark.createDataFrame(
        [("L1", "Z", "A", "R", "S", "B", 1), ("L2", None, None, "R", "S", "B", 1)], schema_of("warehouse_locations")
    )
    catalog = _catalog(spark, [("p", *[None] * 4), ("p", *[None] * 4), (None, *[None] * 4)])
    stock = _inventory(spark, [(1, "p", "L1", 1, 0), (2, "p", "L1", -1, -1), (3, "q", "L9", None, None),
                               (3, None, None, 1, 1), (4, "p", "L2", 1, 0)])
    log = spark.createDataFrame([(7, "p", None, None, None, None, None)], schema_of("inventory_transactions"))
    got = {tuple(r) for r in w.warehouse_constraint_report(bins, catalog, stock, log).collect()}
    assert got == {
        ("warehouse_locations", "not_null", "L2", 1),
        ("product_catalog", "primary_key", "p", 2),
        ("product_catalog", "primary_key", None, 1),
        ("inventory_levels", "unique", "1", 1),
        ("inventory_levels", "unique", "2", 1),
        ("inventory_levels", "check", "2", 1),
        ("inventory_levels", "foreign_key", "3", 1),
        ("inventory_levels", "primary_key", "3", 2),
        ("inventory_transactions", "not_null", "7", 1),
    }


def test_table_load_is_repeat_safe_and_counts_every_row(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    first = sorted(warehouse_jobs.warehouse_table_load_job(spark, src, scratch).collect())
    loaded = {r.table_name: r for r in first}
    assert loaded["inventory_levels"].table_rows == warehouse_jobs.inventory_load_job(spark, src).count()
    for r in first:
        assert spark.read.parquet(f"{scratch}/{r.table_name}_rejects").count() == r.rejected_rows
        assert spark.read.parquet(f"{scratch}/{r.table_name}").schema == schema_of(r.table_name)
    assert sorted(warehouse_jobs.warehouse_table_load_job(spark, src, scratch).collect()) == first


def test_policy_uses_own_sales_or_the_catalog(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = {r.product_id: r for r in warehouse_jobs.sku_replenishment_policy_job(spark, src).collect()}
    catalog = spark.read.parquet(f"{src}/product_catalog.parquet").collect()
    assert len(got) == len(catalog)
    kept = [r for r in catalog if got[r.product_id].policy_source == "catalog"]
    assert 0 < len(kept) < len(catalog)
    for r in kept:
        row = got[r.product_id]
        assert (row.safety_stock, row.reorder_point, row.max_stock) == (r.safety_stock, r.reorder_point, r.max_stock)
        assert row.avg_daily_demand is None and row.avg_vlt_days is None
    for row in got.values():
        if row.policy_source == "computed":
            during = row.avg_daily_demand * row.avg_vlt_days
            assert row.reorder_point == round(during + row.safety_stock) and row.max_stock == round(row.reorder_point + during)


def test_allocation_serves_a_product_that_very_many_orders_want(spark):
    """100,000 units and 10,000 bins of one product, with too little stock, beside small products."""
    units = spark.range(100_000).select(
        F.format_string("o%06d", F.pmod(F.col("id") * 7919, F.lit(100_000))).alias("order_id"),
        F.lit(1).cast("long").alias("order_item_id"),
        F.lit("hot").alias("product_id"),
        F.timestamp_seconds(F.col("id") % 1000).cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    small = spark.createDataFrame(
        [("x1", 1, "a", None), ("x1", 2, "a", None), ("x2", 1, None, None), ("x3", 1, "zz", None), ("x4", 1, "hotter", None)],
        "order_id string, order_item_id long, product_id string, order_purchase_timestamp timestamp_ntz",
    )
    bins = spark.range(10_000).select(
        *[F.format_string(f"{c}%04d", "id").alias(c) for c in ("zone", "aisle", "rack", "shelf", "bin", "location_id")],
        F.lit("hot").alias("product_id"), F.col("id").alias("inventory_id"), (F.col("id") % 9 + 1).alias("qty_available"),
    )
    other = bins.where("inventory_id in (3, 4)").withColumn("product_id", F.when(F.col("inventory_id") == 3, "a").otherwise("b"))
    other = other.withColumn("inventory_id", F.col("inventory_id") + 20_000).withColumn("qty_available", F.lit(1).cast("long"))
    got = w.allocate_stock(units.unionByName(small), bins.unionByName(other)).toPandas()
    assert len(got) == 100_005 and not got.duplicated(["order_id", "order_item_id"]).any()
    hot = got[got.product_id == "hot"]
    stock = bins.select("inventory_id", "qty_available").toPandas().set_index("inventory_id").qty_available
    used = hot[hot.pick_status == "ALLOCATED"].groupby("inventory_id").size()
    assert (used == stock).all()  # no row serves more than it has, and none is unused while units are short
    # The oldest units are the ones served, from the first bins on.
    queue = units.orderBy("order_purchase_timestamp", "order_id").select("order_id").toPandas().order_id
    want = [row for row, n in stock.sort_index().items() for _ in range(n)]
    served = hot.set_index("order_id").inventory_id[queue]
    assert served.head(len(want)).tolist() == want and served.tail(len(queue) - len(want)).isna().all()
    rest = {(r.order_id, r.order_item_id): (r.pick_status, r.location_id) for r in got[got.product_id != "hot"].itertuples()}
    assert rest.pop(("x1", 1)) == ("ALLOCATED", "location_id0003")
    assert {status for status, _ in rest.values()} == {"SHORT"}


def test_carry_forward_over_many_partitions(spark):
    df = spark.createDataFrame([(k, k // 40 if k % 40 == 7 else None) for k in range(400)], "k long, v long")
    for partitions in (1, 7, 90):
        got = {r.k: r.seen for r in carry_forward(df, [F.col("k")], F.col("v"), "seen", partitions).collect()}
        assert got == {k: (k - 7) // 40 if k >= 7 else None for k in range(400)}

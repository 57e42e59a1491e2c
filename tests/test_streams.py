"""Streaming jobs against the batch operators on the same rows.

The inputs are real tables cut into shuffled chunk files, so rows arrive out
of time order, reviews and items can come before their order, and the last
chunk re-sends copies of earlier rows.  Each stream is stopped half-way and
restarted from its checkpoint after the remaining files appear.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.operators import demand as d
from chainlens.operators import order_risk as r
from chainlens.operators import vendors as v
from chainlens.operators.warehouse import bin_movements
from chainlens.sources.tables import read_table
from chainlens.streaming.demand_stream import monthly_demand_stream
from chainlens.streaming.exposure_stream import FACTS, exposure_summary_stream
from chainlens.streaming.order_flag_stream import order_flag_stream
from chainlens.streaming.stock_stream import stock_movement_stream
from chainlens.streaming.vendor_stream import vendor_lead_time_stream

CHUNKS = 4


def _chunk(source: str, folder: str, seed: int) -> tuple[str, list[str]]:
    """Cuts a Parquet table into shuffled chunk files; the last chunk also
    carries copies of a few rows of the first.  Returns (folder, files)."""
    table = pq.read_table(source)
    rng = __import__("random").Random(seed)
    order = list(range(table.num_rows))
    rng.shuffle(order)
    parts = [order[i::CHUNKS] for i in range(CHUNKS)]
    parts[-1] = parts[-1] + parts[0][: max(1, len(parts[0]) // 10)]
    os.makedirs(folder)
    staging = folder + "-staging"
    os.makedirs(staging)
    files = []
    for i, idx in enumerate(parts):
        name = f"chunk-{i:02d}.parquet"
        files.append((os.path.join(staging, name), os.path.join(folder, name)))
        pq.write_table(table.take(pa.array(idx)), files[-1][0])
    return folder, files


def _release(files: list[tuple[str, str]]) -> None:
    """Moves chunk files from their staging folder into the watched folder."""
    for staged, visible in files:
        os.replace(staged, visible)


def _rows(df, cols):
    out = []
    for row in df.select(*cols).collect():
        out.append(tuple(round(x, 6) if isinstance(x, float) else x for x in row))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(params=["sf0.001", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def _batch(spark, folder, table):
    return read_table(spark, folder, table)


def test_monthly_demand_stream_restarts_without_double_counting(spark, sf, scratch):
    folder, files = _chunk(f"{sf}/store_demand_daily.parquet", f"{scratch}/in", 1)
    out = f"{scratch}/out"
    _release(files[:2])
    monthly_demand_stream(spark, folder, out, max_files_per_trigger=1)
    _release(files[2:])
    got = monthly_demand_stream(spark, folder, out, max_files_per_trigger=1)
    expected = d.monthly_category_demand(d.distinct_daily_demand(_batch(spark, folder, "store_demand_daily")))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_order_flag_stream_matches_batch(spark, sf, scratch):
    folders = {}
    files = {}
    for i, t in enumerate(("shop_orders", "order_reviews", "order_payments")):
        folders[t], files[t] = _chunk(f"{sf}/{t}.parquet", f"{scratch}/{t}", 10 + i)
    out = f"{scratch}/out"
    for t in files:
        _release(files[t][:2])
    order_flag_stream(spark, folders["shop_orders"], folders["order_reviews"], folders["order_payments"],
                      out, max_files_per_trigger=1)
    for t in files:
        _release(files[t][2:])
    got = order_flag_stream(spark, folders["shop_orders"], folders["order_reviews"],
                            folders["order_payments"], out, max_files_per_trigger=1)
    expected = r.order_risk_flags(*(_batch(spark, folders[t], t) for t in folders))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_exposure_summaries_take_back_what_later_rows_change(spark, sf, scratch):
    folders, files = {}, {}
    for i, t in enumerate(FACTS):
        folders[t], files[t] = _chunk(f"{sf}/{t}.parquet", f"{scratch}/{t}", 30 + i)
    catalog = _batch(spark, f"{sf}/product_catalog.parquet", "product_catalog")
    # Items come first and reviews last, so flags and shares of known orders change again and again.
    for released in (["order_items", "shop_orders"], ["order_payments"], ["order_reviews"]):
        for t in released:
            _release(files[t][:3])
        exposure_summary_stream(spark, folders, catalog, f"{scratch}/out", max_files_per_trigger=2)
    for t in FACTS:
        _release(files[t][3:])
    got = exposure_summary_stream(spark, folders, catalog, f"{scratch}/out")
    flagged = r.order_risk_flags(*(_batch(spark, folders[t], t) for t in ("shop_orders", "order_reviews", "order_payments")))
    allocated = r.allocate_exposure(flagged, r.distinct_items(_batch(spark, folders["order_items"], "order_items")), catalog)
    for group, summary in (("seller", r.seller_risk_summary(allocated)), ("category", r.category_risk_summary(allocated))):
        own = got.filter(F.col("group_type") == group).drop("group_type")
        assert _rows(own, own.columns) == _rows(summary, summary.columns)


def test_vendor_lead_time_stream_matches_batch(spark, sf, scratch):
    orders, order_files = _chunk(f"{sf}/shop_orders.parquet", f"{scratch}/orders", 20)
    items, item_files = _chunk(f"{sf}/order_items.parquet", f"{scratch}/items", 21)
    out = f"{scratch}/out"
    _release(order_files[:1] + item_files[:3])
    vendor_lead_time_stream(spark, orders, items, out, max_files_per_trigger=1)
    _release(order_files[1:] + item_files[3:])
    got = vendor_lead_time_stream(spark, orders, items, out, max_files_per_trigger=1)
    b_items = v.distinct_items(_batch(spark, items, "order_items"))
    b_orders = v.distinct_order_times(_batch(spark, orders, "shop_orders"))
    expected = v.eligible_vendors(v.vendor_lead_time_stats(v.delivery_lead_times(b_items, b_orders)))
    assert expected.count() > 0
    assert _rows(got, v.STATS_COLUMNS) == _rows(expected, v.STATS_COLUMNS)


def test_stock_movement_stream_counts_replays(spark, sf, scratch):
    folder, files = _chunk(f"{sf}/inventory_transactions.parquet", f"{scratch}/in", 30)
    out = f"{scratch}/out"
    _release(files[:3])
    stock_movement_stream(spark, folder, out, max_files_per_trigger=1)
    _release(files[3:])
    got = stock_movement_stream(spark, folder, out, max_files_per_trigger=1)
    expected = bin_movements(_batch(spark, folder, "inventory_transactions"))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_changelog_compaction_keeps_the_newest_row_per_key(spark, scratch):
    import os

    from chainlens.streaming.sinks import changelog_writer, latest_by_key

    path = f"{scratch}/log"
    schema = "k string, v long"
    write = changelog_writer(path, keys=["k"], compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3), (None, 9)],
        [("b", 4)],
        [("a", 5), (None, 10)],
    ]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    assert sorted(os.listdir(f"{path}_base")) == ["upto=2", "upto=4"]
    current = latest_by_key(spark, path, ["k"], spark.createDataFrame([], schema).schema)
    got = sorted(current.collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [tuple(r) for r in got] == [("a", 5), ("b", 4), ("c", 3), (None, 10)]
    write(spark.createDataFrame(batches[4], schema), 4)
    again = latest_by_key(spark, path, ["k"], spark.createDataFrame([], schema).schema)
    assert sorted(again.collect(), key=lambda r: (r.k is None, r.k or "")) == got


@pytest.mark.parametrize("partitions", [None, 5])
def test_stream_started_on_an_empty_folder_keeps_its_parallelism(spark, data_root, scratch, partitions):
    folder, files = _chunk(f"{data_root}/sf0.001/inventory_transactions.parquet", f"{scratch}/in", 40)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stock_movement_stream(spark, folder, f"{scratch}/out", partitions=partitions)
    _release(files[:1])
    stock_movement_stream(spark, folder, f"{scratch}/out", partitions=partitions)
    _release(files[1:])
    stock_movement_stream(spark, folder, f"{scratch}/out")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    stores = os.listdir(f"{scratch}/out/_checkpoint/bin_movements/state/0")
    assert len([d for d in stores if d.isdigit()]) == (partitions or int(before))

"""Per-seller lead-time statistics kept current from order and item streams.

Items may arrive before or after their order, and rows late or twice.
Both streams are deduplicated in Spark's state store (items on
(order_id, order_item_id), orders on order_id); orders are reduced to the
delivered ones with a lead time in range; then one inner stream-stream join
on order_id emits, exactly once each,

* every lead-time row (an item joined to its timed order), and
* every (seller, order) pair, from items deduplicated on (order_id,
  seller_id) and unioned into the item side - so a seller's distinct-order
  count is a plain count.

A join may not be followed by an aggregation in a streaming query, so each
micro-batch folds its rows into per-seller mergeable moments - row count,
mean, sum of squared deviations (M2, merged with Chan's parallel formula),
on-time count and order count - and writes the merged per-seller snapshot.
The snapshot has one row per seller, so the per-batch work grows with the
batch and the seller count, never with the history.  No watermark is set
(late rows for any time must count), so join and deduplication state grow
with the data and are spread over the state store partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.numeric import ratio
from chainlens.operators import vendors as v
from chainlens.sources.schemas import struct_of
from chainlens.sources.stages import new_run_dir
from chainlens.sources.tables import table_path
from chainlens.streaming.sinks import (
    batch_dir,
    latest_snapshot,
    previous_snapshot,
    read_stream,
    run_available,
    stream_session,
)

MOMENTS = struct_of(
    "seller_id STRING, n BIGINT, mean DOUBLE, m2 DOUBLE, on_time BIGINT, orders BIGINT"
)


def lead_time_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lead-time rows and (seller, order) pairs as one stream of events.

    Item rows (deduplicated on order_id, order_item_id) and seller-order
    pairs (deduplicated on order_id, seller_id) are unioned into one item
    side, so a single stream-stream join with the timed orders emits both,
    each exactly once, whichever side arrives first.
    """
    rows = items.select(*v.ITEM_COLUMNS).dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "seller_id", F.lit("row").alias("kind")
    )
    pairs = items.select("order_id", "seller_id").dropDuplicates(["order_id", "seller_id"]).select(
        "order_id", "seller_id", F.lit("pair").alias("kind")
    )
    item_side = rows.unionByName(pairs).filter(F.col("seller_id").isNotNull())
    timed = v.with_lead_time(
        orders.select(*v.ORDER_TIME_COLUMNS).dropDuplicates(["order_id"])
    ).select("order_id", "vlt_days", "on_time")
    return item_side.join(timed, "order_id").select(
        "seller_id", "order_id", "vlt_days", "on_time", "kind"
    )


def batch_moments(events: DataFrame) -> DataFrame:
    """Per-seller moments of one batch of events, in one pass."""
    row = F.col("kind") == "row"
    days = F.when(row, F.col("vlt_days"))
    return events.groupBy("seller_id").agg(
        F.count_if(row).alias("n"),
        F.avg(days).alias("mean"),
        F.coalesce(F.var_samp(days) * (F.count(days) - 1), F.lit(0.0)).alias("m2"),
        F.count_if(row & F.col("on_time")).alias("on_time"),
        F.count_if(F.col("kind") == "pair").alias("orders"),
    )


def merge_moments(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Combines two per-seller moment tables (Chan et al. for mean and M2)."""
    a = previous.select(
        "seller_id", *[F.col(c).alias(f"a_{c}") for c in ("n", "mean", "m2", "on_time", "orders")]
    )
    b = batch.select(
        "seller_id", *[F.col(c).alias(f"b_{c}") for c in ("n", "mean", "m2", "on_time", "orders")]
    )
    j = a.join(b, "seller_id", "full_outer")
    na = F.coalesce(F.col("a_n"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("b_n"), F.lit(0)).cast("double")
    n = na + nb
    delta = F.col("b_mean") - F.col("a_mean")
    mean = (
        F.when(nb == 0, F.col("a_mean"))
        .when(na == 0, F.col("b_mean"))
        .otherwise(F.col("a_mean") + delta * nb / n)
    )
    m2 = (
        F.when(nb == 0, F.col("a_m2"))
        .when(na == 0, F.col("b_m2"))
        .otherwise(F.col("a_m2") + F.col("b_m2") + delta * delta * na * nb / n)
    )
    return j.select(
        "seller_id",
        n.cast("bigint").alias("n"),
        mean.alias("mean"),
        F.coalesce(m2, F.lit(0.0)).alias("m2"),
        (F.coalesce("a_on_time", F.lit(0)) + F.coalesce("b_on_time", F.lit(0))).alias("on_time"),
        (F.coalesce("a_orders", F.lit(0)) + F.coalesce("b_orders", F.lit(0))).alias("orders"),
    )


def stats_from_moments(moments: DataFrame, min_orders: int = 3) -> DataFrame:
    """The vendor lead-time statistics of eligible sellers."""
    std = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0))
    return (
        moments.filter(F.col("orders") >= min_orders)
        .select(
            "seller_id",
            F.col("orders").alias("order_count"),
            F.col("mean").alias("avg_vlt_days"),
            std.alias("vlt_std_dev"),
            ratio("on_time", "n").alias("on_time_rate"),
        )
        .withColumn("vlt_cv", F.coalesce(ratio("vlt_std_dev", "avg_vlt_days"), F.lit(0.0)))
    )


def _snapshot_writer(spark: SparkSession, path: str):
    def write(events: DataFrame, batch_id: int) -> None:
        merged = merge_moments(
            previous_snapshot(spark, path, batch_id, MOMENTS), batch_moments(events)
        )
        merged.write.mode("overwrite").parquet(batch_dir(path, batch_id))

    return write


def vendor_lead_time_stream(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Processes every order and item file available (resuming from
    ``out_dir``'s checkpoint) and returns the current per-seller table.

    ``partitions`` is the number of state partitions, fixed by the first batch;
    by default it is the session's shuffle partitions."""
    spark = stream_session(spark, partitions)
    events = lead_time_events(
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger),
        read_stream(spark, items_path, "order_items", max_files_per_trigger),
    )
    path = f"{out_dir}/seller_moments"
    run_available(
        events.writeStream.outputMode("append").foreachBatch(_snapshot_writer(spark, path)),
        f"{out_dir}/_checkpoint/seller_moments",
    )
    return stats_from_moments(latest_snapshot(spark, path, MOMENTS))


def vendor_lead_time_stream_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the order and item tables of ``source_dir`` into a fresh run folder."""
    return vendor_lead_time_stream(
        spark,
        table_path(source_dir, "shop_orders"),
        table_path(source_dir, "order_items"),
        new_run_dir(spark, "vendor_stream"),
    )

"""Running net stock movement per SKU and bin from the movement log stream.

Every logged movement counts, replays included, and none is dropped for
being late or having no timestamp, so no watermark is used.  The batch
operator ``operators.warehouse.bin_movements`` runs unchanged on the stream:
inbound and outbound legs are two projections of the same stream, unioned
and summed per (product, bin) in update mode; changed bins go to a change
log.  A restart continues from the checkpoint without counting a movement
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators.warehouse import bin_movements
from chainlens.sources.stages import new_run_dir
from chainlens.sources.tables import table_path
from chainlens.streaming.sinks import (
    changelog_writer,
    latest_by_key,
    read_stream,
    run_available,
    stream_session,
)

KEYS = ("product_id", "location_id")


def stock_movement_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Processes every movement file available under ``source_path`` and
    returns the current per-bin inbound, outbound and net movement.

    ``partitions`` is the number of state partitions, fixed by the first batch;
    by default it is the session's shuffle partitions."""
    spark = stream_session(spark, partitions)
    moves = bin_movements(
        read_stream(spark, source_path, "inventory_transactions", max_files_per_trigger)
    )
    table = f"{out_dir}/bin_movements"
    schema = moves.schema
    run_available(
        moves.writeStream.outputMode("update").foreachBatch(changelog_writer(table, keys=KEYS)),
        f"{out_dir}/_checkpoint/bin_movements",
    )
    return latest_by_key(spark, table, KEYS, schema)


def stock_movement_stream_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the movement log of ``source_dir`` into a fresh run folder."""
    return stock_movement_stream(
        spark,
        table_path(source_dir, "inventory_transactions"),
        new_run_dir(spark, "stock_stream"),
    )

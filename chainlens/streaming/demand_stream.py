"""Monthly category demand kept current from a stream of daily store rows.

Rows may arrive late for any earlier month and some arrive twice.  The
stream is deduplicated on the panel key (date, store, product) in Spark's
state store, then aggregated per (month, category) in update mode: each
micro-batch emits only the groups it changed, which go to a change log.
No watermark is set, because a late row for any month must still count;
the deduplication state therefore grows with the number of distinct panel
rows and is spread over the state store partitions (use the RocksDB state
store provider for large panels).

The final table equals ``operators.demand.monthly_category_demand`` over the
whole panel, and restarting from the checkpoint never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import demand as d
from chainlens.sources.stages import new_run_dir
from chainlens.sources.tables import table_path
from chainlens.streaming.sinks import (
    changelog_writer,
    latest_by_key,
    read_stream,
    run_available,
    stream_session,
)

KEYS = ("year_month", "category")
PANEL_KEY = ("date", "store_id", "product_id")


def monthly_demand_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Processes every daily-panel file available under ``source_path``
    (resuming from ``out_dir``'s checkpoint) and returns the current
    month-category table.

    ``partitions`` is the number of state partitions, fixed by the first batch;
    by default it is the session's shuffle partitions."""
    spark = stream_session(spark, partitions)
    rows = read_stream(spark, source_path, "store_demand_daily", max_files_per_trigger)
    unique = rows.select(*d.DAILY_DEMAND_COLUMNS).dropDuplicates(list(PANEL_KEY))
    monthly = d.monthly_category_demand(unique)
    schema = monthly.schema
    table = f"{out_dir}/monthly_category_demand"
    run_available(
        monthly.writeStream.outputMode("update").foreachBatch(changelog_writer(table, keys=KEYS)),
        f"{out_dir}/_checkpoint/monthly_category_demand",
    )
    return latest_by_key(spark, table, KEYS, schema)


def monthly_demand_stream_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the daily panel of ``source_dir`` into a fresh run folder."""
    return monthly_demand_stream(
        spark, table_path(source_dir, "store_demand_daily"), new_run_dir(spark, "demand_stream")
    )

"""Seller and category exposure summaries kept current from four streams.

A later review, payment or item can change an order's flag, its exposure and
how that is spread over all its items.  So the state keeps, for each order, the
distinct rows seen of it.  When a batch adds one, the order's old and new rows
both go on: the summaries take back what the old ones gave and add what the
new ones give.  A row that is already known changes nothing.

An order's rows are few, but its review may come long after it, so no
watermark is set and every order keeps its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import order_risk as r
from chainlens.sources.stages import new_run_dir
from chainlens.sources.tables import read_source, table_path
from chainlens.streaming.sinks import (
    batch_dir,
    latest_snapshot,
    previous_snapshot,
    read_stream,
    run_available,
    stream_session,
)

#: What the summaries read of each table, beside the order.
FACTS = {
    "shop_orders": "order_status string",
    "order_reviews": "review_score bigint",
    "order_payments": "payment_sequential bigint, payment_value double",
    "order_items": "order_item_id bigint, product_id string, seller_id string, price double",
}
CHANGED = "order_id string, facts array<struct<source:string,fact:string,seen:timestamp>>, now timestamp"
TOTALS = "group_type string, group_id string, orders bigint, flagged bigint, exposure decimal(38,10)"


def _columns(table: str) -> list[str]:
    return [field.split(" ")[0] for field in FACTS[table].split(", ")]


def order_facts(table: str, rows: DataFrame) -> DataFrame:
    """The rows of one table as order_id, source and fact (JSON); rows without an order add nothing."""
    fact = F.to_json(F.struct(*_columns(table)))
    return rows.filter("order_id is not null").select("order_id", F.lit(table).alias("source"), fact.alias("fact"))


def changed_orders(facts: DataFrame) -> DataFrame:
    """Orders that a batch adds a row to, with all their distinct rows and the time of the batch that brought each.

    The current time is one value for a whole batch, also when the batch is run again.
    """
    new = facts.dropDuplicates(["order_id", "source", "fact"]).withColumn("seen", F.current_timestamp())
    return new.groupBy("order_id").agg(F.collect_list(F.struct("source", "fact", "seen")).alias("facts")).withColumn(
        "now", F.current_timestamp()
    )


def versions(changed: DataFrame) -> DataFrame:
    """The rows of changed orders before the batch (change -1) and after it (change 1)."""
    rows = changed.select("order_id", "now", F.inline("facts"))
    changes = F.when(F.col("seen") == F.col("now"), F.array(F.lit(1))).otherwise(F.array(F.lit(-1), F.lit(1)))
    return rows.select("order_id", "source", "fact", F.explode(changes).alias("change"))


def summary_changes(changed: DataFrame, catalog: DataFrame) -> DataFrame:
    """What old and new versions of orders add to each seller's and category's totals."""
    both = changed.withColumn("order_id", F.concat("order_id", F.lit(" "), F.col("change")))

    def table(name: str) -> DataFrame:
        rows = both.filter(F.col("source") == name).select("order_id", F.from_json("fact", FACTS[name]).alias("fact"))
        return rows.select("order_id", "fact.*")

    none = F.lit(None)
    orders = table("shop_orders").select(
        "order_id", none.cast("string").alias("customer_id"), "order_status", none.cast("timestamp_ntz").alias("order_purchase_timestamp")
    )
    flagged = r.order_risk_flags(orders, table("order_reviews"), table("order_payments"))
    allocated = r.allocate_exposure(flagged, table("order_items"), catalog)
    groups = F.array(
        F.struct(F.lit("seller").alias("group_type"), F.col("seller_id").alias("group_id")),
        F.struct(F.lit("category").alias("group_type"), F.col("product_category_name").alias("group_id")),
    )
    grouped = allocated.withColumn("group", F.explode(groups)).select("*", "group.*").filter("group_id is not null")
    per_order = r.exposure_per_order(grouped, "group_type", "group_id", "order_id")
    change = F.when(F.col("order_id").endswith("-1"), -1).otherwise(1)
    return per_order.select(
        "group_type", "group_id", change.cast("bigint").alias("orders"),
        F.when(F.col("_flag"), change).otherwise(0).cast("bigint").alias("flagged"),
        (change * F.coalesce("_exp", F.lit(0))).cast("decimal(38,10)").alias("exposure"),
    )


def exposure_summary_stream(
    spark: SparkSession,
    paths: dict[str, str],
    catalog: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Processes every file available on the four streams and returns both summaries.

    ``paths`` names the files of each table in FACTS.  A later call with the
    same ``out_dir`` goes on where this one stopped.  Each batch writes its
    changed orders and then the totals after it; a batch that is run again
    after a failure replaces both.  ``partitions`` is the number of state
    partitions, fixed by the first batch; by default it is the session's
    shuffle partitions.
    """
    session = stream_session(spark, partitions)
    streams = [order_facts(t, read_stream(session, paths[t], t, max_files_per_trigger)) for t in FACTS]
    facts = streams[0]
    for other in streams[1:]:
        facts = facts.unionByName(other)
    totals_path = f"{out_dir}/exposure_totals"
    schema = session.createDataFrame([], TOTALS).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        orders_path = batch_dir(f"{out_dir}/changed_orders", batch_id)
        batch.write.mode("overwrite").parquet(orders_path)
        changes = summary_changes(versions(own.read.schema(CHANGED).parquet(orders_path)), catalog)
        totals = previous_snapshot(own, totals_path, batch_id, schema).unionByName(changes).groupBy("group_type", "group_id").agg(
            F.sum("orders").alias("orders"), F.sum("flagged").alias("flagged"), F.sum("exposure").cast("decimal(38,10)").alias("exposure")
        )
        totals.write.mode("overwrite").parquet(batch_dir(totals_path, batch_id))

    run_available(changed_orders(facts).writeStream.outputMode("update").foreachBatch(merge), f"{out_dir}/_checkpoint/exposure")
    totals = latest_snapshot(spark, totals_path, schema).select(
        "group_type", "group_id", F.col("orders").alias("total_orders"), F.col("flagged").alias("flagged_orders"),
        F.col("exposure").cast("double").alias("_exposure"),
    )
    return r.with_risk_rate(totals, "group_type", "group_id")


def exposure_summary_stream_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the order, review, payment and item tables of ``source_dir``."""
    catalog = read_source(spark, source_dir, "product_catalog", ["product_id", "product_category_name"])
    paths = {table: table_path(source_dir, table) for table in FACTS}
    return exposure_summary_stream(spark, paths, catalog, new_run_dir(spark, "exposure_summary_stream"))

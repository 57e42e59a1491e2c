"""Order risk flags kept current from streams of orders, reviews and payments.

A review or payment may arrive before or long after its order, and rows may
arrive twice.  The three streams are put into one shape and aggregated per
order in Spark's state store: the order's fields (copies are identical, so
``max`` keeps them), its lowest review score and its payment total over
distinct (order_id, payment_sequential) payments (deduplicated in state
first).  Update mode emits the orders a batch changed; those that have
their order row get their flag recomputed and go to a change log.  An
order's flag therefore changes when a later review or payment changes it.

No watermark is set: a review may come long after its order, so per-order
state is kept for every order (spread over the state store partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.numeric import exact_sum
from chainlens.operators import order_risk as r
from chainlens.sources.stages import new_run_dir
from chainlens.sources.tables import table_path
from chainlens.streaming.sinks import (
    changelog_writer,
    latest_by_key,
    read_stream,
    run_available,
    stream_session,
)


def _one_shape(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    null_str, null_ts = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    null_dbl = F.lit(None).cast("double")
    o = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        null_dbl.alias("review_score"), null_dbl.alias("payment_value"),
        F.lit(1).alias("is_order"),
    )
    rv = reviews.select(
        "order_id", null_str.alias("customer_id"), null_str.alias("order_status"),
        null_ts.alias("order_purchase_timestamp"),
        F.col("review_score").cast("double").alias("review_score"), null_dbl.alias("payment_value"),
        F.lit(0).alias("is_order"),
    )
    p = payments.select(
        "order_id", null_str.alias("customer_id"), null_str.alias("order_status"),
        null_ts.alias("order_purchase_timestamp"), null_dbl.alias("review_score"),
        "payment_value", F.lit(0).alias("is_order"),
    )
    return o.unionByName(rv).unionByName(p)


def per_order_state(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: its fields, lowest score, payment total and whether the
    order row has been seen.  Works on streams and on batch frames."""
    unique_payments = payments.select("order_id", "payment_sequential", "payment_value").dropDuplicates(
        ["order_id", "payment_sequential"]
    )
    shaped = _one_shape(
        orders.select(*r.ORDER_COLUMNS),
        reviews.select("order_id", "review_score"),
        unique_payments,
    )
    return shaped.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("order_status").alias("order_status"),
        F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.min("review_score").alias("review_score"),
        exact_sum("payment_value").alias("payment_value"),
        F.max("is_order").alias("is_order"),
    )


def _flags_of_known_orders(changed: DataFrame) -> DataFrame:
    return r.with_risk_flags(changed.filter(F.col("is_order") == 1))


def order_flag_stream(
    spark: SparkSession,
    orders_path: str,
    reviews_path: str,
    payments_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Processes every file available on the three streams (resuming from
    ``out_dir``'s checkpoint) and returns the current flagged-order table.

    ``partitions`` is the number of state partitions, fixed by the first batch;
    by default it is the session's shuffle partitions."""
    spark = stream_session(spark, partitions)
    state = per_order_state(
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger),
        read_stream(spark, reviews_path, "order_reviews", max_files_per_trigger),
        read_stream(spark, payments_path, "order_payments", max_files_per_trigger),
    )
    table = f"{out_dir}/flagged_orders"
    schema = _flags_of_known_orders(state).schema
    run_available(
        state.writeStream.outputMode("update").foreachBatch(
            changelog_writer(table, _flags_of_known_orders, keys=["order_id"])
        ),
        f"{out_dir}/_checkpoint/flagged_orders",
    )
    return latest_by_key(spark, table, ["order_id"], schema)


def order_flag_stream_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the order, review and payment tables of ``source_dir``."""
    return order_flag_stream(
        spark,
        table_path(source_dir, "shop_orders"),
        table_path(source_dir, "order_reviews"),
        table_path(source_dir, "order_payments"),
        new_run_dir(spark, "order_flag_stream"),
    )

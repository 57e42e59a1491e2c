"""Typed catalog tables of the marketplace exports, arranged by order.

Rows of one order lie in the same bucket of all four tables, so joins on
``order_id`` read the buckets side by side and move no rows.  A load adds
only rows that a table does not hold yet; exports may overlap and come in any
order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.frames import with_totals
from chainlens.sources.schemas import schema_of
from chainlens.sources.stages import load_table, new_run_dir
from chainlens.sources.tables import read_source

ORDER_TABLES = ("shop_orders", "order_items", "order_reviews", "order_payments")
KEY = "order_id"


def open_order_tables(spark: SparkSession, database: str, location: str | None = None, buckets: int | None = None) -> None:
    """Creates ``database`` and its four empty tables, each only if absent.

    ``buckets`` stays as it is for the life of the tables; choose it so that a
    bucket of the largest one fits into a task at the size they will reach.  By
    default it is the session's number of shuffle partitions.
    """
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table in ORDER_TABLES:
        if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
            empty = spark.createDataFrame([], schema_of(table))
            load_table(empty, f"`{database}`.`{table}`", bucket_by=KEY, buckets=buckets)


def rows_not_in(incoming: DataFrame, table: DataFrame) -> DataFrame:
    """The distinct rows of ``incoming`` that ``table`` does not hold, NULL being equal to NULL.

    Rows are compared within their order, so the bucketed table stays where it
    is; the rest of the comparison is kept out of the join's key for that.
    """
    new, old = incoming.distinct().alias("new"), table.alias("old")
    others = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in incoming.columns if c != KEY]
    same_order = F.col(f"new.{KEY}") == F.col(f"old.{KEY}")
    known = new.where(F.col(KEY).isNotNull()).join(old, same_order & F.forall(F.array(*others), lambda equal: equal), "left_anti")
    no_order = new.where(F.col(KEY).isNull()).join(
        old.where(F.col(KEY).isNull()), reduce(lambda a, b: a & b, others), "left_anti"
    )
    return known.unionByName(no_order)


def add_rows(spark: SparkSession, database: str, table: str, incoming: DataFrame) -> None:
    """Adds the rows of ``incoming`` that the table lacks, in one new file for each bucket."""
    name = f"`{database}`.`{table}`"
    buckets = int(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first().data_type)
    fresh = rows_not_in(incoming.select(*schema_of(table).fieldNames()), spark.table(name))
    load_table(fresh.repartition(buckets, KEY), name, mode="append", bucket_by=KEY, buckets=buckets)


def order_table_load_job(
    spark: SparkSession, source_dir: str, database: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Loads the four exports of ``source_dir`` into ``database`` and reports on each table.

    Without a database, a new one is made under the shared folder.  Returns per
    table its input, table and repeated rows, and the rows whose order is not in
    the loaded orders.
    """
    location = None
    if database is None:
        location = new_run_dir(spark, "order-tables")
        database = location.rsplit("/", 1)[1].replace("-", "_")
    open_order_tables(spark, database, location, buckets)
    reports = []
    for table in ORDER_TABLES:
        incoming = read_source(spark, source_dir, table)
        add_rows(spark, database, table, incoming)
        loaded = spark.table(f"`{database}`.`{table}`")
        # The orders come first, so the others are checked against all that are loaded.
        unknown = loaded.join(spark.table(f"`{database}`.`shop_orders`").select(KEY), KEY, "left_anti")
        counts = with_totals(
            incoming.agg(F.count("*").alias("input_rows")),
            loaded.agg(F.count("*").alias("table_rows")),
            unknown.agg(F.count("*").alias("unknown_order_rows")),
        )
        repeated = F.col("input_rows") - F.col("table_rows")
        reports.append(counts.select(
            F.lit(table).alias("table_name"), "input_rows", "table_rows", repeated.alias("repeated_rows"), "unknown_order_rows"
        ))
    return reduce(DataFrame.unionByName, reports)

"""Running totals, row numbers and last seen values in a global order, without one task.

``Window.orderBy(...)`` with no partition moves every row into a single
task.  These helpers give the same result in parallel:

1. range-partition the rows on the ordering and sort each partition once
   (ranges are balanced by sampling, so a unique tie-breaker column keeps
   even one repeated value splittable);
2. give every row its partition and its place in it, and write the result to
   the shared folder;
3. add the totals of all earlier partitions, computed over the written table
   with one row per partition (its size is the partition count, so the
   broadcast of it has a fixed bound).

Rows and partition totals both come from the written table.  Computed from
two plans they could be cut into different ranges, which loses rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.stages import new_run_dir, write_stage

_PLACE = "_range_place"
_VALUE = "_range_value"
# monotonically_increasing_id counts a partition's rows in its lower 33 bits.
_ROW_BITS = 33


def _placed(df: DataFrame, order: Sequence[Column], value: Column, partitions: int | None) -> DataFrame:
    """``df`` in ``order``, written with each row's place and value."""
    valued = df.withColumn(_VALUE, value)
    ranged = (
        valued.repartitionByRange(partitions, *order) if partitions else valued.repartitionByRange(*order)
    ).sortWithinPartitions(*order)
    placed = ranged.withColumn(_PLACE, F.monotonically_increasing_id())
    path = new_run_dir(df.sparkSession, "ordering")
    write_stage(placed, path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def _part() -> Column:
    return F.shiftright(_PLACE, _ROW_BITS)


def _with_offsets(placed: DataFrame) -> DataFrame:
    """Adds ``_offset``: the total value of all earlier partitions."""
    totals = placed.groupBy(_part().alias("_part")).agg(F.sum(_VALUE).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return placed.withColumn("_part", _part()).join(F.broadcast(offsets), "_part")


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the inclusive running total of ``value`` in ``order``.

    ``order`` should be unique per row (end it with a key) so the total is
    well defined.
    """
    until = Window.partitionBy("_part").orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_offsets(_placed(df, order, value, partitions))
    return summed.withColumn(name, F.col("_offset") + F.sum(_VALUE).over(until)).select(*df.columns, name)


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order``."""
    numbered = _with_offsets(_placed(df, order, F.lit(1).cast("bigint"), partitions))
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.col("_offset") + 1
    return numbered.withColumn(name, place.cast("bigint")).select(*df.columns, name)


def carry_forward(
    df: DataFrame, order: Sequence[Column], value: Column, name: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` in ``order``, the row's own included.

    Each partition's last value is handed to the partitions after it, so a
    value reaches any number of later rows without a join.  ``order`` should be
    unique per row.
    """
    placed = _placed(df, order, value, partitions).withColumn("_part", _part())
    ends = placed.groupBy("_part").agg(F.max_by(_VALUE, F.when(F.col(_VALUE).isNotNull(), F.col(_PLACE))).alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    until = Window.partitionBy("_part").orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.coalesce(F.last(_VALUE, ignorenulls=True).over(until), F.col("_handed"))
    return placed.join(F.broadcast(handed), "_part").withColumn(name, seen).select(*df.columns, name)

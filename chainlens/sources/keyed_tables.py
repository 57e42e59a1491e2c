"""Parquet tables that are cut into parts by a hash of their key.

All rows of a key lie in one part, a folder of its own.  A load or an update
therefore reads and writes only the parts that its keys fall into; the others
are neither listed nor touched, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chainlens.sources.stages import new_run_dir, path_exists, write_stage

PART = "_part"


class KeyedTable:
    """The table at ``path`` with columns ``schema``, cut by ``keys`` into ``parts`` parts.

    ``parts`` stays as it is for the life of the table; choose it so that a part
    fits into a task at the size the table will reach.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], parts: int = 64):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path, schema, list(keys), parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The whole table, or only some of its parts."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema, StructField(PART, IntegerType())])
        rows = self.spark.read.schema(stored).parquet(self.path)
        if parts is not None:
            rows = rows.where(F.col(PART).isin(list(parts)))
        return rows.select(*self.schema.fieldNames())

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` fall into: at most as many numbers as there are parts."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def add(self, incoming: DataFrame, fresh: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Adds what ``fresh(existing, incoming)`` returns; ``existing`` holds the touched parts alone."""
        rows = fresh(self.read(self.parts_of(incoming)), incoming)
        self._save(rows, "append")

    def replace(self, changed: DataFrame) -> None:
        """Puts rows in place of those with the same key, and adds those with a new key.

        Keys must be unique in ``changed`` and not NULL.  The touched parts are
        put together beside the table first, since they are read from it.  A
        replacement that failed half-way is completed by running it again.
        """
        touched = self.parts_of(changed)
        if not touched:
            return
        kept = self.read(touched).join(changed.select(*self.keys), self.keys, "left_anti")
        path = new_run_dir(self.spark, "replaced-parts")
        write_stage(kept.select(*self.schema.fieldNames()).unionByName(changed.select(*self.schema.fieldNames())), path)
        self._save(self.spark.read.schema(self.schema).parquet(path), "overwrite")

    def _save(self, rows: DataFrame, mode: str) -> None:
        dealt = rows.select(*self.schema.fieldNames()).withColumn(PART, self.part()).repartition(PART)
        dealt.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path)

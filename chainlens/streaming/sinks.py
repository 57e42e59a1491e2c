"""Sinks and readers for streaming results kept as Parquet tables.

Plain Parquet has no MERGE, so a keyed result table is kept as a change
log: every micro-batch writes the rows it changed into its own folder
``<path>/batch_id=<n>``, and the current table is the newest row per key
(``latest_by_key``, a distributed ``max_by`` aggregate).  A batch folder is
written with overwrite, so a batch replayed after a failure (Spark replays
the same batch id with the same data) replaces its own output: results are
exactly-once together with the query checkpoint.

Every ``COMPACT_EVERY`` batches the current table is also written as a base
``<path>_base/upto=<n>``; reading the current table then takes the newest
base plus the batch folders after it, so reads stay proportional to the
table and the recent changes rather than to the whole history.

Small per-key summaries that must be merged with their previous value are
instead written whole per batch; the next batch reads the newest committed
snapshot before its own id (``previous_snapshot``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainlens.sources.schemas import schema_of
from chainlens.sources.stages import path_exists, stage_exists
from chainlens.sources.tables import nan_as_null

_BATCH_DIR = re.compile(r"batch_id=(\d+)$")
_BASE_DIR = re.compile(r"upto=(\d+)$")

COMPACT_EVERY = 50


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``path`` (a folder of Parquet files, or one file)
    with the table's declared schema, in file arrival order.

    A file stream watches a folder; for a single file the stream watches its
    folder and takes only files of that name.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return nan_as_null(
            reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
        )
    return nan_as_null(reader.parquet(path))


def batch_dir(path: str, batch_id: int) -> str:
    """The folder of one micro-batch's output."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def base_dir(path: str, upto: int) -> str:
    """The folder of the base written after batch ``upto``."""
    return f"{path.rstrip('/')}_base/upto={upto}"


def changelog_writer(
    path: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows; with
    ``keys``, every ``compact_every`` batches it also writes a base."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.write.mode("overwrite").parquet(batch_dir(path, batch_id))
        if keys is not None and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            current = latest_by_key(spark, path, keys, out.schema)
            current.write.mode("overwrite").parquet(base_dir(path, batch_id))

    return write


def _committed(spark: SparkSession, root_path: str, pattern: re.Pattern) -> list[int]:
    if not path_exists(spark, root_path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(root_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        m = pattern.search(status.getPath().getName())
        if m and stage_exists(spark, status.getPath().toString()):
            ids.append(int(m.group(1)))
    return sorted(ids)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batch folders under ``path`` whose write committed."""
    return _committed(spark, path, _BATCH_DIR)


def latest_by_key(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """The current table of a change log: the newest row of each key, from
    the newest committed base and the batches written after it."""
    bases = _committed(spark, f"{path.rstrip('/')}_base", _BASE_DIR)
    upto = bases[-1] if bases else -1
    batches = [b for b in committed_batches(spark, path) if b > upto]
    with_batch = StructType(schema.fields + [StructField("batch_id", LongType())])
    parts = []
    if bases:
        base = spark.read.schema(schema).parquet(base_dir(path, upto))
        parts.append(base.withColumn("batch_id", F.lit(upto).cast("bigint")))
    if batches:
        log = (
            spark.read.schema(with_batch)
            .option("basePath", path)
            .parquet(*[batch_dir(path, b) for b in batches])
        )
        parts.append(log.select(*with_batch.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_row")
    )
    return newest.select(*keys, "_row.*").select(*schema.fieldNames())


def previous_snapshot(
    spark: SparkSession, path: str, batch_id: int, schema: StructType
) -> DataFrame:
    """The snapshot that the batch before ``batch_id`` wrote (empty for the first).

    Batch ids run without gaps and a batch only starts when the one before it
    committed, so its folder is known without a look at the others.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_dir(path, batch_id - 1))


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest committed snapshot (empty if none)."""
    ids = committed_batches(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_dir(path, ids[-1]))


def stream_session(spark: SparkSession, partitions: int | None) -> SparkSession:
    """The session for a stream with ``partitions`` state partitions.

    A new query takes their number from its session's
    ``spark.sql.shuffle.partitions`` and its checkpoint keeps it from the first batch on, so
    choose it for the size the stream is to grow to, not for its first input.
    With a number given the stream gets a session of its own, so other
    queries keep their setting; None uses the given session as it is.
    """
    if partitions is None:
        return spark
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return own


def run_available(query_builder, checkpoint: str):
    """Starts a streaming write that processes all input available now, then
    stops; progress is kept in ``checkpoint`` so a later run continues."""
    query = (
        query_builder.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query

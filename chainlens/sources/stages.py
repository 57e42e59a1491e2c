"""Written stage tables, report sinks and the shared run folder.

Multi-step jobs write each stage as a Parquet table.  A later step reuses
a stage only when its write committed (Spark leaves a ``_SUCCESS`` marker
on commit), so a job stopped half-way resumes from the last complete stage
and a missing stage fails with the name of the job that makes it.

Writing a stage also cuts the lineage: downstream steps read the committed
files instead of recomputing the upstream plan, which is what lets a long
chain survive lost executors without localCheckpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MissingStageError(RuntimeError):
    """A job needs a stage table that has not been written yet."""

    def __init__(self, path: str, producer: str):
        super().__init__(
            f"stage table {path!r} is missing or incomplete; run {producer} first"
        )
        self.path = path
        self.producer = producer


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark reads it from, for readers outside Spark.

    A path without a scheme lies in the cluster's default file system, which
    need not be the local one.
    """
    p, fs = _fs_path(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when a table write to ``path`` committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_stage(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier one."""
    df.write.mode("overwrite").parquet(path)


def append_stage(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def read_stage(
    spark: SparkSession, path: str, producer: str, schema: StructType | None = None
) -> DataFrame:
    """Read a committed stage, or fail naming the job that writes it."""
    if not stage_exists(spark, path):
        raise MissingStageError(path, producer)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None
) -> None:
    """Write a headered CSV report (a folder of part files), overwriting."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def load_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    mode: str = "ignore",
    bucket_by: str | None = None,
    buckets: int = 0,
) -> None:
    """Creates a Parquet catalog table from ``df`` (typed by its schema).

    ``mode="ignore"`` leaves an existing table untouched, ``"append"`` adds
    rows, ``"overwrite"`` replaces it.  With ``path`` the table's files live
    there (an external table) instead of the session's warehouse folder.
    ``bucket_by`` deals the rows to ``buckets`` buckets by that column; tables
    with equal buckets are joined on it without moving rows.
    """
    writer = df.write.format("parquet").mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    if bucket_by is not None:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the one that ``spark.checkpoint.dir`` or ``setCheckpointDir`` names;
    a session that names none uses its warehouse folder, which is shared too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one job run."""
    run = f"{shared_dir(spark)}/chainlens-runs/{job}-{uuid.uuid4().hex[:12]}"
    path, fs = _fs_path(spark, run)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create the run folder {run}; see spark.checkpoint.dir")
    return run

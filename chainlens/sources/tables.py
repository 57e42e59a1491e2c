"""Reading source tables with declared schemas.

Every operator takes DataFrames; these helpers only build the scans.  A
scan reads one table ``<source_dir>/<table>.parquet`` (a file or a
directory of part files), or a headered CSV whose text fields are cast by
column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.schemas import schema_of


def table_path(source_dir: str, table: str) -> str:
    """The Parquet path of ``table`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan one source table with its declared schema.

    ``columns`` narrows the projection so the scan reads only what is used.
    For CSV every field is read as text and cast by name, so the column
    order of the file does not matter and a short file does not shift
    values into the wrong column.
    """
    schema = schema_of(table)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        df = raw.select(
            [
                (F.col(f"`{f.name}`") if f.name in present else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema.fields
            ]
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if columns is not None:
        df = df.select(*columns)
    return nan_as_null(df)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turns NaN in floating-point columns into NULL.

    The calculations treat a missing measurement as missing; left as NaN it
    would compare greater than any number and poison sums and means.
    """
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    if not doubles:
        return df
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in doubles else F.col(c)
            for c in df.columns
        ]
    )


def read_source(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Scan ``<source_dir>/<table>.parquet`` with the declared schema."""
    return read_table(spark, table_path(source_dir, table), table, columns)

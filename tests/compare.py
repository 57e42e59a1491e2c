"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "shop_orders", "order_items", "order_reviews", "order_payments", "sellers",
    "product_catalog", "category_translation", "retail_prices", "store_demand_daily",
    "warehouse_locations", "warehouse_layout", "inventory_levels", "inventory_transactions",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if type(a) is not type(b) else a == b
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query, [] if equal."""
    problems = []
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} duckdb={cols}")
        return problems
    got = rows_of_spark(spark_df)
    if len(got) != len(expected):
        problems.append(f"row count differs: spark={len(got)} duckdb={len(expected)}")
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"row {i}: spark={g} duckdb={e}")
            if len(problems) >= limit:
                break
    return problems

"""Attaching global totals to rows.

A global aggregate (``df.agg(...)`` with no grouping) always returns exactly
one row.  Attaching it to every row of another frame is a join with a
single broadcast row: its size is fixed whatever the data size, and no row
pairs are formed beyond one per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Adds the columns of one-row aggregate frames to every row of ``df``.

    Each of ``totals`` must be a global aggregate (one row by construction).
    """
    out = df
    for one_row in totals:
        out = out.join(F.broadcast(one_row), how="cross")
    return out

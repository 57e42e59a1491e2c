"""Input checks shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An operator's input lacks columns it reads."""


def require_columns(df: DataFrame, columns: Iterable[str], operator: str) -> DataFrame:
    """Returns ``df`` unchanged, or raises naming the operator and the
    missing columns.  Extra columns are allowed and passed through."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{operator} needs column(s) {', '.join(missing)}; input has {', '.join(df.columns)}"
        )
    return df

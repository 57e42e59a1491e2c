"""Column expressions shared by every domain.

Two rounding rules coexist in the business definitions and are not
interchangeable:

* ``round_half_even`` scales the double by 10^d, rounds to the nearest
  integer with ties to even, and scales back.  This is the rule of the
  spreadsheet-style pipelines (stock, exposure and pricing figures).
* ``round_half_up`` is SQL ``ROUND``: ties away from zero (demand and
  warehouse figures).

All helpers return plain ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and rounded means are summed as exact decimals so the result does not
# depend on the order in which partitions are combined.
EXACT_SUM_TYPE = "decimal(28,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """x * 10^d rounded to the nearest integer (ties to even), / 10^d.

    Adding 0.0 turns a negative zero into 0.0.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """SQL ROUND on a double: ties away from zero."""
    return F.round(_col(c).cast("double"), digits)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, returned as a double."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Order-independent mean of the non-NULL values; NULL if there are none."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns of one row, skipping NULLs; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    total = F.lit(0.0)
    count = F.lit(0)
    for c in cs:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
        count = count + c.isNotNull().cast("int")
    return F.try_divide(total, count.cast("double"))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation of complete (x, y) pairs as an aggregate.

    NULL when either side is constant; ``corr`` would raise under ANSI mode
    for those groups, the regression sums do not.
    """
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    return F.try_divide(
        F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    )


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))

"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(date) -> Column:
    """'YYYY-Qn' label of a date."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def quarter_index(quarter) -> Column:
    """Consecutive integer of a 'YYYY-Qn' label: year × 4 + n − 1."""
    q = col(quarter)
    return (F.substring(q, 1, 4).try_cast("int") * 4
            + F.substring_index(q, "Q", -1).try_cast("int") - 1)


def date_key(date) -> Column:
    """yyyymmdd integer key of a date."""
    d = col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fiscal_period(date) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(col(date), "yyyy-MM")


def ratio(num, den) -> Column:
    """num / den; null when den is zero or either side is null."""
    return F.try_divide(col(num), col(den))


def last_non_null(x, order) -> Column:
    """Value of ``x`` at the greatest ``order`` among rows where x is set.

    Independent of row order, unlike ``last``.
    """
    c = col(x)
    return F.max_by(c, F.when(c.isNotNull(), col(order)))


def null_as_zero(x) -> Column:
    return F.coalesce(col(x), F.lit(0.0))


def round_half_even(x, digits: int | None) -> Column:
    """Round to ``digits`` decimals with ties to even; None leaves x as is."""
    c = col(x)
    if digits is None:
        return c
    return F.bround(c, digits)

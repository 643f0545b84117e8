"""Text formatting of figures for reports and dashboards, as Spark expressions.

Values are rounded half to even with ``bround`` before they are printed,
so the printed digits do not depend on the formatter's own rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.columns import col

DASH = "—"


def _fixed(x: Column, digits: int) -> Column:
    """Fixed-point text without grouping, after half-even rounding."""
    return F.format_string(f"%.{digits}f", F.bround(x, digits))


def _grouped(x: Column, digits: int) -> Column:
    """Fixed-point text with comma thousands separators, after half-even rounding."""
    return F.format_number(F.bround(x, digits), digits)


def money_report(x) -> Column:
    """'$1.55B' from one billion up, else whole millions with separators: '$874M'."""
    c = col(x)
    billions = F.concat(F.lit("$"), _fixed(c / 1e9, 2), F.lit("B"))
    millions = F.concat(F.lit("$"), _grouped(c / 1e6, 0), F.lit("M"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.abs(c) >= 1e9, billions).otherwise(millions)


def money_dashboard(x) -> Column:
    """Dashboard style: billions, plain millions, or whole dollars; a dash for missing."""
    c = col(x)
    return (F.when(c.isNull(), F.lit(DASH))
            .when(F.abs(c) >= 1e9, F.concat(F.lit("$"), _fixed(c / 1e9, 2), F.lit("B")))
            .when(F.abs(c) >= 1e6, F.concat(F.lit("$"), _fixed(c / 1e6, 0), F.lit("M")))
            .otherwise(F.concat(F.lit("$"), _grouped(c, 0))))


def percent(x, digits: int = 1, signed: bool = False) -> Column:
    """A ratio as a percentage: 0.1234 -> '12.3%'."""
    c = col(x) * 100
    body = _fixed(c, digits)
    if signed:
        body = F.when(F.bround(c, digits) >= 0, F.concat(F.lit("+"), body)).otherwise(body)
    return F.concat(body, F.lit("%"))


def whole(x) -> Column:
    """A number rounded to a whole, without separators."""
    return _fixed(col(x), 0)


def title_case_intent(intent) -> Column:
    """'revenue_change' -> 'Revenue Change'."""
    return F.initcap(F.regexp_replace(col(intent), "_", " "))

"""Ratios and totals.

Ratios are unrounded doubles and are null on division by zero. Monetary sums use exact decimal
arithmetic, and totals over empty or all-null input are zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, pmod, try_divide, when

from marketlens.functions.columns import ColumnLike, as_column

MONEY_TOTAL_TYPE = "decimal(20,2)"


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide `numerator` by `denominator`."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute a percentage, scaling before dividing so that equal fractions compare as equal."""
    return ratio(as_column(numerator) * 100, denominator)


def rounded_percent(
    numerator: ColumnLike, denominator: ColumnLike, scale: int = 2
) -> Column:
    """Compute a percentage from two counts, rounding half to even in decimal so ties are exact."""
    return bround(
        try_divide((as_column(numerator) * 100).cast("decimal(18,0)"), denominator),
        scale,
    )


def total(count: ColumnLike) -> Column:
    """Sum a count column, returning zero instead of null."""
    return coalesce(F.sum(count), lit(0))


def to_money(amount: ColumnLike) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: ColumnLike, where: Column | None = None) -> Column:
    """Sum a monetary column, optionally restricted to rows matching `where`."""
    return to_money(F.sum(amount if where is None else when(where, as_column(amount))))


def bucket_start(value: ColumnLike, width: int) -> Column:
    """Round the integer `value` down to a multiple of `width`."""
    return as_column(value) - pmod(value, lit(width))

"""Exact decimal arithmetic. All rounding is half away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# A rate as entered: 10 means 10%.
PERCENT = "decimal(9,4)"
# A rate as stored in the ledger: 0.1 means 10%.
FRACTION = "decimal(11,6)"
# A raw feed value with sub-cent precision, and a sum of such values.
RAW_VALUE = "decimal(20,4)"
RAW_TOTAL = "decimal(30,4)"


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(
    amount: Column | str, where: Column | None = None, dtype: str = MONEY
) -> Column:
    """Sum the amount over rows matching ``where``, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(amount if where is None else F.when(where, amount))).cast(
        dtype
    )


def sum_columns(*columns: str) -> Column:
    """Sum money columns row-wise, treating nulls as 0."""
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return F.expr(f"CAST({sum_expr} AS {MONEY})")


def positive_part(amount: Column | str) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return F.greatest(amount, F.lit(0)).cast(MONEY)


def negative_part(amount: Column | str) -> Column:
    """Return the amount if it is negative, otherwise 0."""
    return F.least(amount, F.lit(0)).cast(MONEY)


def round_to_cents(value: Column | str) -> Column:
    """Round the value to two decimal places."""
    return F.round(value, 2).cast(MONEY)


def round_to_whole_units(value: Column | str) -> Column:
    """Round the value to whole currency units."""
    return F.round(value, 0).cast(MONEY)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute a percentage of an amount, rounded to whole currency units.

    Rounds before dividing: the product may already use all 38 digits of precision, in which case
    dividing first would round away its last decimal places.
    """
    return (F.round(amount * percent, -2) / 100).cast(MONEY)


def fraction(percent_col: str) -> Column:
    """Convert a percentage column to a fraction. A value that overflows the cast fails the run."""
    return F.expr(f"CAST({percent_col} / 100 AS {FRACTION})")

"""Column helpers for strings, dates and nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from numbers import Number

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def split_list(column: Column | str) -> Column:
    """Split a comma-separated string into an array, trimming spaces and dropping empty items."""
    return F.array_remove(
        F.transform(F.split(column, ","), lambda item: F.trim(item)), ""
    )


def constant_array(values: Iterable[date | Number], dtype: str) -> Column:
    """Build a typed array literal of dates or numbers, avoiding ``lit``'s JVM call per element."""
    literals = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({literals}) AS array<{dtype}>)")


def on_dates(column: str, dates: Sequence[date]) -> Column:
    """Return true where the column is in ``dates``, in a form that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"{column} IN ({date_literals})") if dates else F.lit(False)


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)

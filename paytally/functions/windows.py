"""Window frames over an account's periods."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def window_by_date(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``pay_date`` ascending."""
    return Window.partitionBy(*keys).orderBy("pay_date")

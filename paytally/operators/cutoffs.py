"""Derive run dates and previous cutoffs from the closing calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import constant_array, all_not_null
from paytally.operators.joins import force_shuffle_join
from paytally.session import get_shuffle_partitions


def get_closing_dates(calendar: DataFrame) -> DataFrame:
    """Return the ``partner_code`` and ``pay_date`` of calendar rows that close a pay period."""
    is_closing = (F.col("cutoff_type") == codes.CLOSING_CUTOFF) & all_not_null(
        "cutoff_date"
    )
    return calendar.filter(is_closing).selectExpr(
        "partner_code", "cutoff_date AS pay_date"
    )


def collect_run_dates(
    calendar: DataFrame, start: date | None = None, end: date | None = None
) -> tuple[date, ...]:
    """Collect the sorted, distinct closing dates from ``start`` to ``end`` inclusive.

    The result size depends on the calendar's date range, not on data volume. Using the dates as
    literals enables partition pruning in every scan.
    """
    dates = get_closing_dates(calendar).select("pay_date")
    if start is not None:
        dates = dates.filter(F.col("pay_date") >= start)
    if end is not None:
        dates = dates.filter(F.col("pay_date") <= end)
    return tuple(sorted(row.pay_date for row in dates.distinct().collect()))


def get_due_partners(calendar: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct partners with a closing date on ``cutoff``."""
    due = get_closing_dates(calendar).filter(
        (F.col("pay_date") == cutoff) & all_not_null("partner_code")
    )
    return due.select("partner_code").distinct()


def cross_join_dates(keys: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Cross join the distinct rows of ``keys`` with ``dates``, added as ``pay_date``."""
    # Repartition explicitly: AQE would size partitions by the few keys, not by the exploded rows.
    repartitioned = keys.distinct().repartition(
        get_shuffle_partitions(keys.sparkSession), *keys.columns
    )
    return repartitioned.withColumn(
        "pay_date", F.explode(constant_array(dates, "date"))
    )


def aggregate_closing_days(calendar: DataFrame) -> DataFrame:
    """Return one row per partner with its set of ``closing_days``.

    Partial aggregation deduplicates each partner's calendar rows before the shuffle.
    """
    partner_dates = get_closing_dates(calendar).filter(all_not_null("partner_code"))
    return partner_dates.groupBy("partner_code").agg(
        F.collect_set("pay_date").alias("closing_days")
    )


def previous_cutoff(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``prior_date``: the partner's last closing date before the period's ``pay_date``."""
    prior_dates = F.filter("closing_days", lambda day: day < F.col("pay_date"))
    joined = periods.join(
        force_shuffle_join(aggregate_closing_days(calendar)), "partner_code", "left"
    )
    return joined.withColumn("prior_date", F.array_max(prior_dates)).drop(
        "closing_days"
    )

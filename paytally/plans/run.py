"""Scope and audit metadata of a settlement run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.stamps import BATCH_USER, audit_columns, utc_now
from paytally.operators.scope import Scope, has_partner_start_dates, filter_out_of_scope
from paytally.rules import CURRENT_RULES, Rules


@dataclass(frozen=True)
class Run:
    """Parameters of a settlement run.

    Attributes:
        dates: The cutoffs to settle, in ascending order with no gaps.
        partners: The partners to settle, or None for all partners.
        user: Recorded as ``created_by`` on every output row.
        rules: The business rules to apply.
        time: Recorded as ``created_date``. Fixed per run so that task retries are deterministic.
        start: The date from which the run supersedes stored statements, if earlier than its
            first cutoff.
    """

    dates: tuple[date, ...]
    partners: Scope = None
    user: str = BATCH_USER
    rules: Rules = CURRENT_RULES
    time: datetime = field(default_factory=utc_now)
    start: date | None = None

    def __post_init__(self) -> None:
        if list(self.dates) != sorted(set(self.dates)):
            raise ValueError(
                "the dates of a run must be distinct and in ascending order"
            )

    def history_before(self, history: DataFrame) -> DataFrame:
        """Return the stored statements that can supply this run's opening figures."""
        if has_partner_start_dates(self.partners):
            return filter_out_of_scope(history, self.partners)
        bounds = [day for day in (self.start, *self.dates) if day]
        return history.filter(F.col("pay_date") < min(bounds)) if bounds else history

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's audit columns."""
        return df.withColumns(audit_columns(self.user, self.time))

    def made(self) -> Column:
        """Return a predicate for rows whose audit columns match this run."""
        audit_cols = audit_columns(self.user, self.time)
        return F.struct(*audit_cols) == F.struct(*audit_cols.values())

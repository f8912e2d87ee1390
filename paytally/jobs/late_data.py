"""Reprocess settled periods that have late-arriving feed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from paytally.audits.ledger import find_stale_periods
from paytally.functions.stamps import BATCH_USER
from paytally.jobs.settle import post_settlement
from paytally.jobs.upkeep import import_legacy_tables, with_published_history
from paytally.operators.cutoffs import collect_run_dates
from paytally.plans.run import Run
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import FEED_DATE_COLUMNS, LEDGER, STATEMENTS
from paytally.sources.scratch import materialize


def post_late_data(
    inputs: Inputs, books: Books, since: date, user: str = BATCH_USER
) -> Run:
    """Re-settle partners with late rows that arrived on or after ``since``, and return the run.

    Each partner is settled from its earliest stale period onward, because all later balances depend
    on it. All affected partners are processed in one job and one transaction. Their earlier periods
    and all other partners are unchanged.
    """
    import_legacy_tables(inputs, books, LEDGER, STATEMENTS)
    stale = find_stale_periods(
        books.read(LEDGER), {feed: inputs[feed] for feed in FEED_DATE_COLUMNS}
    )
    recent = stale.filter(F.col("last_arrival").cast("date") >= since)
    scope = materialize(
        recent.groupBy("partner_code").agg(F.min("pay_date").alias("since"))
    )
    start_date = scope.agg(F.min("since")).first()[0]
    run = Run(
        collect_run_dates(inputs.cutoff_calendar, start_date) if start_date else (),
        scope,
        user,
    )
    post_settlement(with_published_history(inputs, books), run, books)
    return run

"""Post a settlement's ledger lines and statements to the books atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from paytally.errors import CheckpointMismatchError
from paytally.jobs.validation import require_unique_keys
from paytally.operators.scope import has_partner_start_dates, filter_out_of_scope
from paytally.plans.run import Run
from paytally.plans.settlement import Materializer, settle, settle_ledger
from paytally.sources.books import Books, Transaction
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import LEDGER, STATEMENTS, Table
from paytally.sources.scratch import materialize

log = logging.getLogger(__name__)


def post_settlement(inputs: Inputs, run: Run, books: Books) -> None:
    """Settle the run and overwrite the stored rows for its dates and partners."""
    require_unique_keys(inputs)
    run = _materialize_scope(run)
    with books.publication() as transaction:
        statements = settle(
            inputs, run, _prepare_ledger_writer(transaction, run)
        ).statements
        replace_period(transaction, STATEMENTS, statements, run)
    log.info(
        "%s settled %s into %s", run.user, ", ".join(map(str, run.dates)), books.root
    )


def post_settlement_in_steps(
    inputs: Inputs,
    run: Run,
    books: Books,
    job_name: str,
    after_ledger: Callable[[date], None] | None = None,
) -> None:
    """Like :func:`post_settlement`, but commit each period in its own transaction.

    A restart with the same ``job_name`` keeps the completed periods and resumes from the first
    incomplete one. ``after_ledger`` is called between a period's ledger and its statements; if it
    raises, the job stops without committing anything for that period.
    """
    if has_partner_start_dates(run.partners):
        raise ValueError(
            "partners with first days of their own are settled in one step"
        )
    require_unique_keys(inputs)
    run = _materialize_scope(run)
    checkpoint = books.edition().bookmarks.get(job_name, _build_checkpoint(run, 0))
    completed_count = len(checkpoint["finished"])
    if checkpoint != _build_checkpoint(run, completed_count):
        raise CheckpointMismatchError(
            f"job {job_name!r} was started with other dates, partners or rules"
        )

    prior_history = run.history_before(inputs.statement_history)
    for index, cutoff in enumerate(run.dates[completed_count:], start=completed_count):
        step = replace(run, dates=(cutoff,), start=cutoff)
        with books.publication() as transaction:
            run_history = transaction.read(STATEMENTS, run.dates[:index]).select(
                prior_history.columns
            )
            step_inputs = inputs.replace(
                statement_history=prior_history.union(run_history)
            )
            statements = settle(
                step_inputs, step, _prepare_ledger_writer(transaction, step)
            ).statements
            if after_ledger:
                after_ledger(cutoff)
            replace_period(transaction, STATEMENTS, statements, step)
            transaction.bookmarks[job_name] = _build_checkpoint(run, index + 1)
        log.info("%s settled %s into %s", run.user, cutoff, books.root)


def post_ledger(inputs: Inputs, run: Run, books: Books) -> None:
    """Overwrite the run's ledger lines without generating statements."""
    require_unique_keys(inputs)
    run = _materialize_scope(run)
    with books.publication() as transaction:
        settle_ledger(inputs, run, _prepare_ledger_writer(transaction, run))


def replace_period(
    transaction: Transaction, table: Table, df: DataFrame, run: Run
) -> None:
    """Overwrite the rows for the run's dates and partners with ``df``, which may be empty."""
    _clear_period(transaction, table, run)
    transaction.add(table, df, regroup=len(run.dates) > 1)


def _clear_period(transaction: Transaction, table: Table, run: Run) -> None:
    if run.partners is None or not transaction.has_rows(table, run.dates):
        transaction.clear(table, run.dates)
        return
    out_of_scope = filter_out_of_scope(transaction.read(table, run.dates), run.partners)
    transaction.clear(table, run.dates)
    transaction.add(table, out_of_scope, regroup=False)


def _prepare_ledger_writer(transaction: Transaction, run: Run) -> Materializer:
    """Delete the ledger lines in the run's scope and return a function that appends new ones.

    Each ledger stage is written directly to its final files, and later stages read it from there.
    This avoids scanning any feed twice or writing throwaway intermediate data.
    """
    _clear_period(transaction, LEDGER, run)
    return partial(transaction.add, LEDGER, regroup=len(run.dates) > 1)


def _build_checkpoint(run: Run, completed_count: int) -> dict[str, object]:
    """Build a checkpoint of the run's parameters and completed periods, to validate a restart."""
    partner_codes = (
        sorted(run.partners) if isinstance(run.partners, frozenset) else None
    )
    return {
        "rules": asdict(run.rules),
        "everyone": run.partners is None,
        "listed": partner_codes,
        "finished": [cutoff.isoformat() for cutoff in run.dates[:completed_count]],
    }


def _materialize_scope(run: Run) -> Run:
    """Materialize a DataFrame partner scope so every step of the run sees the same partners."""
    if isinstance(run.partners, DataFrame):
        return replace(run, partners=materialize(run.partners))
    return run

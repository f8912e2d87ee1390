"""Batch jobs exposed as named queries over a directory of input tables.

Each query writes to the books under ``books_dir`` and reads its result back from there. Without
``books_dir`` it is a dry run, which starts from empty books in the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.audits.comparisons import (
    compare_restated_transfers,
    compute_run_control_totals,
)
from paytally.functions.stamps import BATCH_USER
from paytally.jobs import documents, feeds, payments, repairs, upkeep, validation
from paytally.jobs.late_data import post_late_data
from paytally.jobs.settle import post_ledger, post_settlement, post_settlement_in_steps
from paytally.operators.cutoffs import get_due_partners, collect_run_dates
from paytally.operators.scope import partner_list
from paytally.operators.statements import select_statement_figures
from paytally.plans.run import Run
from paytally.plans.settlement import preview_statements
from paytally.rules import CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import INPUT_SCHEMAS, LEDGER, STATEMENTS
from paytally.sources.scratch import resolve_output_dir

# Columns shared by stored and newly generated ledger lines.
_POSTED_COLUMNS = (
    "pay_date",
    "cutoff_date",
    "calculate_date",
    "partner_code",
    "channel",
    "channel_name",
    "agent_code",
    "type_code",
    "bonus_code",
    "amount",
    "data_type",
    "ref_id",
    "created_by",
)
# Ledger columns that settlement never populates, plus the run timestamp.
_UNREPORTED_COLUMNS = ("id", "agent_code", "contract_type", "policy_no", "created_date")


class SimulatedFailure(Exception):
    """Injected failure used to verify that a job can resume."""


def _open(
    spark: SparkSession, data_dir: str, books_dir: str | None
) -> tuple[Inputs, Books]:
    return Inputs.from_folder(spark, data_dir), Books(
        spark, resolve_output_dir(spark, books_dir)
    )


def _settle_and_get_statements(inputs: Inputs, run: Run, books: Books) -> DataFrame:
    """Post the run and return only the statements it created, unaffected by later runs."""
    post_settlement(inputs, run, books)
    return select_statement_figures(
        books.read(STATEMENTS, run.dates).filter(run.made()), run.rules
    )


def _parse_runs(text: str, user: str) -> Iterator[Run]:
    """Parse runs such as ``"2025-03-31; 2025-04-30 P1,P2"``: a cutoff, then optional partners."""
    for run_spec in text.split(";"):
        cutoff, _, partners = run_spec.strip().partition(" ")
        yield Run((date.fromisoformat(cutoff),), partner_list(partners), user)


def settle_period(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    partners: str | None = None,
    user: str = BATCH_USER,
    rules: Rules = CURRENT_RULES,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle one cutoff, write its ledger and statements, and return the statements."""
    inputs, books = _open(spark, data_dir, books_dir)
    return _settle_and_get_statements(
        inputs, Run((cutoff,), partner_list(partners), user, rules), books
    )


def settle_from_books(
    spark: SparkSession,
    data_dir: str,
    runs: str = defaults.SUCCESSIVE_RUNS,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle cutoffs in sequence, each taking opening balances from the latest published history.

    ``runs`` is semicolon-separated; each entry is a cutoff followed by an optional partner list.
    Returns each run's statements tagged with its ``run_no``, even if a later run overwrote them.
    """
    inputs, books = _open(spark, data_dir, books_dir)
    results = []
    for run_no, run in enumerate(_parse_runs(runs, user), start=1):
        statements = _settle_and_get_statements(
            upkeep.with_published_history(inputs, books), run, books
        )
        results.append(statements.selectExpr(f"{run_no} AS run_no", "*"))
    return reduce(DataFrame.union, results)


def settle_period_corrected(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    partners: str | None = None,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle one cutoff with commission paid once, all holds applied and per-channel balances."""
    return settle_period(
        spark, data_dir, cutoff, partners, user, CORRECTED_RULES, books_dir
    )


def settle_listed_partners(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    partners: str | None = defaults.PARTNER_LIST,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle one cutoff for a comma-separated partner list, leaving other partners unchanged."""
    return settle_period(
        spark, data_dir, cutoff, partners, user, CURRENT_RULES, books_dir
    )


def settle_period_ledger(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Write and return one cutoff's classified, taxed ledger lines, without its statements."""
    inputs, books = _open(spark, data_dir, books_dir)
    post_ledger(inputs, Run((cutoff,), user=user), books)
    return books.read(LEDGER, [cutoff]).drop(*_UNREPORTED_COLUMNS, "percentage")


def settle_period_corrected_ledger(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Write and return one cutoff's ledger under the corrected rules, with whole-payment holds."""
    inputs, books = _open(spark, data_dir, books_dir)
    post_ledger(inputs, Run((cutoff,), user=user, rules=CORRECTED_RULES), books)
    output_columns = [
        name
        for name in LEDGER.columns
        if name not in (*_UNREPORTED_COLUMNS, "percentage")
    ]
    output_columns.insert(output_columns.index("amount"), "percentage")
    return books.read(LEDGER, [cutoff]).select(output_columns)


def settle_due_partners(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.MID_MONTH_CUTOFF,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle the partners due on the cutoff, overwriting only their statements.

    Returns the full updated statements table; ``is_new`` flags the rows created by this run.
    """
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, STATEMENTS)
    run = Run((cutoff,), get_due_partners(inputs.cutoff_calendar, cutoff), user)
    post_settlement(inputs, run, books)
    return books.read(STATEMENTS).select(
        *INPUT_SCHEMAS["statement_history"], run.made().alias("is_new")
    )


def rerun_period(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.REOPENED_CUTOFF,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Re-settle a closed period after late data arrives, and return the full updated ledger."""
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, LEDGER, STATEMENTS)
    post_settlement(inputs, Run((cutoff,), user=user), books)
    return books.read(LEDGER).select(*_POSTED_COLUMNS)


def catch_up_late_data(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.FIRST_ARRIVAL,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Re-settle each partner with late-arriving feed rows from its earliest stale period onward."""
    inputs, books = _open(spark, data_dir, books_dir)
    run = post_late_data(inputs, books, since, user)
    statements = select_statement_figures(
        books.read(STATEMENTS, run.dates).filter(run.made())
    )
    return statements.join(run.partners, "partner_code").selectExpr(
        *statements.columns, "since AS stale_from"
    )


def export_ledger(
    spark: SparkSession,
    data_dir: str,
    runs: str = defaults.CUTOFFS_TO_EXPORT,
    user: str = BATCH_USER,
    books_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Re-settle the given cutoffs and export the full ledger with a stable id on every line."""
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, LEDGER, STATEMENTS)
    for run in _parse_runs(runs, user):
        post_settlement(inputs, run, books)
    output_dir = resolve_output_dir(spark, export_dir)
    upkeep.export(books, output_dir)
    exported = spark.read.parquet(f"{output_dir}/ledger_lines.parquet")
    return exported.select("id", "stored_id", *_POSTED_COLUMNS)


def replace_period(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Rebuild the cutoff's lines for the partners due on that date, and return the full ledger."""
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, LEDGER)
    post_ledger(
        inputs,
        Run((cutoff,), get_due_partners(inputs.cutoff_calendar, cutoff), user),
        books,
    )
    return books.read(LEDGER).select(*_POSTED_COLUMNS)


def settle_range(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.BACKFILL_START,
    user: str = BATCH_USER,
    rules: Rules = CURRENT_RULES,
    books_dir: str | None = None,
) -> DataFrame:
    """Backfill all cutoffs from a start date in one job, carrying balances forward."""
    inputs, books = _open(spark, data_dir, books_dir)
    run = Run(
        collect_run_dates(inputs.cutoff_calendar, start),
        user=user,
        rules=rules,
        start=start,
    )
    post_settlement(inputs, run, books)
    return select_statement_figures(books.read(STATEMENTS, run.dates), rules)


def settle_range_corrected(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.BACKFILL_START,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Backfill under the corrected rules, carrying debts and held amounts over inactive periods."""
    return settle_range(spark, data_dir, start, user, CORRECTED_RULES, books_dir)


def resume_settlement(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.CURRENT_MONTH,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Test failure recovery by interrupting a backfill mid-period and resuming it.

    The failure is injected between the second period's ledger and its statements. Returns control
    totals for both published tables, which must match those of an uninterrupted run.
    """
    inputs, books = _open(spark, data_dir, books_dir)
    run = Run(collect_run_dates(inputs.cutoff_calendar, start), user=user, start=start)
    job_name = f"backfill from {start}"

    def fail_in_second_period(cutoff: date) -> None:
        if cutoff in run.dates[1:2]:
            raise SimulatedFailure(cutoff)

    with suppress(SimulatedFailure):
        post_settlement_in_steps(inputs, run, books, job_name, fail_in_second_period)
    post_settlement_in_steps(inputs, run, books, job_name)
    return compute_run_control_totals(
        books.read(LEDGER, run.dates), books.read(STATEMENTS, run.dates)
    )


def restate_transfers(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.YEAR_START,
    user: str = BATCH_USER,
    books_dir: str | None = None,
) -> DataFrame:
    """Recalculate a closed period and all later ones, and compare restated and paid transfers."""
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, STATEMENTS)
    run = Run(collect_run_dates(inputs.cutoff_calendar, start), user=user, start=start)
    post_settlement(inputs, run, books)
    restated = books.read(STATEMENTS, run.dates)
    return compare_restated_transfers(restated, inputs.statement_history, start)


def load_feeds(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Load the feeds by settlement date, quarantine unscheduled rows, and return control totals."""
    inputs, books = _open(spark, data_dir, books_dir)
    feeds.store_feeds(inputs, books)
    return feeds.compute_control_totals(books)


def repair_feed_codes(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Repair mistyped partner and channel codes in the feeds, and quarantine unresolvable rows."""
    inputs, books = _open(spark, data_dir, books_dir)
    repairs.store_repaired_feeds(inputs, books)
    return repairs.compute_repair_totals(books)


def validate_inputs(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys and unknown references in the inputs, and write the offending rows."""
    return validation.check_inputs(*_open(spark, data_dir, books_dir))


def enrich_ledger(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Enrich the stored ledger with partner name, classification and tax, and update the table."""
    inputs, books = _open(spark, data_dir, books_dir)
    upkeep.import_legacy_tables(inputs, books, LEDGER)
    return upkeep.enrich_stored_ledger(inputs, books).select(
        "id",
        "partner_name",
        "type_name",
        "type_desc",
        "type_group",
        "type_group_name",
        "kpi_type",
        "tax_nontax",
        "amount",
        "tax_rate",
        "tax_amount",
    )


def statement_balances(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Build and write the stored ledger's statements, with opening balances from stored history."""
    return select_statement_figures(
        upkeep.rebuild_statements(*_open(spark, data_dir, books_dir))
    )


def bank_transfer_batch(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    books_dir: str | None = None,
) -> DataFrame:
    """Write one cutoff's numbered payments, one per registered partner, with a control total."""
    inputs, books = _open(spark, data_dir, books_dir)
    validation.require_unique_keys(inputs)
    statements = preview_statements(inputs, Run((cutoff,)))
    payments.post_payments(statements, inputs.partners, cutoff, books)
    return books.read(payments.PAYMENTS, [cutoff]).drop("pay_date")


def statement_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Write one document for each partner and pay date, listing its ledger lines in order."""
    inputs, books = _open(spark, data_dir, books_dir)
    pages = documents.post_documents(inputs.ledger_lines, inputs.partners, books)
    return documents.merge_pages(pages)


def statement_document_pages(
    spark: SparkSession,
    data_dir: str,
    page_length: int = defaults.PRINTED_PAGE_LENGTH,
    books_dir: str | None = None,
) -> DataFrame:
    """Write every partner's documents as numbered pages of bounded length, and return the pages."""
    inputs, books = _open(spark, data_dir, books_dir)
    return documents.post_documents(
        inputs.ledger_lines, inputs.partners, books, page_length
    )

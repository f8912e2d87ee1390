"""Settle payments to sales partners, and run audits and reports on them."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paytally.catalog import QUERIES, Query, describe_query
from paytally.errors import MissingDataError, PaytallyError
from paytally.functions.money import sum_or_zero
from paytally.functions.stamps import BATCH_USER
from paytally.jobs.feeds import with_loaded_feeds
from paytally.jobs.late_data import post_late_data
from paytally.jobs.payments import PAYMENT_CONTROLS, post_payments
from paytally.jobs.repairs import with_repaired_feeds
from paytally.jobs.settle import post_settlement, post_settlement_in_steps
from paytally.jobs.upkeep import export, import_legacy_tables, with_published_history
from paytally.jobs.validation import require_unique_keys
from paytally.operators.cutoffs import get_due_partners, collect_run_dates
from paytally.operators.scope import Scope, partner_list, parse_partner_scope
from paytally.plans.run import Run
from paytally.rules import CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.session import build_session
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import LEDGER, STATEMENTS

_RULES_HELP = f"'current', 'corrected', or some of these with commas: {', '.join(Rules.switches())}"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paytally").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session()
    try:
        options.command(spark, options)
    except (PaytallyError, AnalysisException, ValueError) as error:
        print(f"paytally: {error}", file=sys.stderr)
        return 1
    finally:
        if not existing_session:
            spark.stop()
    return 0


def _import_legacy(spark: SparkSession, options: Namespace) -> None:
    """Initialize the books with ledger lines and statements from a legacy system."""
    import_legacy_tables(*_open(spark, options), LEDGER, STATEMENTS)


def _settle(spark: SparkSession, options: Namespace) -> None:
    """Settle one cutoff, taking opening balances from the published statements."""
    inputs, books = _open_for_settlement(spark, options)
    scheduled_dates = collect_run_dates(
        inputs.cutoff_calendar, options.cutoff, options.cutoff
    )
    if not scheduled_dates and not options.off_calendar:
        raise MissingDataError(
            f"no partner closes on {options.cutoff}; see --off-calendar"
        )
    scope = _build_scope(spark, options)
    if options.due:
        scope = get_due_partners(inputs.cutoff_calendar, options.cutoff)
    run = Run((options.cutoff,), scope, options.user, options.rules)
    post_settlement(inputs, run, books)
    _show_totals(books, run)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Settle every cutoff from a start date, carrying balances forward between periods."""
    inputs, books = _open_for_settlement(spark, options)
    dates = collect_run_dates(inputs.cutoff_calendar, options.start, options.end)
    run = Run(
        dates,
        _build_scope(spark, options),
        options.user,
        options.rules,
        start=options.start,
    )
    if options.job:
        post_settlement_in_steps(inputs, run, books, options.job)
    else:
        post_settlement(inputs, run, books)
    _show_totals(books, run)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Reprocess partners with late-arriving feed rows, each from its earliest stale period."""
    inputs, books = _open(spark, options)
    _show_totals(books, post_late_data(inputs, books, options.since, options.user))


def _pay(spark: SparkSession, options: Namespace) -> None:
    """Create the bank transfer batch for a settled cutoff."""
    inputs, books = _open(spark, options)
    require_unique_keys(inputs)
    statements = books.read(STATEMENTS, [options.cutoff])
    if statements.isEmpty():
        raise MissingDataError(f"{books.root} has no statements for {options.cutoff}")
    post_payments(statements, inputs.partners, options.cutoff, books)
    books.read(PAYMENT_CONTROLS, [options.cutoff]).show()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the ledger and statements as plain input tables for audits and other tools."""
    export(Books(spark, options.books_dir), options.out)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List directories that the books no longer reference. Nothing is deleted."""
    for directory in Books(spark, options.books_dir).superseded():
        print(directory)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query: a job, step, audit, report, stream or model."""
    query = QUERIES[options.name]
    query_kwargs = {
        name: getattr(options, name) for name in _get_query_parameters(query)
    }
    result = query(spark, options.data_dir, **query_kwargs)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _open(spark: SparkSession, options: Namespace) -> tuple[Inputs, Books]:
    return Inputs.from_folder(spark, options.data_dir), Books(spark, options.books_dir)


def _open_for_settlement(
    spark: SparkSession, options: Namespace
) -> tuple[Inputs, Books]:
    inputs, books = _open(spark, options)
    if options.loaded_feeds:
        inputs = with_loaded_feeds(inputs, books)
    if options.repaired_feeds:
        inputs = with_repaired_feeds(inputs, books)
    return with_published_history(inputs, books), books


def _build_scope(spark: SparkSession, options: Namespace) -> Scope:
    if options.partners_file:
        return parse_partner_scope(spark.read.text(options.partners_file), "value")
    return partner_list(options.partners)


def _show_totals(books: Books, run: Run) -> None:
    run_statements = books.read(STATEMENTS, run.dates).filter(run.made())
    totals = run_statements.groupBy("pay_date").agg(
        F.count("*").alias("statements"),
        sum_or_zero("payment_bank_transfer").alias("transfer"),
        sum_or_zero("debt_m").alias("debt"),
    )
    totals.sort("pay_date").show(len(run.dates))


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ArgumentTypeError(
            f"expected a date such as 2025-03-31, not {text!r}"
        ) from error


def _parse_rules(text: str) -> Rules:
    if text in ("current", "corrected"):
        return CORRECTED_RULES if text == "corrected" else CURRENT_RULES
    flags = [name.strip() for name in text.split(",")]
    if not set(flags) <= set(Rules.switches()):
        raise ArgumentTypeError(f"expected {_RULES_HELP}")
    try:
        return Rules(**dict.fromkeys(flags, True))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data directory."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paytally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_dir_options(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--books-dir", required=True, help="folder of the published tables"
        )
        return subparser

    add_dir_options(add_command("take-over", _import_legacy))

    settle_parser = add_dir_options(add_command("settle", _settle))
    settle_parser.add_argument("--cutoff", required=True, type=_parse_date)
    settle_parser.add_argument(
        "--off-calendar", action="store_true", help="even if nobody closes then"
    )
    _add_run_options(settle_parser, offer_due=True)

    backfill_parser = add_dir_options(add_command("backfill", _backfill))
    backfill_parser.add_argument("--start", required=True, type=_parse_date)
    backfill_parser.add_argument("--end", type=_parse_date)
    backfill_parser.add_argument(
        "--job", help="publish period by period, and resume under this name"
    )
    _add_run_options(backfill_parser, offer_due=False)

    catch_up_parser = add_dir_options(add_command("catch-up", _catch_up))
    catch_up_parser.add_argument(
        "--since", required=True, type=_parse_date, help="first day of the arrivals"
    )
    catch_up_parser.add_argument(
        "--user", default=BATCH_USER, help="recorded on every row written"
    )

    add_dir_options(add_command("pay", _pay)).add_argument(
        "--cutoff", required=True, type=_parse_date
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("--books-dir", required=True)
    export_parser.add_argument(
        "--out", required=True, help="folder that does not hold these tables yet"
    )

    add_command("superseded", _list_superseded).add_argument(
        "--books-dir", required=True
    )
    _add_queries(add_command("query", _run_query))
    return parser


def _add_run_options(parser: ArgumentParser, offer_due: bool) -> None:
    scope_group = parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--partners", help="comma-separated codes; all partners by default"
    )
    scope_group.add_argument(
        "--partners-file", help="text file with any number of such lists"
    )
    if offer_due:
        scope_group.add_argument(
            "--due", action="store_true", help="partners that close on the cutoff"
        )
    parser.add_argument(
        "--user", default=BATCH_USER, help="recorded on every row written"
    )
    parser.add_argument(
        "--rules", default=CURRENT_RULES, type=_parse_rules, help=_RULES_HELP
    )
    feeds_group = parser.add_mutually_exclusive_group()
    feeds_group.add_argument(
        "--loaded-feeds", action="store_true", help="read what load_feeds wrote"
    )
    feeds_group.add_argument(
        "--repaired-feeds", action="store_true", help="or repair_feed_codes"
    )


def _add_queries(parser: ArgumentParser) -> None:
    """Add a subcommand for each named query, with an option for each of its parameters."""
    type_parsers = {
        date: _parse_date,
        date | None: _parse_date,
        int: int,
        float: float,
        Rules: _parse_rules,
    }
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=describe_query(query), description=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", help="new folder for the whole result; else some rows are shown"
        )
        type_hints = get_type_hints(query)
        for parameter in _get_query_parameters(query).values():
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                type=type_parsers.get(type_hints[parameter.name], str),
                help=(
                    _RULES_HELP
                    if type_hints[parameter.name] is Rules
                    else "default: %(default)s"
                ),
            )

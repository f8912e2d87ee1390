"""Validate the schemas of a delivery of input tables, accepting or rejecting it as a whole."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.errors import SchemaMismatchError
from paytally.functions.money import MONEY, sum_or_zero
from paytally.jobs.settle import post_settlement
from paytally.plans.run import Run
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs, raise_on_blocking_differences, diff_schema
from paytally.sources.schemas import STATEMENTS, to_ddl, columns_of_type

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    **columns_of_type("string", "table_name", "column_name", "problem"),
    "blocking": "boolean",
    **columns_of_type("bigint", "row_count", "statement_count"),
    "transfer_total": MONEY,
}


def settle_delivery(
    tables: Mapping[str, DataFrame], run: Run, books: Books
) -> DataFrame:
    """Settle the run from the tables, unless any has a missing column or a type mismatch.

    Returns one row per schema difference, with its table's row count, so the sender can fix them
    all at once. If any difference is ``blocking``, the run is rejected and the books are unchanged.
    Each row also includes the count and transfer total of the statements published for the run's
    dates as of the end of the call.
    """
    differences = [diff for name in tables for diff in diff_schema(tables[name], name)]
    try:
        raise_on_blocking_differences(differences)
    except SchemaMismatchError as error:
        log.error("delivery refused: %s", error)
    else:
        post_settlement(Inputs(tables.__getitem__), run, books)

    row_counts = {
        name: tables[name].count() for name in {diff.table_name for diff in differences}
    }
    statements = books.read(STATEMENTS, run.dates)
    totals = statements.agg(F.count("*"), sum_or_zero("payment_bank_transfer")).first()
    report = [
        (*diff[:3], diff.blocking, row_counts[diff.table_name], *totals)
        for diff in differences
    ]
    return books.spark.createDataFrame(report, to_ddl(_REPORT_SCHEMA))

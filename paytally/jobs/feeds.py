"""Load the monetary feeds, partitioned by settlement date so a run scans only its own date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.errors import MissingDataError
from paytally.functions.columns import on_dates
from paytally.functions.money import RAW_TOTAL, sum_or_zero
from paytally.operators.cutoffs import collect_run_dates
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import (
    FEED_DATE_COLUMNS,
    FEED_VALUE_COLUMNS,
    INPUT_SCHEMAS,
    Table,
)

LOADED_TABLES = {
    feed: Table(feed, INPUT_SCHEMAS[feed], column)
    for feed, column in FEED_DATE_COLUMNS.items()
}
QUARANTINE_TABLES = {
    feed: Table(
        f"{feed}_quarantine", {**INPUT_SCHEMAS[feed], "status": "string"}, "status"
    )
    for feed in FEED_DATE_COLUMNS
}


def store_feeds(inputs: Inputs, books: Books) -> None:
    """Overwrite the feed tables, quarantining rows with a null or unscheduled settlement date."""
    dates = collect_run_dates(inputs.cutoff_calendar)
    tables = {}
    for feed, column in FEED_DATE_COLUMNS.items():
        is_undated = F.isnull(column)
        is_scheduled = on_dates(column, dates)
        status = F.when(is_undated, "no_date").otherwise("off_calendar")
        tables[LOADED_TABLES[feed]] = inputs[feed].filter(is_scheduled)
        quarantined = inputs[feed].filter(is_undated | ~is_scheduled)
        tables[QUARANTINE_TABLES[feed]] = quarantined.withColumn("status", status)
    with books.publication() as transaction:
        for table in tables:
            transaction.clear(table)
        transaction.add_all(tables)


def with_loaded_feeds(inputs: Inputs, books: Books) -> Inputs:
    """Return the inputs with the four feeds replaced by their loaded tables from the books."""
    snapshot = books.edition()
    if missing := sorted(set(LOADED_TABLES) - set(snapshot.tables)):
        raise MissingDataError(f"not loaded into {books.root}: {', '.join(missing)}")
    return inputs.replace(
        **{
            feed: books.read(table, edition=snapshot)
            for feed, table in LOADED_TABLES.items()
        }
    )


def compute_control_totals(books: Books) -> DataFrame:
    """Compute each stored feed's row count and total value by settlement date and status."""
    snapshot = books.edition()
    feed_dfs = []
    for feed, column in FEED_DATE_COLUMNS.items():
        value_column = FEED_VALUE_COLUMNS[feed]
        common_exprs = (
            f"'{feed}' AS feed",
            f"{column} AS settlement_date",
            f"{value_column} AS value",
        )
        for table, status in (
            (LOADED_TABLES[feed], "'loaded' AS status"),
            (QUARANTINE_TABLES[feed], "status"),
        ):
            feed_dfs.append(
                books.read(table, edition=snapshot).selectExpr(*common_exprs, status)
            )
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "settlement_date", "status")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("value", dtype=RAW_TOTAL).alias("total"),
        )
    )

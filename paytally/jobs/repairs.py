"""Repair mistyped partner and channel codes in the feeds so settlement does not miss those rows.

A code is repaired only if it matches exactly one known code after trimming spaces and ignoring
ASCII case. Rows with an unresolvable code are quarantined unchanged.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.errors import MissingDataError
from paytally.functions.columns import all_not_null
from paytally.functions.money import RAW_TOTAL, sum_or_zero
from paytally.operators.joins import skew_join
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import (
    ACCOUNT_KEY,
    FEED_VALUE_COLUMNS,
    INPUT_SCHEMAS,
    Table,
    columns_of_type,
)
from paytally.sources.scratch import materialize

FEEDS = (*FEED_VALUE_COLUMNS, "holds")

# Status is a partition column, so the data files contain only the feed's own columns.
READY, REJECTED = (
    {
        feed: Table(
            f"{feed}_{suffix}", {**INPUT_SCHEMAS[feed], "status": "string"}, "status"
        )
        for feed in FEEDS
    }
    for suffix in ("ready", "rejected")
)
_OLD_CODES = tuple(f"old_{column}" for column in ACCOUNT_KEY)
REPAIR_LOG = Table(
    "code_repairs",
    columns_of_type("string", "feed", *_OLD_CODES, *ACCOUNT_KEY, "row_json"),
    "feed",
)


def build_code_lookup(df: DataFrame, column: str) -> DataFrame:
    """Build a lookup from each normalized code (``plain``) to its known ``spellings``."""
    grouped = df.filter(all_not_null(column)).groupBy(
        _normalize_code(column).alias("plain")
    )
    return materialize(grouped.agg(F.collect_set(column).alias("spellings")))


def repair_codes(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Repair each column in ``lookups``, preserving its original value as ``old_<column>``.

    Lookups come from :func:`build_code_lookup`. Each row's ``status`` is ``clean``, ``repaired``
    or ``rejected``; rejected rows keep all their original codes.
    """
    spellings = F.col("spellings")
    for column, lookup in lookups.items():
        code = F.col(column)
        unique_match = F.when(F.size(spellings) == 1, spellings[0])
        resolved = F.when(F.array_contains(spellings, code), code).otherwise(
            unique_match
        )
        df = skew_join(
            df.withColumn("plain", _normalize_code(column)), lookup, ["plain"], "left"
        )
        df = df.withColumns({f"old_{column}": code, column: resolved})
        df = df.drop("plain", "spellings")
    resolved = all_not_null(*lookups)
    unchanged = F.expr(" AND ".join(f"{column} = old_{column}" for column in lookups))
    status = (
        F.when(~resolved, "rejected").when(unchanged, "clean").otherwise("repaired")
    )
    final_codes = {
        name: F.when(resolved, F.col(name)).otherwise(F.col(f"old_{name}"))
        for name in lookups
    }
    return df.withColumns({**final_codes, "status": status})


def preview_repaired_feeds(inputs: Inputs) -> Inputs:
    """Return the inputs with the five feeds repaired, without publishing anything."""
    lookups = _build_code_lookups(inputs)
    classified = {feed: repair_codes(inputs.raw(feed), lookups) for feed in FEEDS}
    return inputs.replace(
        **{feed: classified[feed].filter("status <> 'rejected'") for feed in FEEDS}
    )


def store_repaired_feeds(inputs: Inputs, books: Books) -> None:
    """Overwrite the settlement-ready feeds, the rejected rows and the repair log."""
    lookups = _build_code_lookups(inputs)
    tables, log_dfs = {}, []
    for feed in FEEDS:
        classified = repair_codes(inputs[feed], lookups)
        repaired_or_rejected = materialize(classified.filter("status <> 'clean'"))
        tables[READY[feed]] = classified.filter("status <> 'rejected'")
        tables[REJECTED[feed]] = repaired_or_rejected.filter("status = 'rejected'")
        row_json = F.to_json(F.struct(*INPUT_SCHEMAS[feed])).alias("row_json")
        repaired = repaired_or_rejected.filter("status = 'repaired'")
        log_dfs.append(
            repaired.select(
                F.lit(feed).alias("feed"), *_OLD_CODES, *ACCOUNT_KEY, row_json
            )
        )
    tables[REPAIR_LOG] = reduce(DataFrame.union, log_dfs)
    with books.publication() as transaction:
        for table in tables:
            transaction.clear(table)
        transaction.add_all(tables, regroup=False)


def with_repaired_feeds(inputs: Inputs, books: Books) -> Inputs:
    """Return the inputs with the five feeds replaced by their latest repaired versions."""
    snapshot = books.edition()
    if REPAIR_LOG.name not in snapshot.tables:
        raise MissingDataError(f"no feeds have been repaired into {books.root}")
    return inputs.replace(
        **{feed: books.read(READY[feed], edition=snapshot) for feed in FEEDS}
    )


def compute_repair_totals(books: Books) -> DataFrame:
    """Compute each stored feed's row count and total value by status and post-repair codes."""
    snapshot = books.edition()
    feed_dfs = (
        books.read(tables[feed], edition=snapshot).selectExpr(
            f"'{feed}' AS feed",
            "status",
            *ACCOUNT_KEY,
            f"{FEED_VALUE_COLUMNS.get(feed, 'NULL')} AS value",
        )
        for feed in FEEDS
        for tables in (READY, REJECTED)
    )
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "status", *ACCOUNT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("value", dtype=RAW_TOTAL).alias("total"),
        )
    )


def _build_code_lookups(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "partner_code": build_code_lookup(inputs.partners, "partner_code"),
        "channel": build_code_lookup(inputs["gl_mapping"], "channel"),
    }


def _normalize_code(column: str) -> Column:
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)

"""Uniqueness and referential integrity checks for the input tables.

In joins, duplicate keys double-count amounts and unmatched foreign keys drop them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.errors import DuplicateKeyError
from paytally.functions.money import or_zero
from paytally.operators.joins import filter_by_key
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import FEED_DATE_COLUMNS, Table, columns_of_type
from paytally.sources.scratch import materialize

INPUT_PROBLEMS = Table(
    "input_problems",
    columns_of_type("string", "table_name", "check_name", "row_json"),
    "table_name",
)
_LABEL_COLUMNS = ["table_name", "check_name"]


@dataclass(frozen=True)
class UniqueKey:
    """Uniqueness constraint on ``columns`` of ``table``. Nulls compare equal."""

    table: str
    columns: tuple[str, ...]
    name: str = "repeated_key"

    def repeats(self, inputs: Inputs) -> DataFrame:
        """Return one row per duplicate key, with its ``count``."""
        return inputs[self.table].groupBy(*self.columns).count().filter("count > 1")

    def bad_rows(self, inputs: Inputs) -> dict[str, DataFrame]:
        """Return all rows with a duplicate key, keyed by table name."""
        duplicates = filter_by_key(
            inputs[self.table], self.repeats(inputs), self.columns, "left_semi"
        )
        return {self.table: duplicates}


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key from ``column`` in each of ``tables`` to ``target_column`` in ``target``."""

    name: str
    tables: tuple[str, ...]
    column: str
    target: str
    target_column: str

    def bad_rows(self, inputs: Inputs) -> dict[str, DataFrame]:
        """Return all rows with a null or unmatched foreign key, keyed by table name.

        The unmatched keys are computed first. There are far fewer of them than valid keys, so they
        can usually be broadcast, which avoids shuffling the full rows.
        """
        join_key = [self.column]
        source_keys = _union_all(
            inputs[table].select(join_key) for table in self.tables
        ).distinct()
        target_keys = inputs[self.target].select(self.target_column).toDF(*join_key)
        unmatched_keys = materialize(
            source_keys.join(target_keys, join_key, "left_anti")
        )
        return {
            table: filter_by_key(inputs[table], unmatched_keys, join_key, "left_semi")
            for table in self.tables
        }


# Every ledger line is joined to these lookup tables, so duplicate keys in them block all runs.
BLOCKING_CHECKS = (
    UniqueKey("partners", ("partner_code",)),
    UniqueKey("gl_mapping", ("type_code", "channel")),
)
CHECKS = (
    *BLOCKING_CHECKS,
    UniqueKey("schemes", ("code", "channel", "partner_code")),
    UniqueKey(
        "scheme_calendar", ("cnb_code", "channel", "partner_code", "cutoff_date")
    ),
    UniqueKey("cutoff_calendar", ("partner_code", "cutoff_type", "cutoff_date")),
    UniqueKey("statement_history", ("partner_code", "channel", "pay_date")),
    ForeignKey(
        "unknown_partner",
        (*FEED_DATE_COLUMNS, "holds"),
        "partner_code",
        "partners",
        "partner_code",
    ),
    ForeignKey("unknown_hold", ("releases",), "hold_ref_id", "holds", "id"),
)


def _label_exprs(table: str, check: UniqueKey | ForeignKey) -> list[str]:
    return [f"'{table}' AS table_name", f"'{check.name}' AS check_name"]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def require_unique_keys(inputs: Inputs) -> None:
    """Raise ``DuplicateKeyError`` if a partner, or a pay type within a channel, is duplicated."""
    duplicate = _union_all(
        check.repeats(inputs).selectExpr(
            *_label_exprs(check.table, check), "to_json(struct(*)) AS key"
        )
        for check in BLOCKING_CHECKS
    ).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate.table_name} has a repeated key: {duplicate.key}"
        )


def check_inputs(inputs: Inputs, books: Books) -> DataFrame:
    """Write every invalid row to ``books`` as JSON and return the violation count per check."""
    violations, row_counts = [], []
    for check in CHECKS:
        for table, invalid_rows in check.bad_rows(inputs).items():
            labels = _label_exprs(table, check)
            blocking_expr = f"{check in BLOCKING_CHECKS} AS stops"
            violations.append(
                invalid_rows.selectExpr(*labels, "to_json(struct(*)) AS row_json")
            )
            row_counts.append(
                inputs.raw(table).selectExpr(
                    *labels, "count(*) AS total_rows", blocking_expr
                )
            )
    with books.publication() as publication:
        publication.clear(INPUT_PROBLEMS)
        problems = publication.add(INPUT_PROBLEMS, _union_all(violations))

    bad_row_count = or_zero("count")
    summary = _union_all(row_counts).join(
        problems.groupBy(_LABEL_COLUMNS).count(), _LABEL_COLUMNS, "left"
    )
    is_blocking = F.col("stops") & (bad_row_count > 0)
    return summary.select(
        *_LABEL_COLUMNS,
        bad_row_count.alias("bad_rows"),
        "total_rows",
        is_blocking.alias("blocking"),
    )

"""Reruns, partial runs, failures and restarts of a settlement."""

from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paytally import (
    CORRECTED_RULES,
    LEDGER,
    STATEMENTS,
    Books,
    Run,
    partner_list,
    post_settlement,
    post_settlement_in_steps,
)
from paytally.errors import CheckpointMismatchError, DuplicateKeyError
from paytally.jobs.upkeep import import_legacy_tables
from tests.support import to_multiset, create_inputs, values
from tests.worked_example import (
    CUTOFF,
    PREVIOUS_CUTOFF,
    TABLES,
    make_cutoff,
    make_entry,
    add_row_ids,
)

NEXT_CUTOFF = date(2025, 4, 30)
STORED_ROWS = [
    {"partner_code": partner, "pay_date": day}
    for partner, day in [
        ("P1", CUTOFF),
        ("P2", CUTOFF),
        (None, CUTOFF),
        ("P1", PREVIOUS_CUTOFF),
        ("P1", None),
    ]
]


@pytest.fixture
def used_books(spark, books):
    legacy_inputs = create_inputs(
        spark, ledger_lines=add_row_ids(STORED_ROWS), statement_history=STORED_ROWS
    )
    import_legacy_tables(legacy_inputs, books, LEDGER, STATEMENTS)
    return books


def snapshot_books(books):
    return to_multiset(books.read(LEDGER)), to_multiset(books.read(STATEMENTS))


def get_created_by(books, table):
    return values(
        books.read(table).select("pay_date", "partner_code", "created_by").distinct()
    )


def test_rerun_is_idempotent(spark, used_books):
    inputs = create_inputs(spark, **TABLES)
    run = Run((CUTOFF,), user="clerk", time=datetime(2025, 3, 30, 3, 30))
    post_settlement(inputs, run, used_books)
    first_snapshot = snapshot_books(used_books)
    post_settlement(inputs, run, used_books)
    assert snapshot_books(used_books) == first_snapshot
    for table in (LEDGER, STATEMENTS):
        assert get_created_by(used_books, table) == [
            (None, "P1", None),
            ("2025-02-28", "P1", None),
            ("2025-03-31", "P1", "clerk"),
        ]
        timestamps = values(used_books.read(table, [CUTOFF]), "created_date")
        assert set(timestamps) == {"2025-03-30 03:30:00"}


def test_run_with_partner_list_preserves_other_partners(spark, used_books):
    entries = add_row_ids(
        make_entry("BON", 5, partner_code=code) for code in ("P2", "P3", "P4", None)
    )
    run = Run((CUTOFF,), partner_list("P1,P3"))
    post_settlement(create_inputs(spark, adjustments=entries), run, used_books)
    for table in (LEDGER, STATEMENTS):
        assert get_created_by(used_books, table) == [
            (None, "P1", None),
            ("2025-02-28", "P1", None),
            ("2025-03-31", None, None),
            ("2025-03-31", "P2", None),
            ("2025-03-31", "P3", "batch"),
        ]


def test_run_with_empty_output_still_clears_its_partition(spark, used_books):
    post_settlement(create_inputs(spark), Run((CUTOFF,)), used_books)
    for table in (LEDGER, STATEMENTS):
        assert values(used_books.read(table), "pay_date") == [None, "2025-02-28"]


def test_failure_after_ledger_write_leaves_both_tables_unchanged(spark, used_books):
    before = snapshot_books(used_books)
    inputs = create_inputs(spark, **TABLES)
    error_col = F.raise_error("history is unreadable").cast("decimal(18,2)")
    failing_history = inputs.statement_history.withColumn("ending_balance", error_col)
    with pytest.raises(PySparkException, match="history is unreadable"):
        post_settlement(
            inputs.replace(statement_history=failing_history),
            Run((CUTOFF,)),
            used_books,
        )
    assert snapshot_books(used_books) == before


@pytest.mark.parametrize("table", ["partners", "gl_mapping"])
def test_duplicate_lookup_key_fails_the_run(spark, books, table):
    inputs = create_inputs(
        spark, **{**TABLES, table: [*TABLES[table], TABLES[table][0]]}
    )
    with pytest.raises(DuplicateKeyError, match=table):
        post_settlement(inputs, Run((CUTOFF,)), books)
    assert books.edition().number == 0


def test_legacy_tables_are_imported_only_once(spark, used_books):
    import_legacy_tables(
        create_inputs(spark, statement_history=STORED_ROWS), used_books, STATEMENTS
    )
    assert used_books.read(STATEMENTS).count() == len(STORED_ROWS)


def test_backfill_resumed_in_every_period_matches_uninterrupted_run(
    spark, books, tmp_path
):
    calendar = [*TABLES["cutoff_calendar"], make_cutoff(NEXT_CUTOFF)]
    inputs = create_inputs(spark, **{**TABLES, "cutoff_calendar": calendar})
    run = Run((CUTOFF, NEXT_CUTOFF), rules=CORRECTED_RULES)
    attempts, committed_counts = [], []

    def fail_on_first_attempt(day):
        attempts.append(day)
        if attempts.count(day) == 1:
            raise InterruptedError

    for _ in range(4):
        with suppress(InterruptedError):
            post_settlement_in_steps(
                inputs, run, books, "spring", fail_on_first_attempt
            )
        ledger_dates, statement_dates = (
            set(values(books.read(t), "pay_date")) for t in (LEDGER, STATEMENTS)
        )
        assert ledger_dates == statement_dates
        committed_counts.append(len(ledger_dates))

    assert attempts == [CUTOFF, CUTOFF, NEXT_CUTOFF, NEXT_CUTOFF]
    assert committed_counts == [0, 1, 2, 2]
    baseline_books = Books(spark, str(tmp_path / "undisturbed"))
    post_settlement(inputs, run, baseline_books)
    assert snapshot_books(books) == snapshot_books(baseline_books)
    with pytest.raises(CheckpointMismatchError):
        post_settlement_in_steps(inputs, Run(run.dates), books, "spring")

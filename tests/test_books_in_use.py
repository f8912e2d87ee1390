"""Test jobs against books written by earlier runs, and check that invalid inputs are rejected."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paytally import LEDGER, STATEMENTS, Inputs, Run, post_settlement
from paytally.catalog import QUERIES
from paytally.cli import main
from paytally.errors import SchemaMismatchError
from paytally.jobs import queries, repairs
from paytally.jobs.delivery import settle_delivery
from paytally.session import settings
from paytally.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    to_multiset,
    create_data_dir,
    append_table_files,
    create_inputs,
    to_arrow,
    values,
)
from tests.worked_example import (
    CUTOFF,
    GL_MAPPING,
    PREVIOUS_CUTOFF,
    TABLES,
    make_cutoff,
    make_entry,
    make_commission_item,
    add_row_ids,
)

NEXT_CUTOFF = date(2025, 4, 30)


def create_two_partner_data_dir(data_dir, **extra_tables):
    cutoffs = (PREVIOUS_CUTOFF, CUTOFF, NEXT_CUTOFF)
    entries = [
        make_entry("BON", amount, cutoff, partner_code=code)
        for code in "AB"
        for cutoff, amount in zip(cutoffs, (-30, 10, 50))
    ]
    return create_data_dir(
        data_dir,
        gl_mapping=GL_MAPPING,
        cutoff_calendar=[
            make_cutoff(cutoff, code) for code in "AB" for cutoff in cutoffs
        ],
        adjustments=add_row_ids(entries),
        **extra_tables,
    )


def append_invalid_schema_file(data_dir, table_name, retype):
    """Append a file in which the table's last column is missing or has the wrong type."""
    table = to_arrow(INPUT_SCHEMAS[table_name], TABLES.get(table_name, [{}]))
    last_column = table.column_names[-1]
    table = table.drop_columns(last_column)
    if retype:
        table = table.append_column(last_column, pa.array([0.5] * len(table)))
    Path(data_dir, f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(table, Path(data_dir, f"{table_name}.parquet", "spoiled.parquet"))
    return f"{table_name}.{last_column}"


def test_run_returns_only_its_own_statements(spark, tmp_path, books):
    data_dir = create_two_partner_data_dir(tmp_path / "data")
    for partner_filter, expected in [(None, ["A", "B"]), ("X, B", ["B"]), (" , ", [])]:
        statements_df = queries.settle_listed_partners(
            spark, data_dir, partners=partner_filter, books_dir=books.root
        )
        assert values(statements_df, "partner_code") == expected
    assert values(books.read(STATEMENTS), "partner_code") == ["A", "B"]


def test_incremental_runs_match_backfill(spark, tmp_path, books):
    data_dir = create_two_partner_data_dir(tmp_path / "data")
    march_df, april_df = (
        queries.settle_from_books(spark, data_dir, runs, books_dir=books.root).drop(
            "run_no"
        )
        for runs in (f"{PREVIOUS_CUTOFF}; {CUTOFF}", str(NEXT_CUTOFF))
    )
    assert values(april_df, "payment_bank_transfer") == [30, 30]
    assert to_multiset(march_df.union(april_df)) == to_multiset(
        queries.settle_range(spark, data_dir)
    )


def test_late_data_restates_only_affected_partner_and_periods(spark, tmp_path, books):
    data_dir = create_two_partner_data_dir(tmp_path / "data")
    queries.settle_range(spark, data_dir, user="first", books_dir=books.root)
    late_entry = make_entry(
        "BON", 100, id=9, partner_code="B", created_date=str(Run(()).time)
    )
    append_table_files(tmp_path / "data", adjustments=[late_entry])
    dir_args = ["--data-dir", data_dir, "--books-dir", books.root]
    assert main(["catch-up", "--since", "2025-04-01", *dir_args]) == 0

    statements = values(
        books.read(STATEMENTS),
        "partner_code",
        "pay_date",
        "created_by",
        "payment_bank_transfer",
    )
    assert [row[2:] for row in statements] == [
        *[("first", 0), ("first", 0), ("first", 30)],
        *[("first", 0), ("batch", 80), ("batch", 50)],
    ]
    assert books.read(LEDGER).count() == 7
    assert queries.catch_up_late_data(spark, data_dir, books_dir=books.root).isEmpty()


def test_exports_are_deterministic_regardless_of_partitioning(
    spark, small_dir, tmp_path
):
    def run_export(name):
        lines = queries.export_ledger(
            spark, small_dir, str(CUTOFF), export_dir=str(tmp_path / name)
        )
        return lines, to_multiset(
            QUERIES["audit_sample"](spark, f"{tmp_path / name},{small_dir}")
        )

    lines, sample = run_export("one")
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        other_lines, other_sample = run_export("other")
    assert to_multiset(lines) == to_multiset(other_lines) and sample == other_sample
    assert to_multiset(lines.drop("id", "stored_id")) == to_multiset(
        queries.rerun_period(spark, small_dir, CUTOFF)
    )

    new_ids = values(lines.filter("stored_id IS NULL"), "id")
    stored_ids = values(Inputs.from_folder(spark, small_dir).ledger_lines, "id")
    assert len(set(new_ids) - {None, *stored_ids}) == len(new_ids) > 0
    assert lines.filter("stored_id <> id").isEmpty()


def test_duplicate_lines_get_unique_ids_when_max_id_is_taken(spark, tmp_path):
    tables_with_duplicates = {**TABLES, "bonus_results": TABLES["bonus_results"] * 2}
    data_dir = create_data_dir(
        tmp_path,
        **tables_with_duplicates,
        ledger_lines=[{"id": 2**63 - 1, "pay_date": CUTOFF}],
    )
    ids = values(queries.export_ledger(spark, data_dir, str(CUTOFF)), "id")
    assert len(set(ids) - {2**63 - 1}) == len(ids) == 13


@pytest.mark.parametrize("name", TABLES)
def test_run_fails_on_schema_mismatch_in_latest_file(spark, tmp_path, books, name):
    data_dir = create_data_dir(tmp_path / "data", **TABLES)
    column = append_invalid_schema_file(data_dir, name, retype=len(name) % 2)
    with pytest.raises(SchemaMismatchError, match=column):
        queries.settle_period(spark, data_dir, books_dir=books.root)
    assert books.edition().number == 0


def test_stream_fails_on_missing_column(spark, tmp_path, books):
    with pytest.raises(
        SchemaMismatchError,
        match=append_invalid_schema_file(tmp_path, "commissions", retype=False),
    ):
        QUERIES["stream_distinct_commissions"](spark, str(tmp_path), books.root)
    assert books.edition().number == 0


def test_settle_delivery_allows_extra_columns_and_rejects_missing_columns(spark, books):
    inputs = create_inputs(spark, **TABLES)
    tables = {name: inputs.raw(name) for name in TABLES}
    tables["partners"] = tables["partners"].selectExpr(
        "1 AS rank", "partner_name", "partner_code"
    )
    extra = ("partners", "rank", "extra", False, 1, 1, 1940)
    assert values(settle_delivery(tables, Run((CUTOFF,)), books)) == [extra]

    tables["commissions"] = tables["commissions"].drop("com_amount")
    missing = ("commissions", "com_amount", "missing", True, 5, 1, 1940)
    assert values(settle_delivery(tables, Run((CUTOFF,)), books)) == [missing, extra]
    assert books.edition().number == 1


def test_repaired_feeds_are_logged_and_can_be_settled(spark, books):
    partners = [*TABLES["partners"], {"partner_code": "Twin"}, {"partner_code": "TWIN"}]
    raw_keys = [
        (" p1", "bank "),
        ("Twin", "BANK"),
        ("twin", "bank"),
        ("p1", "POST"),
        ("", "BANK"),
    ]
    items = [
        make_commission_item(10**n, 2, partner_code=code, channel=channel)
        for n, (code, channel) in enumerate(raw_keys)
    ]
    inputs = create_inputs(
        spark, **{**TABLES, "partners": partners, "commissions": items}
    )
    repairs.store_repaired_feeds(inputs, books)
    assert values(
        repairs.compute_repair_totals(books).filter("feed = 'commissions'").drop("feed")
    ) == [
        ("clean", "Twin", "BANK", 1, 10),
        ("rejected", None, "BANK", 1, 10_000),
        ("rejected", "p1", "POST", 1, 1000),
        ("rejected", "twin", "bank", 1, 100),
        ("repaired", "P1", "BANK", 1, 1),
    ]
    repair_log_df = books.read(repairs.REPAIR_LOG).drop("row_json")
    assert values(repair_log_df) == [("commissions", " p1", "bank ", "P1", "BANK")]

    post_settlement(repairs.with_repaired_feeds(inputs, books), Run((CUTOFF,)), books)
    assert values(books.read(STATEMENTS), "commission") == [1 + 25]

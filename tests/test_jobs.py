"""Test the output written by the feed loading, validation, payment and document jobs."""

import json

import pytest

from paytally import Inputs, Run
from paytally.errors import MissingDataError, SchemaMismatchError
from paytally.jobs import documents, feeds, payments, queries, validation
from paytally.plans.settlement import preview_lines
from tests.support import append_table_files, to_multiset, create_inputs, values
from tests.worked_example import (
    CUTOFF,
    PREVIOUS_CUTOFF,
    TABLES,
    make_cutoff,
    make_commission_item,
    add_row_ids,
)


def test_feed_load_is_idempotent_and_preserves_settlement_lines(
    spark, messy_dir, books
):
    inputs = Inputs.from_folder(spark, messy_dir)
    with pytest.raises(MissingDataError):
        feeds.with_loaded_feeds(inputs, books)
    feeds.store_feeds(inputs, books)
    feeds.store_feeds(inputs, books)
    for feed, table in feeds.LOADED_TABLES.items():
        quarantined_df = books.read(feeds.QUARANTINE_TABLES[feed]).drop("status")
        assert to_multiset(books.read(table).union(quarantined_df)) == to_multiset(
            inputs[feed]
        )
    loaded_inputs = feeds.with_loaded_feeds(inputs, books)
    run = Run((CUTOFF,))
    assert to_multiset(preview_lines(loaded_inputs, run)) == to_multiset(
        preview_lines(inputs, run)
    )


def test_quarantined_rows_include_status(spark, books):
    items = [
        make_commission_item(1),
        make_commission_item(2, pay_date=None),
        make_commission_item(3, pay_date="2025-03-30"),
    ]
    feeds.store_feeds(
        create_inputs(spark, commissions=items, cutoff_calendar=[make_cutoff(CUTOFF)]),
        books,
    )
    quarantined_df = books.read(feeds.QUARANTINE_TABLES["commissions"])
    assert values(quarantined_df, "com_amount", "status") == [
        (2, "no_date"),
        (3, "off_calendar"),
    ]


def test_feed_load_rejects_schema_mismatch(spark, books, tmp_path):
    invalid_df = create_inputs(spark, **TABLES).bonus_results.drop("result_value")
    invalid_df.write.parquet(str(tmp_path / "bonus_results.parquet"))
    append_table_files(tmp_path, cutoff_calendar=[])
    with pytest.raises(SchemaMismatchError, match="result_value"):
        queries.load_feeds(spark, str(tmp_path), books.root)
    assert books.edition().number == 0


def test_validation_writes_invalid_rows(spark, books):
    duplicates = [
        {"partner_code": "P1", "partner_name": name} for name in ("One", "Two")
    ]
    items = [
        make_commission_item(1),
        make_commission_item(2, partner_code="p1"),
        make_commission_item(3, partner_code=""),
    ]
    counts_df = validation.check_inputs(
        create_inputs(spark, partners=duplicates, commissions=items), books
    )
    assert counts_df.count() == 12
    assert values(counts_df.filter("bad_rows > 0")) == [
        ("commissions", "unknown_partner", 2, 3, False),
        ("partners", "repeated_key", 2, 2, True),
    ]
    violations = values(books.read(validation.INPUT_PROBLEMS), "check_name", "row_json")
    rows = [(check, json.loads(row_json)) for check, row_json in violations]
    assert {
        (check, row.get("partner_name") or row["com_amount"]) for check, row in rows
    } == {
        ("repeated_key", "One"),
        ("repeated_key", "Two"),
        ("unknown_partner", 2),
        ("unknown_partner", 3),
    }


def test_payment_batch_writes_control_record_and_quarantines_unknown_payees(
    spark, books
):
    transfers = [
        ("b", 5),
        ("b", 7),
        ("b", 0),
        ("B", 1),
        ("idle", 0),
        ("ghost", 9),
        (None, 4),
    ]
    inputs = create_inputs(
        spark,
        partners=[{"partner_code": code} for code in ("b", "B", "idle")],
        statement_history=[
            {
                "pay_date": pay_date,
                "partner_code": code,
                "payment_bank_transfer": amount,
            }
            for code, amount in transfers
            for pay_date in (PREVIOUS_CUTOFF, CUTOFF)
        ],
    )
    for _ in range(2):
        payments.post_payments(inputs.statement_history, inputs.partners, CUTOFF, books)
    payments_df = books.read(payments.PAYMENTS)
    assert values(
        payments_df, "payment_no", "partner_code", "statement_count", "amount"
    ) == [
        (1, "B", 1, 1),
        (2, "b", 2, 12),
    ]
    assert values(books.read(payments.PAYMENT_CONTROLS)) == [(str(CUTOFF), 2, 13)]
    unknown_payees_df = books.read(payments.UNKNOWN_PAYEES)
    assert values(unknown_payees_df, "partner_code", "amount") == [
        (None, 4),
        ("ghost", 9),
    ]


def test_long_document_round_trips_through_pagination(spark):
    base_line = {"pay_date": CUTOFF, "type_code": "BON", "amount": 1}
    long_ids = [-(2**63), *range(-15_000, 40_000, 1000), 2**63 - 1]
    lines = [
        {**base_line, "id": line_id, "partner_code": "long"}
        for line_id in reversed(long_ids)
    ]
    lines += [
        {**base_line, "id": line_id, "partner_code": "short"} for line_id in (9000, 100)
    ]
    inputs = create_inputs(spark, ledger_lines=lines)
    pages_df = documents.paginate_documents(
        inputs.ledger_lines, inputs.partners, page_length=10
    )
    assert values(pages_df, "partner_code", "page_no", "page_count", "line_count") == [
        *(("long", page_no, 6, 10) for page_no in range(1, 6)),
        ("long", 6, 6, 7),
        ("short", 1, 1, 2),
    ]
    assert values(
        documents.merge_pages(pages_df), "partner_code", "credits", "lines.id"
    ) == [
        ("long", len(long_ids), tuple(long_ids)),
        ("short", 2, (100, 9000)),
    ]


def test_documents_are_partitioned_by_pay_date(spark, books):
    base_line = {"partner_code": "P1", "type_code": "BON"}
    lines = add_row_ids(
        {**base_line, "pay_date": cutoff} for cutoff in (PREVIOUS_CUTOFF, CUTOFF)
    )
    inputs = create_inputs(spark, ledger_lines=lines)
    pages_df = documents.post_documents(inputs.ledger_lines, inputs.partners, books)
    partition_dirs = {path.split("/")[-2] for path in pages_df.inputFiles()}
    assert partition_dirs == {"pay_date=2025-02-28", "pay_date=2025-03-31"}

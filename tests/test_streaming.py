"""Test that streaming results are independent of arrival order, failures and restarts."""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paytally.catalog import QUERIES
from paytally.sources.files import HadoopFileSystem
from paytally.sources.inputs import read_stream
from paytally.sources.schemas import Table
from paytally.streaming import appending, commissions, keyed, queries
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    create_data_dir,
    append_table_files,
    create_df,
    create_inputs,
    values,
)
from tests.test_queries_match_sql import REFERENCE_SQL
from tests.worked_example import (
    ACCOUNT,
    CUTOFF,
    GL_MAPPING,
    make_hold,
    make_commission_item,
)

STREAMED_TABLES = {
    "stream_commission_totals": ["commissions"],
    "stream_distinct_commissions": ["commissions"],
    "stream_late_commissions": ["commissions"],
    "stream_adjustment_postings": ["adjustments"],
    "stream_partner_balances": ["ledger_lines"],
    "stream_release_matching": ["releases", "holds"],
}


def crash_while_publishing(run_query, after_publishing):
    """Run a streaming query, injecting a failure just before or after a batch is published."""
    original_create_text = HadoopFileSystem.create_text

    def failing_create_text(*args):
        if after_publishing:
            original_create_text(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "create_text", failing_create_text)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_query()


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_recovers_from_crashes_before_and_after_publishing(
    spark, tmp_path, books, monkeypatch, name, streamed
):
    # Lower the threshold so the second crash occurs in a batch that also compacts writes.
    monkeypatch.setattr(appending, "_MERGED_WRITES", 2)
    tables = generate_messy_tables(seed=11)
    data_path = tmp_path / "data"
    data_dir = append_table_files(
        data_path, **{t: rows for t, rows in tables.items() if t not in streamed}
    )

    def run_query():
        return QUERIES[name](spark, data_dir, books.root)

    def append_batch(batch_index):
        append_table_files(
            data_path, **{table: tables[table][batch_index::3] for table in streamed}
        )

    append_batch(0)
    crash_while_publishing(run_query, after_publishing=True)
    append_batch(1)
    crash_while_publishing(run_query, after_publishing=False)
    append_batch(2)
    assert_matches_sql(run_query(), data_dir, REFERENCE_SQL[name])
    assert books.edition().number == 3


def test_releases_match_holds_in_either_arrival_order(spark, tmp_path, books):
    def ingest_and_get_statuses(releases=(), holds=()):
        data_dir = append_table_files(tmp_path / "data", releases=releases, holds=holds)
        matches_df = queries.stream_release_matching(spark, data_dir, books.root)
        return values(matches_df, "release_id", "status", "same_partner")

    early_release = {"id": 1, "hold_ref_id": 7, "partner_code": "P1"}
    assert ingest_and_get_statuses(releases=[early_release]) == [
        (1, "unmatched", False)
    ]
    assert ingest_and_get_statuses(holds=[make_hold("02", "BON", "01", 5, id=7)]) == [
        (1, "component", True)
    ]
    assert ingest_and_get_statuses(releases=[{"id": 2, "hold_ref_id": 7}]) == [
        (1, "component", True),
        (2, "component", False),
    ]


def test_running_stream_ingests_date_partitioned_source(spark, tmp_path, books):
    def append_commissions(*items):
        writer = (
            create_inputs(spark, commissions=items)
            .commissions.coalesce(1)
            .write.mode("append")
        )
        writer.partitionBy("pay_date").parquet(str(tmp_path / "commissions.parquet"))

    append_commissions(make_commission_item(1, policy_no="L1"))
    stream = commissions.stream_deduplicated_commissions(
        read_stream(spark, str(tmp_path), "commissions")
    )
    query = stream.start(books, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_commissions(
            make_commission_item(1, policy_no="L1"),
            make_commission_item(2, policy_no="L1"),
        )
        deadline = time.monotonic() + 60
        while books.edition().number < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(books.read(stream.table), "pay_date", "com_amount") == [
        ("2025-03-31", 1),
        ("2025-03-31", 2),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_micro_batch_is_written_with_adaptive_execution(spark, tmp_path):
    items = [make_commission_item(1, policy_no=f"L{number}") for number in range(200)]
    result_df = queries.stream_distinct_commissions(
        spark, append_table_files(tmp_path, commissions=items)
    )
    assert (
        len(result_df.inputFiles()) == 1
    ), "without it, every state partition writes its own file"


def test_stream_with_missing_checkpoint_fails_instead_of_reprocessing(
    spark, tmp_path, books
):
    source_df = read_stream(
        spark,
        append_table_files(tmp_path, commissions=[make_commission_item(1)]),
        "commissions",
    )
    stream = replace(
        commissions.stream_deduplicated_commissions(source_df), apply=pytest.fail
    )
    with books.publication() as publication:
        publication.bookmarks[stream.table.name] = 5
    with pytest.raises(StreamingQueryException, match="does not belong"):
        stream.catch_up(books)


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("stream_commission_totals", "commissions", make_commission_item(5)),
        (
            "stream_partner_balances",
            "ledger_lines",
            {**ACCOUNT, "pay_date": CUTOFF, "type_code": "BON", "amount": 5},
        ),
    ],
)
def test_late_row_has_bounded_write_amplification(
    spark, tmp_path, books, name, table, row
):
    def run_and_count_written_rows():
        result_df = QUERIES[name](spark, data_dir, books.root)
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(books.root).rglob("*.parquet")
        )

    initial_rows = [{**row, "partner_code": f"P{number}"} for number in range(2000)]
    data_dir = create_data_dir(
        tmp_path / "data", gl_mapping=GL_MAPPING, **{table: initial_rows}
    )
    initial_count = run_and_count_written_rows()
    append_table_files(tmp_path / "data", **{table: [row]})
    assert initial_count < run_and_count_written_rows() <= initial_count + 2


def test_change_log_compaction_preserves_table_contents(spark, books, monkeypatch):
    monkeypatch.setattr(keyed, "_MERGED_BATCHES", 2)
    columns = {"name": "int", "value": "int", "shard": "int"}
    table = keyed.KeyedTable("values", columns, "shard", key=("name",))
    expected = {}
    pending_counts = []
    for value, keys in enumerate(
        [range(40), [None, 1], [1, 2], [2, None], range(30, 50)]
    ):
        with books.publication() as publication:
            # Write the first batch directly to the base table, without a change log.
            write = (
                partial(table.upsert, publication)
                if value
                else partial(publication.add, table)
            )
            write(create_df(spark, columns, *((key, value, 0) for key in keys)))
        expected |= dict.fromkeys(keys, value)
        rows = values(table.current(books), "name", "value")
        assert dict(rows) == expected and len(rows) == len(expected)
        pending_counts.append(books.read(table.changes).count())
    assert pending_counts == [0, 2, 4, 5, 0]


def test_appended_batches_are_compacted_by_tier(spark, books, monkeypatch):
    monkeypatch.setattr(appending, "_MERGED_WRITES", 2)
    table = Table("log", {"value": "int", "shard": "int"}, "shard")
    expected = [(0, 1)]
    write_counts = []
    with books.publication() as publication:
        initial_df = publication.add(table, create_df(spark, table.columns, *expected))
    for value, shard in enumerate([1, None, 2, 1, 2], start=1):
        with books.publication() as publication:
            # Compacting a write must not restore rows from its cleared partitions.
            publication.clear(table, [9])
            batch_df = create_df(spark, table.columns, (value, shard), (-value, 9))
            appending.append(publication, table, batch_df)
            write_counts.append(len(publication.writes(table)))
        expected.append((value, shard))
        assert sorted(books.read(table).collect()) == [(-value, 9), *expected]
    assert write_counts == [2, 2, 3, 2, 3]
    assert set(initial_df.inputFiles()) <= set(books.read(table).inputFiles())
    assert sorted(books.read(table, edition=books.edition(2)).collect()) == [
        (-1, 9),
        *expected[:2],
    ]

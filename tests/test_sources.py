"""Input loading, versioned table storage, and shared checkpoint directory resolution."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from paytally import Books, Inputs
from paytally.errors import ConcurrentModificationError, SchemaMismatchError
from paytally.sources.inputs import validate_schema
from paytally.sources.schemas import Table
from paytally.sources.scratch import materialize, resolve_output_dir, get_checkpoint_dir
from tests.support import create_df, create_inputs, values

NOTES_TABLE = Table("notes", {"day": "date", "text": "string"}, "day")
OTHER = Table("other", NOTES_TABLE.columns, "day")
MAY, JUNE = date(2024, 5, 31), date(2024, 6, 30)


def add(txn, spark, table, *rows):
    return txn.add(table, create_df(spark, table.columns, *rows))


def test_catalog_inputs_are_cast_and_cleaned(spark):
    source = spark.sql("SELECT 7 AS extra, '' AS cutoff_type, ' ' AS partner_code")
    source.selectExpr("*", "'2024-05-31' AS cutoff_date").createGlobalTempView(
        "cutoff_calendar"
    )
    calendar = Inputs.from_catalog(spark, "global_temp").cutoff_calendar
    assert calendar.collect() == [(" ", None, MAY)]
    spark.catalog.dropGlobalTempView("cutoff_calendar")


def test_only_known_inputs_can_be_replaced(spark):
    with pytest.raises(ValueError, match="history"):
        create_inputs(spark).replace(history=spark.range(1))


def test_schema_mismatch_reports_every_invalid_column(spark, tmp_path):
    spark.sql("SELECT 1 AS partner_code").write.parquet(
        str(tmp_path / "partners.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="partner_code .* is int; .*partner_name .* is missing",
    ):
        validate_schema(spark, str(tmp_path), "partners")


def test_unwritten_table_is_empty(books):
    assert books.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert books.read(NOTES_TABLE).collect() == []


def test_overwrite_and_append_apply_per_partition(spark, books):
    with books.publication() as txn:
        add(txn, spark, NOTES_TABLE, (MAY, "old"), (JUNE, "kept"), (None, "undated"))
    with books.publication() as txn:
        txn.clear(NOTES_TABLE, [MAY])
        written_df = add(txn, spark, NOTES_TABLE, (MAY, "new"), (JUNE, "added"))
    assert values(written_df, "text") == ["added", "new"]
    assert values(books.read(NOTES_TABLE), "text") == [
        "added",
        "kept",
        "new",
        "undated",
    ]
    assert values(books.read(NOTES_TABLE, [None, MAY])) == [
        (None, "undated"),
        (str(MAY), "new"),
    ]


def test_commit_does_not_affect_earlier_snapshots_or_open_readers(spark, books):
    with books.publication() as txn:
        add(txn, spark, NOTES_TABLE, (MAY, "first"))
    snapshot_df = books.read(NOTES_TABLE)
    with books.publication() as txn:
        txn.clear(NOTES_TABLE)
    assert books.read(NOTES_TABLE).isEmpty()
    assert values(snapshot_df, "text") == ["first"]
    assert values(books.read(NOTES_TABLE, edition=books.edition(1)), "text") == [
        "first"
    ]


def test_only_unreferenced_writes_are_superseded(spark, books):
    with books.publication() as txn:
        replaced_df = add(txn, spark, NOTES_TABLE, (MAY, "replaced"))
        add(txn, spark, NOTES_TABLE, (MAY, "replaced"), (JUNE, "kept"))
    with books.publication() as txn:
        txn.clear(NOTES_TABLE, [MAY])
    (superseded_dir,) = books.superseded()
    assert all(superseded_dir in file for file in replaced_df.inputFiles())


def test_writes_are_invisible_unless_transaction_commits(spark, books):
    with pytest.raises(ZeroDivisionError), books.publication() as txn:
        add(txn, spark, NOTES_TABLE, (MAY, "draft"))
        assert books.read(NOTES_TABLE).isEmpty()
        assert values(txn.read(NOTES_TABLE), "text") == ["draft"]
        raise ZeroDivisionError
    assert books.edition().number == 0


def test_concurrent_writes_to_same_table_fail_the_later_commit(spark, books):
    with pytest.raises(ConcurrentModificationError), books.publication() as slow_txn:
        add(slow_txn, spark, NOTES_TABLE, (MAY, "slow"))
        with Books(spark, books.root).publication() as quick_txn:
            add(quick_txn, spark, NOTES_TABLE, (MAY, "quick"))
    assert values(books.read(NOTES_TABLE), "text") == ["quick"]


def test_concurrent_writes_to_different_tables_both_succeed(spark, books):
    with books.publication() as slow_txn:
        add(slow_txn, spark, NOTES_TABLE, (MAY, "slow"))
        slow_txn.bookmarks["slow"] = 1
        with Books(spark, books.root).publication() as quick_txn:
            add(quick_txn, spark, OTHER, (MAY, "quick"))
            quick_txn.bookmarks["quick"] = 2
    assert values(books.read(NOTES_TABLE).union(books.read(OTHER)), "text") == [
        "quick",
        "slow",
    ]
    assert books.edition().bookmarks == {"slow": 1, "quick": 2}


def test_temporary_output_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(5))
    assert values(materialized_df, "id") == [0, 1, 2, 3, 4]
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())
    assert Path(resolve_output_dir(spark, None)).parent == Path(checkpoint_dir)
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

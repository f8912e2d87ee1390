"""End-to-end tests of the monthly settlement workflow through the CLI."""

import pytest

from paytally import LEDGER, STATEMENTS
from paytally.catalog import QUERIES
from paytally.cli import main
from paytally.jobs.payments import PAYMENTS
from tests.support import create_data_dir, values
from tests.worked_example import TABLES, make_cutoff


@pytest.fixture
def data_dir(tmp_path):
    calendar = [*TABLES["cutoff_calendar"], make_cutoff("2025-04-30")]
    return create_data_dir(tmp_path / "data", **{**TABLES, "cutoff_calendar": calendar})


@pytest.fixture
def run(spark, data_dir, books):
    return lambda cmd: main(
        [*cmd.split(), "--data-dir", data_dir, "--books-dir", books.root]
    )


def test_settle_carries_forward_stored_prior_month_balance(run, books, capsys):
    assert run("take-over") == 0
    assert run("settle --cutoff 2025-03-31 --user clerk") == 0
    assert "1940.00" in capsys.readouterr().out
    assert run("pay --cutoff 2025-03-31") == 0
    assert run("settle --cutoff 2025-04-30 --due") == 0
    assert values(books.read(PAYMENTS), "partner_code", "amount") == [("P1", 1940)]
    assert values(
        books.read(STATEMENTS), "pay_date", "created_by", "paid", "ending_balance"
    ) == [
        ("2025-02-28", None, None, 1000),
        ("2025-03-31", "clerk", -800, 2140),
        ("2025-04-30", "batch", -1940, 160),
    ]


def test_backfill_with_selected_rules_and_partners_file(run, books, tmp_path):
    (tmp_path / "partners.txt").write_text("P9\nP7, P1 ,P8\n")
    partner_args = f"--partners-file {tmp_path / 'partners.txt'}"
    job_args = "--rules partner_holds,carry_by_channel --job march --loaded-feeds"
    assert run("query load_feeds") == 0
    assert (
        run(f"backfill --start 2025-03-01 --end 2025-03-31 {partner_args} {job_args}")
        == 0
    )
    assert values(books.read(STATEMENTS), "payment_bank_transfer") == [800, 1572]
    assert "HOLD_PARTNER" in values(books.read(LEDGER), "data_type")


def test_reports_run_on_exported_settlement(spark, run, data_dir, books, tmp_path):
    assert run("settle --cutoff 2025-03-31") == 0
    export_args = [
        "export",
        "--books-dir",
        books.root,
        "--out",
        str(tmp_path / "export"),
    ]
    assert main(export_args) == 0
    assert main(export_args) == 1

    input_dirs = f"{tmp_path / 'export'},{data_dir}"
    (ids,) = values(QUERIES["statement_documents"](spark, input_dirs), "lines.id")
    assert len(set(ids)) == 11
    assert values(
        QUERIES["line_tax"](spark, input_dirs), "tax_rate", "tax_amount"
    ) == values(books.read(LEDGER), "tax_rate", "tax_amount")
    assert QUERIES["rerun_differences"](spark, input_dirs).isEmpty()
    assert QUERIES["posting_reconciliation"](spark, input_dirs).isEmpty()


def test_pay_rejects_unsettled_cutoff(run, capsys):
    assert run("pay --cutoff 2025-03-31") == 1
    assert "no statements for 2025-03-31" in capsys.readouterr().err


def test_settle_rejects_cutoff_not_in_calendar(run, books, capsys):
    assert run("settle --cutoff 2025-03-30") == 1
    assert "no partner closes on 2025-03-30" in capsys.readouterr().err
    assert books.read(LEDGER).isEmpty()


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert main(["query", "debt_spells", "--data-dir", str(tmp_path)]) == 1
    assert "statement_history.parquet" in capsys.readouterr().err


def test_named_query_accepts_parameters_as_options(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "out")
    options = ["--data-dir", data_dir, "--cutoff", "2025-03-31", "--rules", "corrected"]
    assert main(["query", "settle", *options, "--out", output_path]) == 0
    assert values(spark.read.parquet(output_path), "payment_bank_transfer") == [1572]


@pytest.mark.parametrize("rules", ["partner_holds", "no_such_rule"])
def test_settle_rejects_invalid_rules(run, rules):
    with pytest.raises(SystemExit, match="2"):
        run(f"settle --cutoff 2025-03-31 --rules {rules}")


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())

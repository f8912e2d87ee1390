"""Named queries that preview a settlement run without publishing its output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.operators.cutoffs import collect_run_dates
from paytally.operators.scope import partner_list
from paytally.operators.statements import select_statement_figures
from paytally.plans.run import Run
from paytally.plans.settlement import preview_lines, preview_statements
from paytally.rules import CURRENT_RULES, Rules
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import ACCOUNT_KEY


def settle(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    partners: str | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Dry-run the settlement of a cutoff under the given rules and return its statements."""
    run = Run((cutoff,), partner_list(partners), rules=rules)
    return select_statement_figures(
        preview_statements(Inputs.from_folder(spark, data_dir), run), rules
    )


def assemble_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Union the unclassified lines of all five feeds across all settlement dates."""
    inputs = Inputs.from_folder(spark, data_dir)
    lines = preview_lines(
        inputs, Run(collect_run_dates(inputs.cutoff_calendar), rules=rules)
    )
    date_cols = ("pay_date", "cutoff_date", "calculate_date")
    posting_cols = ("type_code", "bonus_code", "amount", "data_type", "ref_id")
    return lines.select(*date_cols, *ACCOUNT_KEY, *posting_cols)

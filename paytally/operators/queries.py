"""Named queries that run individual settlement steps over all pay dates in an input directory.

Use them to trace the lineage of a statement amount. Steps downstream of the feeds read the stored
``ledger_lines``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.functions import codes
from paytally.functions.classes import TAX_FREE_BUCKETS
from paytally.functions.columns import all_not_null
from paytally.operators import (
    balances,
    cutoffs,
    earnings,
    holds,
    ledger,
    opening,
    scope,
    statements,
)
from paytally.rules import CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import ACCOUNT_KEY, ENTRY_DETAIL_COLUMNS
from paytally.sources.scratch import materialize

_STATEMENT_KEY = ("pay_date", *ACCOUNT_KEY, "channel_name")


def _compute_eligibility(inputs: Inputs, rules: Rules) -> DataFrame:
    return earnings.commission_eligibility(
        inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping, rules
    )


def _compute_hold_base(inputs: Inputs) -> DataFrame:
    earning_lines = inputs.matching(
        "ledger_lines", "data_type", codes.SYSTEM, codes.ADHOC
    )
    return holds.hold_base(ledger.exclude_agent_rows(earning_lines))


def _build_bucketed_lines(inputs: Inputs) -> DataFrame:
    return statements.bucket_lines(
        ledger.build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)
    )


def _compute_hold_movements(inputs: Inputs, periods: DataFrame) -> DataFrame:
    holds_df = holds.partner_hold_lines(inputs.holds, periods, inputs.partners)
    releases_df = holds.build_partner_release_lines(inputs.releases, inputs.holds)
    return holds.aggregate_hold_movements(
        holds_df.unionByName(releases_df, allowMissingColumns=True)
    )


def _cross_join_run_dates(inputs: Inputs, accounts: DataFrame) -> DataFrame:
    return cutoffs.cross_join_dates(
        accounts, cutoffs.collect_run_dates(inputs.cutoff_calendar)
    )


def _compute_openings(inputs: Inputs, accounts: DataFrame, rules: Rules) -> DataFrame:
    periods = _cross_join_run_dates(inputs, accounts.select(rules.account))
    opening_df = opening.opening_state(
        periods, inputs.statement_history, inputs.cutoff_calendar, rules
    )
    return opening_df.filter(all_not_null("prior_date")).select(
        "pay_date", *rules.account, "prior_date", "prior_rows", *opening.OPENING_FIGURES
    )


def _carry_forward_totals(
    inputs: Inputs, totals: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    opening_df = opening.opening_state(
        totals, inputs.statement_history, inputs.cutoff_calendar, rules
    )
    return statements.carry_forward(opening_df, rules)


def _compute_net_income(inputs: Inputs) -> DataFrame:
    totals = statements.period_totals(_build_bucketed_lines(inputs))
    return statements.net_income(_carry_forward_totals(inputs, totals))


def apply_scope(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.MID_MONTH_CUTOFF
) -> DataFrame:
    """Return all stored statements for the partners in the run's scope: those due on ``cutoff``."""
    inputs = Inputs.from_folder(spark, data_dir)
    due_partners = cutoffs.get_due_partners(inputs.cutoff_calendar, cutoff)
    return scope.apply_scope(inputs.statement_history, due_partners).select(
        inputs.statement_history.columns
    )


def bonus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bonus results of partner schemes to ledger lines, rounded to whole units."""
    inputs = Inputs.from_folder(spark, data_dir)
    return earnings.bonus_lines(inputs.bonus_results, inputs.schemes)


def commission_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners eligible for commission on each date, with their match counts."""
    return _compute_eligibility(Inputs.from_folder(spark, data_dir), CURRENT_RULES)


def classify_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each commission item as single premium, first year, renewal or none."""
    return earnings.classify_commissions(
        Inputs.from_folder(spark, data_dir).commissions
    )


def commission_lines(
    spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Classify the commission items of eligible partners and aggregate them into ledger lines."""
    inputs = Inputs.from_folder(spark, data_dir)
    return earnings.commission_lines(
        inputs.commissions, _compute_eligibility(inputs, rules), rules
    )


def commission_lines_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build commission lines that pay each item at most once, and only in a channel that is due."""
    return commission_lines(spark, data_dir, CORRECTED_RULES)


def adjustment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert manual income and deductions to ledger lines, with segment and document details."""
    inputs = Inputs.from_folder(spark, data_dir)
    lines = ledger.name_partners(
        earnings.adjustment_lines(inputs.adjustments), inputs.partners
    )
    return lines.select(
        "ref_id",
        "pay_date",
        "cutoff_date",
        "calculate_date",
        *ACCOUNT_KEY,
        "channel_name",
        "partner_name",
        "type_code",
        "type_group",
        "amount",
        *ENTRY_DETAIL_COLUMNS,
        "data_type",
    )


def active_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner holds that are active on each settlement date."""
    inputs = Inputs.from_folder(spark, data_dir)
    hold_types = [codes.WHOLE_PAYMENT, codes.ONE_COMPONENT]
    active_df = holds.active_holds(
        inputs.holds, hold_types, cutoffs.collect_run_dates(inputs.cutoff_calendar)
    )
    hold_cols = ("holding_type", "type_code", "value_type", "hold_value")
    return active_df.selectExpr("id AS hold_id", "pay_date", *ACCOUNT_KEY, *hold_cols)


def hold_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base for percentage holds: earnings by partner, pay type and period."""
    return _compute_hold_base(Inputs.from_folder(spark, data_dir))


def component_hold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount withheld by each active component hold on every settlement date."""
    inputs = Inputs.from_folder(spark, data_dir)
    run_dates = cutoffs.collect_run_dates(inputs.cutoff_calendar)
    return holds.component_hold_lines(
        inputs.holds, _compute_hold_base(inputs), run_dates
    )


def release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert component hold releases to ledger lines for the component that was held."""
    inputs = Inputs.from_folder(spark, data_dir)
    return holds.release_lines(inputs.releases, inputs.holds)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored ledger line with its partner name and general-ledger class."""
    inputs = Inputs.from_folder(spark, data_dir)
    lines = ledger.convert_legacy_lines(inputs.ledger_lines)
    return ledger.enrich_lines(lines, inputs.partners, inputs.gl_mapping).select(
        "id",
        *ACCOUNT_KEY,
        "partner_name",
        "type_code",
        "type_name",
        "type_group",
        "tax_nontax",
    )


def line_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax rate and tax amount of each stored ledger line, excluding agent rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    return ledger.build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping).select(
        "id",
        "pay_date",
        "partner_code",
        "amount",
        "tax_nontax",
        "tax_rate",
        "tax_amount",
    )


def previous_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's latest cutoff before every settlement date."""
    inputs = Inputs.from_folder(spark, data_dir)
    periods = _cross_join_run_dates(
        inputs, inputs.cutoff_calendar.select("partner_code")
    )
    cutoffs_df = cutoffs.previous_cutoff(periods, inputs.cutoff_calendar).filter(
        all_not_null("prior_date")
    )
    return cutoffs_df.selectExpr(
        "pay_date", "partner_code", "prior_date AS previous_cutoff"
    )


def opening_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's previous cutoff and opening balances on every settlement date."""
    inputs = Inputs.from_folder(spark, data_dir)
    opening_df = _compute_openings(inputs, inputs.cutoff_calendar, CURRENT_RULES)
    return opening_df.withColumnRenamed("prior_date", "previous_cutoff")


def opening_state_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balances from its latest prior statement, regardless of age."""
    inputs = Inputs.from_folder(spark, data_dir)
    return _compute_openings(inputs, inputs.statement_history, CORRECTED_RULES).drop(
        "prior_rows"
    )


def bucket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored line to its statement column, to trace an amount back to its source lines."""
    bucketed_df = _build_bucketed_lines(Inputs.from_folder(spark, data_dir))
    return bucketed_df.select("id", *_STATEMENT_KEY, "bucket", "amount")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ledger into the statement's income and deduction columns."""
    return statements.period_totals(
        _build_bucketed_lines(Inputs.from_folder(spark, data_dir))
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's carried-forward amounts and YTD income for the stored ledger."""
    amount_cols = (
        "balance_forward",
        "paid",
        "hold_payment_y",
        "taxable_income_m",
        "taxable_income_y",
    )
    return _compute_net_income(Inputs.from_folder(spark, data_dir)).select(
        *_STATEMENT_KEY, *amount_cols
    )


def net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's net income breakdown for the stored ledger."""
    amount_cols = (
        "taxable_income_m",
        "tax_m",
        "income_after_tax",
        *TAX_FREE_BUCKETS,
        "net_income",
    )
    return _compute_net_income(Inputs.from_folder(spark, data_dir)).select(
        *_STATEMENT_KEY, *amount_cols
    )


def ending_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's ending balance breakdown for the stored ledger."""
    balances_df = statements.ending_balance(
        _compute_net_income(Inputs.from_folder(spark, data_dir))
    )
    amount_cols = (
        "balance_forward",
        "paid",
        "debt_clearance",
        "net_income",
        "ending_balance",
    )
    return balances_df.select(*_STATEMENT_KEY, *amount_cols)


def payout_and_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ending balance of the stored ledger into held amount, bank transfer and debt."""
    balances_df = statements.ending_balance(
        _compute_net_income(Inputs.from_folder(spark, data_dir))
    )
    amount_cols = (
        "ending_balance",
        "hold_payment_y",
        "payment_bank_transfer",
        "debt_m",
    )
    return statements.payout_and_debt(balances_df).select(*_STATEMENT_KEY, *amount_cols)


def partner_hold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxable income each whole-payment hold withholds from its account per period."""
    inputs = Inputs.from_folder(spark, data_dir)
    periods = balances.aggregate_account_periods(_build_bucketed_lines(inputs))
    lines = holds.partner_hold_lines(inputs.holds, periods, inputs.partners)
    return lines.drop("cutoff_date", "calculate_date", "channel_name", "partner_name")


def roll_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each account's last stored held balance forward by the period's holds and releases."""
    inputs = Inputs.from_folder(spark, data_dir)
    totals = statements.period_totals(_build_bucketed_lines(inputs), CORRECTED_RULES)
    joined_df = totals.join(
        _compute_hold_movements(inputs, totals), ["pay_date", *ACCOUNT_KEY], "left"
    )
    return holds.roll_holds(
        _carry_forward_totals(inputs, joined_df, CORRECTED_RULES)
    ).select(
        "pay_date", *ACCOUNT_KEY, "hold_payment_m", "release_payment", "hold_payment_y"
    )


def partner_hold_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance of whole-payment holds, net of releases."""
    inputs = Inputs.from_folder(spark, data_dir)
    periods = balances.aggregate_account_periods(_build_bucketed_lines(inputs))
    return balances.add_held_balances(_compute_hold_movements(inputs, periods))


def payout_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each account's balance over all periods, deducting debt and holds before transfers."""
    inputs = Inputs.from_folder(spark, data_dir)
    periods = materialize(
        balances.aggregate_account_periods(_build_bucketed_lines(inputs))
    )
    return balances.payout_chain(periods, _compute_hold_movements(inputs, periods))


def year_to_date_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YTD taxable income and the error caused by resetting it at every January cutoff."""
    inputs = Inputs.from_folder(spark, data_dir)
    return balances.compute_ytd_income(
        balances.aggregate_account_periods(_build_bucketed_lines(inputs))
    )

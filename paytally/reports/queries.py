"""Named report queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.functions import codes
from paytally.operators.cutoffs import collect_run_dates
from paytally.operators.ledger import build_partner_ledger
from paytally.reports import accounting, balances, commissions, estimates
from paytally.sources.inputs import Inputs


def gl_posting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report general ledger posting totals, with subtotals by group, channel and pay date."""
    inputs = Inputs.from_folder(spark, data_dir)
    return accounting.rollup_posting_totals(
        build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)
    )


def annual_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner's annual income and line tax by rate, which gross statements omit."""
    inputs = Inputs.from_folder(spark, data_dir)
    taxed_lines = build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)
    return accounting.aggregate_annual_tax(taxed_lines, inputs.partners)


def audit_sample(
    spark: SparkSession, data_dir: str, interval: int = accounting.SAMPLING_INTERVAL
) -> DataFrame:
    """Return a deterministic monetary unit sample of ledger lines for auditors."""
    inputs = Inputs.from_folder(spark, data_dir)
    return accounting.sample_monetary_units(inputs.ledger_lines, interval)


def commission_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commission earned but not yet payable at each month end, by channel and class."""
    inputs = Inputs.from_folder(spark, data_dir)
    return commissions.compute_accruals(
        inputs.commissions, collect_run_dates(inputs.cutoff_calendar)
    )


def policy_commission_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner's commission by policy, a level of detail that settlement omits."""
    return commissions.aggregate_by_policy(
        Inputs.from_folder(spark, data_dir).commissions
    )


def top_partners(
    spark: SparkSession, data_dir: str, places: int = commissions.DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top earners (ten by default) per channel and month, with share and previous rank."""
    return commissions.rank_top_earners(
        Inputs.from_folder(spark, data_dir).commissions, places
    )


def debt_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's continuous periods of debt, with start, peak debt and cleared date."""
    return balances.find_debt_spells(
        Inputs.from_folder(spark, data_dir).statement_history
    )


def held_money_aging(
    spark: SparkSession, data_dir: str, as_of: date = defaults.CUTOFF
) -> DataFrame:
    """Report each partner's outstanding component holds by aging bucket."""
    inputs = Inputs.from_folder(spark, data_dir)
    hold_lines = inputs.matching("ledger_lines", "data_type", codes.HOLD_COMP)
    return balances.compute_withheld_aging(
        inputs.holds, inputs.releases, hold_lines, as_of
    )


def approx_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the policies and partners earning commission, with subtotals."""
    return estimates.distinct_counts(Inputs.from_folder(spark, data_dir).commissions)


def approx_commission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commission item quantiles and min/max by channel and class, to set review limits."""
    return estimates.estimate_item_quantiles(
        Inputs.from_folder(spark, data_dir).commissions
    )


def approx_heavy_partners(
    spark: SparkSession, data_dir: str, share: float = estimates.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter partners in the commission feed, to be settled and reviewed separately."""
    return estimates.find_heavy_hitters(
        Inputs.from_folder(spark, data_dir).commissions, share
    )

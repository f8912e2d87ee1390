"""Audit checks exposed as named queries over a directory of input tables. None modify the books."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.audits import (
    adjustments,
    bonuses,
    commissions,
    comparisons,
    holds,
    ledger,
    schemes,
    statements,
)
from paytally.functions import codes
from paytally.functions.columns import on_dates
from paytally.jobs.repairs import preview_repaired_feeds
from paytally.operators.ledger import build_partner_ledger
from paytally.plans.run import Run
from paytally.plans.settlement import (
    preview_alternatives,
    preview_lines,
    preview_statements,
    settle_range,
)
from paytally.rules import ADOPTION_ORDER, CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import FEED_DATE_COLUMNS
from paytally.sources.scratch import materialize


def rule_impact(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    rules: Rules = CORRECTED_RULES,
) -> DataFrame:
    """Compare partner income, transfer and debt at a cutoff under current and corrected rules."""
    inputs = Inputs.from_folder(spark, data_dir)
    statement_dfs = preview_alternatives(inputs, Run((cutoff,)), [CURRENT_RULES, rules])
    return comparisons.compare_statements(*statement_dfs)


def correction_impact(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Compute the incremental impact of each correction per partner, in adoption order."""
    correction_sets = (
        ADOPTION_ORDER[:count] for count in range(len(ADOPTION_ORDER) + 1)
    )
    rule_sets = (
        Rules(**dict.fromkeys(corrections, True)) for corrections in correction_sets
    )
    inputs = Inputs.from_folder(spark, data_dir)
    current_df, *corrected_dfs = preview_alternatives(inputs, Run((cutoff,)), rule_sets)
    return comparisons.compare_correction_steps(
        current_df, dict(zip(ADOPTION_ORDER, corrected_dfs))
    )


def repair_impact(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Compare each partner's income, transfer and debt before and after repairing feed codes.

    The ``corrected`` columns reflect the cutoff after ``repair_feed_codes``: amounts under mistyped
    codes are reassigned to the correct partner, and unrepairable rows are not paid.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    run = Run((cutoff,), rules=rules)
    statement_dfs = (
        preview_statements(feeds, run)
        for feeds in (inputs, preview_repaired_feeds(inputs))
    )
    return comparisons.compare_statements(*statement_dfs)


def settlement_money_bridge(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.BACKFILL_START,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Reconcile each period's ledger to its bank transfers.

    The breakdown includes unpaid, multiplied, retained and debt amounts.
    """
    settlement = settle_range(
        Inputs.from_folder(spark, data_dir), start, rules, materialize
    )
    return comparisons.build_money_bridge(settlement, rules)


def rerun_differences(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Preview a rerun by comparing the cutoff's recomputed ledger with the stored one."""
    inputs = Inputs.from_folder(spark, data_dir)
    stored_df = inputs.ledger_lines.filter(on_dates("pay_date", [cutoff]))
    return comparisons.compare_ledgers(stored_df, preview_lines(inputs, Run((cutoff,))))


def periods_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners and cutoffs that need a rerun because of late-arriving feed rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    return ledger.find_stale_periods(
        inputs.ledger_lines, {feed: inputs[feed] for feed in FEED_DATE_COLUMNS}
    )


def posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, mismatched or orphaned postings for adjustments and releases."""
    inputs = Inputs.from_folder(spark, data_dir)
    postings_df = inputs.matching(
        "ledger_lines", "data_type", codes.ADHOC, codes.RELEASE_COMP
    )
    return ledger.find_posting_errors(
        inputs.adjustments, inputs.releases, inputs.holds, postings_df
    )


def commission_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commission paid more than once or in an ineligible channel, by partner and pay date."""
    inputs = Inputs.from_folder(spark, data_dir)
    return commissions.find_overpayments(
        inputs.commissions, inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping
    )


def unpaid_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commission items that are silently excluded from payment, with the reason."""
    inputs = Inputs.from_folder(spark, data_dir)
    return commissions.find_unpaid_items(
        inputs.commissions, inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping
    )


def duplicate_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate commission items and the excess amount from their extra copies."""
    return commissions.find_duplicate_items(
        Inputs.from_folder(spark, data_dir).commissions
    )


def unpaid_bonus_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bonus results that are unpaid because no partner scheme matches, with the reason."""
    inputs = Inputs.from_folder(spark, data_dir)
    return bonuses.find_unmatched_results(inputs.bonus_results, inputs.schemes)


def non_final_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonuses paid on interim or recalculated results that a final-only rule would exclude."""
    inputs = Inputs.from_folder(spark, data_dir)
    return bonuses.find_non_final_payments(
        inputs.bonus_results, inputs.schemes, inputs.scheme_calendar
    )


def suspect_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate, oversized or wrong-sign adjustments for review before payment."""
    inputs = Inputs.from_folder(spark, data_dir)
    return adjustments.find_suspect_entries(inputs.adjustments, inputs.gl_mapping)


def agent_adjustment_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agent adjustments that are paid to the partner when a run has no partner list."""
    return adjustments.summarize_agent_entries(
        Inputs.from_folder(spark, data_dir).adjustments
    )


def adjustment_policy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each policy referenced by an adjustment against the partner's commission items."""
    inputs = Inputs.from_folder(spark, data_dir)
    return adjustments.find_policy_links(inputs.adjustments, inputs.commissions)


def unpaid_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger lines that never affect an ending balance, with the reason."""
    inputs = Inputs.from_folder(spark, data_dir)
    return ledger.find_unpaid_lines(
        build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)
    )


def gl_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay types and channels in use whose general-ledger mapping is missing or invalid."""
    inputs = Inputs.from_folder(spark, data_dir)
    return ledger.find_mapping_gaps(inputs.ledger_lines, inputs.gl_mapping)


def lost_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debts and held balances not carried forward because the next period has no statement."""
    inputs = Inputs.from_folder(spark, data_dir)
    return statements.find_dropped_balances(
        inputs.statement_history, inputs.cutoff_calendar
    )


def statement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored statements with a wrong transfer or a carry-over that will multiply or be lost."""
    inputs = Inputs.from_folder(spark, data_dir)
    return statements.find_statement_errors(
        inputs.statement_history, inputs.cutoff_calendar
    )


def missed_debt_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers made in one channel while the partner was in debt in another."""
    return statements.find_missed_debt_offsets(
        Inputs.from_folder(spark, data_dir).statement_history
    )


def over_released_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component holds whose cumulative releases exceeded the amount withheld on any date."""
    inputs = Inputs.from_folder(spark, data_dir)
    postings_df = inputs.matching("ledger_lines", "data_type", codes.HOLD_COMP)
    return holds.find_excess_releases(inputs.holds, inputs.releases, postings_df)


def forgotten_holds(
    spark: SparkSession, data_dir: str, as_of: date = defaults.CUTOFF
) -> DataFrame:
    """Return expired component holds that still have an unreleased balance."""
    inputs = Inputs.from_folder(spark, data_dir)
    postings_df = inputs.matching("ledger_lines", "data_type", codes.HOLD_COMP)
    return holds.find_expired_holds_with_balance(
        inputs.holds, inputs.releases, postings_df, as_of
    )


def overlapping_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of holds active on the same funds at the same time, with the overlap interval."""
    return holds.find_overlapping_holds(Inputs.from_folder(spark, data_dir).holds)


def hold_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overlapping hold with its overlap count, without generating pairs."""
    return holds.count_overlapping_holds(Inputs.from_folder(spark, data_dir).holds)


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates on which a partner's cutoff calendar conflicts with its commission schemes."""
    inputs = Inputs.from_folder(spark, data_dir)
    return schemes.find_calendar_conflicts(
        inputs.cutoff_calendar,
        inputs.schemes,
        inputs.scheme_calendar,
        inputs.gl_mapping,
    )


def shared_scheme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partners linked by shared scheme codes, as they affect each other and rerun together."""
    inputs = Inputs.from_folder(spark, data_dir)
    return schemes.group_linked_partners(inputs.schemes, inputs.scheme_calendar)

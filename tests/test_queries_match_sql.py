"""Check that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paytally.audits import sql as audits
from paytally.catalog import QUERIES
from paytally.jobs import sql as jobs
from paytally.operators import sql as steps
from paytally.plans import sql as plans
from paytally.reports import sql as reports
from paytally.streaming import sql as streams
from tests.support import (
    assert_distributed,
    assert_matches_sql,
    before_each_write,
    run_sql,
)

REFERENCE_SQL = {
    "settle_period": jobs.PERIOD_STATEMENTS,
    "settle_period_ledger": jobs.PERIOD_LEDGER,
    "settle_listed_partners": jobs.LISTED_PARTNER_STATEMENTS,
    "settle_due_partners": jobs.STATEMENTS_AFTER_DUE_PARTNERS,
    "rerun_period": jobs.LEDGER_AFTER_RERUN,
    "replace_period": jobs.LEDGER_AFTER_DUE_PARTNERS,
    "settle_range": jobs.RANGE_STATEMENTS,
    "resume_settlement": jobs.RUN_CONTROL_TOTALS,
    "settle_period_corrected": jobs.CORRECTED_PERIOD_STATEMENTS,
    "settle_range_corrected": jobs.CORRECTED_RANGE_STATEMENTS,
    "restate_transfers": jobs.RESTATED_TRANSFERS,
    "load_feeds": jobs.FEED_CONTROL_TOTALS,
    "validate_inputs": jobs.INPUT_CHECKS,
    "enrich_ledger": jobs.ENRICHED_LEDGER,
    "statement_balances": jobs.STORED_LEDGER_STATEMENTS,
    "bank_transfer_batch": jobs.BANK_TRANSFERS,
    "statement_documents": jobs.STATEMENT_DOCUMENTS,
    "settle_period_corrected_ledger": jobs.CORRECTED_PERIOD_LEDGER,
    "settle_from_books": jobs.SUCCESSIVE_STATEMENTS,
    "catch_up_late_data": jobs.CAUGHT_UP_STATEMENTS,
    "repair_feed_codes": jobs.REPAIR_TOTALS,
    "statement_document_pages": jobs.DOCUMENT_PAGES,
    "settle": plans.PERIOD_STATEMENTS,
    "assemble_ledger": plans.ASSEMBLED_LEDGER,
    "apply_scope": steps.DUE_PARTNER_HISTORY,
    "bonus_lines": steps.BONUS_LINES,
    "commission_eligibility": steps.COMMISSION_ELIGIBILITY,
    "classify_commissions": steps.CLASSIFIED_COMMISSIONS,
    "commission_lines": steps.COMMISSION_LINES,
    "commission_lines_corrected": steps.CORRECTED_COMMISSION_LINES,
    "adjustment_lines": steps.ADJUSTMENT_LINES,
    "active_holds": steps.ACTIVE_HOLDS,
    "hold_base": steps.HOLD_BASE,
    "component_hold_lines": steps.COMPONENT_HOLD_LINES,
    "release_lines": steps.RELEASE_LINES,
    "enrich_lines": steps.ENRICHED_LINES,
    "line_tax": steps.LINE_TAX,
    "previous_cutoff": steps.PREVIOUS_CUTOFFS,
    "opening_state": steps.OPENING_STATE,
    "opening_state_corrected": steps.CORRECTED_OPENING_STATE,
    "bucket_lines": steps.BUCKETED_LINES,
    "period_totals": steps.PERIOD_TOTALS,
    "carry_forward": steps.CARRIED_FIGURES,
    "net_income": steps.NET_INCOMES,
    "ending_balance": steps.ENDING_BALANCES,
    "payout_and_debt": steps.PAYOUTS_AND_DEBTS,
    "partner_hold_lines": steps.PARTNER_HOLD_LINES,
    "roll_holds": steps.ROLLED_HOLDS,
    "partner_hold_balances": steps.PARTNER_HOLD_BALANCES,
    "payout_chain": steps.PAYOUT_CHAIN,
    "year_to_date_income": steps.YEAR_TO_DATE_INCOME,
    "rule_impact": audits.RULE_IMPACT,
    "correction_impact": audits.CORRECTION_IMPACT,
    "repair_impact": audits.REPAIR_IMPACT,
    "settlement_money_bridge": audits.MONEY_BRIDGE,
    "rerun_differences": audits.RERUN_DIFFERENCES,
    "periods_to_rerun": steps.PERIODS_TO_RERUN,
    "posting_reconciliation": audits.POSTING_RECONCILIATION,
    "commission_overpayment": audits.COMMISSION_OVERPAYMENT,
    "unpaid_commissions": audits.UNPAID_COMMISSIONS,
    "duplicate_commissions": audits.DUPLICATE_COMMISSIONS,
    "unpaid_bonus_results": audits.UNPAID_BONUS_RESULTS,
    "non_final_bonuses": audits.NON_FINAL_BONUSES,
    "suspect_adjustments": audits.SUSPECT_ADJUSTMENTS,
    "agent_adjustment_leak": audits.AGENT_ADJUSTMENT_LEAK,
    "adjustment_policy_links": audits.ADJUSTMENT_POLICY_LINKS,
    "unpaid_ledger_lines": audits.UNPAID_LEDGER_LINES,
    "gl_mapping_gaps": audits.GL_MAPPING_GAPS,
    "lost_balances": audits.LOST_BALANCES,
    "statement_audit": audits.STATEMENT_AUDIT,
    "missed_debt_offsets": audits.MISSED_DEBT_OFFSETS,
    "over_released_holds": audits.OVER_RELEASED_HOLDS,
    "forgotten_holds": audits.FORGOTTEN_HOLDS,
    "overlapping_holds": audits.OVERLAPPING_HOLDS,
    "hold_competition": audits.HOLD_COMPETITION,
    "calendar_mismatches": audits.CALENDAR_MISMATCHES,
    "shared_scheme_groups": audits.SHARED_SCHEME_GROUPS,
    "gl_posting_totals": reports.GL_POSTING_TOTALS,
    "annual_tax_report": reports.ANNUAL_TAX_REPORT,
    "audit_sample": reports.AUDIT_SAMPLE,
    "commission_accrual": reports.COMMISSION_ACCRUAL,
    "policy_commission_breakdown": reports.POLICY_COMMISSION_BREAKDOWN,
    "top_partners": reports.TOP_PARTNERS,
    "debt_spells": reports.DEBT_SPELLS,
    "held_money_aging": reports.HELD_MONEY_AGING,
    "approx_heavy_partners": reports.HEAVY_PARTNERS,
    "stream_commission_totals": streams.COMMISSION_TOTALS,
    "stream_distinct_commissions": streams.DISTINCT_COMMISSIONS,
    "stream_late_commissions": streams.LATE_COMMISSIONS,
    "stream_adjustment_postings": streams.ADJUSTMENT_POSTINGS,
    "stream_partner_balances": streams.ACCOUNT_BALANCES,
    "stream_release_matching": streams.RELEASE_MATCHES,
}


@pytest.fixture(scope="module", params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_distributed(result)
    assert_matches_sql(result, data_dir, REFERENCE_SQL[name])


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Run the selected checks concurrently, since each uses only one core on tiny tables."""
    tests = [test for test in request.session.items if "checks" in test.fixturenames]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    with before_each_write(assert_distributed):
        yield {name: pool.submit(check, spark, data_dir, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_result_and_plan(checks, name):
    checks[name].result()


def test_every_reference_query_returns_rows_on_messy_data(messy_dir):
    assert [
        name
        for name, query in REFERENCE_SQL.items()
        if not run_sql(messy_dir, query)[1]
    ] == []


def test_only_approximations_models_and_ledger_export_lack_reference_sql():
    for name in set(QUERIES) - set(REFERENCE_SQL) - {"export_ledger"}:
        assert name.startswith("approx_") or ".models." in QUERIES[name].__module__

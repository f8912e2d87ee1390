"""Test audit controls and reports on small datasets with hand-computed results."""

from datetime import date

from paytally.audits.adjustments import (
    flag_oversized,
    find_policy_links,
    find_suspect_entries,
)
from paytally.audits.holds import find_expired_holds_with_balance, find_excess_releases
from paytally.audits.schemes import group_linked_partners
from paytally.audits.statements import find_dropped_balances, find_missed_debt_offsets
from paytally.operators.ledger import build_partner_ledger
from paytally.reports.accounting import sample_monetary_units, rollup_posting_totals
from paytally.reports.balances import find_debt_spells, compute_withheld_aging
from paytally.reports.commissions import compute_accruals, rank_top_earners
from tests.support import create_inputs, values
from tests.worked_example import (
    ACCOUNT,
    CUTOFF,
    make_cutoff,
    make_entry,
    make_hold,
    make_commission_item,
    add_row_ids,
)


def make_statement(pay_date, balance, **overrides):
    return {**ACCOUNT, "pay_date": pay_date, "ending_balance": balance, **overrides}


def create_single_hold_inputs(
    spark, withheld_by_date, released_by_date, **hold_overrides
):
    inputs = create_inputs(
        spark,
        holds=add_row_ids([make_hold("02", "BON", "02", 100, **hold_overrides)]),
        ledger_lines=add_row_ids(
            {
                "data_type": "HOLD_COMP",
                "ref_id": 1,
                "pay_date": pay_date,
                "amount": -amount,
            }
            for pay_date, amount in withheld_by_date.items()
        ),
        releases=add_row_ids(
            {"hold_ref_id": 1, "cutoff_date": cutoff, "amount": amount}
            for cutoff, amount in released_by_date.items()
        ),
    )
    return inputs.holds, inputs.releases, inputs.ledger_lines


def test_flags_duplicate_entries_within_72_hours_inclusive(spark):
    timestamps = [
        "2025-03-27 03:30:00",
        "2025-03-30 03:30:00",
        "2025-04-02 03:30:00.000001",
        "2025-04-02 03:30:00.000001",
        None,
    ]
    entries = add_row_ids(make_entry("BON", 5, created_date=ts) for ts in timestamps)
    inputs = create_inputs(spark, adjustments=entries)
    flagged_df = find_suspect_entries(inputs.adjustments, inputs.gl_mapping)
    assert values(flagged_df, "id", "flag") == [(2, "keyed_twice"), (4, "keyed_twice")]


def test_flags_oversized_entries_above_twenty_times_lower_median(spark):
    entries = add_row_ids(
        make_entry("BON", amount) for amount in (1, 1, -2, 9, 40, -41)
    )
    flagged_df = flag_oversized(create_inputs(spark, adjustments=entries).adjustments)
    assert values(flagged_df.filter("oversized"), "amount") == [-41]


def test_policy_links_match_each_comma_separated_policy(spark):
    inputs = create_inputs(
        spark,
        adjustments=add_row_ids(
            [
                make_entry("BON", 1, policy_no="L1, L1,,l1"),
                {"policy_no": "L1"},
                {"policy_no": " , "},
            ]
        ),
        commissions=[
            make_commission_item(1, policy_no="L1", partner_code=code)
            for code in ("P1", "P2", None)
        ],
    )
    assert values(find_policy_links(inputs.adjustments, inputs.commissions)) == [
        (1, "L1", 2, 3, 1),
        (1, "l1", 1, 0, 0),
        (2, "L1", 1, 3, 0),
    ]


def test_finds_balance_dropped_at_first_idle_cutoff(spark):
    pay_dates = ("2024-01-31", "2024-02-29", "2024-05-31")
    inputs = create_inputs(
        spark,
        cutoff_calendar=[
            make_cutoff(cutoff) for cutoff in ("2024-01-31", "2024-02-29", "2024-03-31")
        ],
        statement_history=[make_statement(pay_date, -9) for pay_date in pay_dates],
    )
    assert values(
        find_dropped_balances(inputs.statement_history, inputs.cutoff_calendar)
    ) == [("P1", "2024-02-29", "2024-03-31", -9, 0, "2024-05-31")]


def test_finds_missed_debt_offsets_across_channels(spark):
    paid = make_statement(CUTOFF, 70, payment_bank_transfer=70)
    inputs = create_inputs(
        spark,
        statement_history=[paid, paid, make_statement(CUTOFF, -90, channel="WEB")],
    )
    offsets_df = find_missed_debt_offsets(inputs.statement_history)
    assert values(offsets_df, "transferred", "debt", "recoverable") == [(70, -90, 70)]


def test_early_release_is_excess_even_if_later_postings_cover_it(spark):
    tables = create_single_hold_inputs(
        spark, {"2024-01-31": 100, "2024-03-31": 100}, {"2024-02-29": 130}
    )
    assert values(find_excess_releases(*tables)) == [
        (1, "P1", "2024-02-29", 30, 200, 130)
    ]


def test_unreleased_balance_is_reported_only_after_hold_expires(spark):
    tables = create_single_hold_inputs(
        spark, {"2025-01-31": 100}, {"2025-04-30": 30}, end_date="2025-03-30"
    )
    assert values(find_expired_holds_with_balance(*tables, CUTOFF), "still_held") == [
        70
    ]
    assert find_expired_holds_with_balance(*tables, date(2025, 3, 30)).isEmpty()


def test_withheld_aging_applies_releases_in_fifo_order(spark):
    pay_dates = ["2023-12-31", "2024-03-31", "2024-12-30", "2024-12-31", "2025-04-30"]
    tables = create_single_hold_inputs(
        spark, dict.fromkeys(pay_dates, 100), {"2023-01-31": 130, "2025-04-30": 500}
    )
    assert values(compute_withheld_aging(*tables, CUTOFF)) == [
        ("P1", 1, 100, 100, 70, 0, 270)
    ]


def test_groups_partners_transitively_by_shared_scheme_code(spark):
    enrollments = [
        ("D", "S1"),
        ("C", "S1"),
        ("C", "S2"),
        ("A", "S3"),
        (None, "S3"),
        (None, "S1"),
    ]
    inputs = create_inputs(
        spark,
        schemes=[
            {"partner_code": partner, "code": code} for partner, code in enrollments
        ],
        scheme_calendar=[
            {"partner_code": "B", "cnb_code": "S2"},
            {"partner_code": "E"},
        ],
    )
    assert values(group_linked_partners(inputs.schemes, inputs.scheme_calendar)) == [
        ("A", "A", 1),
        ("B", "B", 3),
        ("C", "B", 3),
        ("D", "B", 3),
    ]


def test_zero_balance_ends_debt_spell(spark):
    balances = {
        "2024-01-31": -5,
        "2024-02-29": -9,
        "2024-05-31": -2,
        "2024-06-30": 0,
        CUTOFF: -1,
    }
    history = [
        make_statement(pay_date, balance) for pay_date, balance in balances.items()
    ]
    spells_df = find_debt_spells(
        create_inputs(spark, statement_history=history).statement_history
    )
    assert values(spells_df) == [
        ("P1", "BANK", "2024-01-31", "2024-05-31", 3, -9, -2, "2024-06-30"),
        ("P1", "BANK", "2025-03-31", "2025-03-31", 1, -1, -1, None),
    ]


def test_monetary_unit_sampling_uses_inclusive_upper_bound(spark):
    lines = add_row_ids(
        {"amount": amount} for amount in (50, 0, None, "99.99", "-0.01", 300)
    )
    sample_df = sample_monetary_units(
        create_inputs(spark, ledger_lines=lines).ledger_lines, interval=100
    )
    assert values(sample_df, "id", "running_total", "hits") == [
        (1, 50, 1),
        (5, 150, 1),
        (6, 450, 3),
    ]


def test_empty_ledger_has_zero_grand_total(spark):
    inputs = create_inputs(spark)
    totals_df = rollup_posting_totals(
        build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)
    )
    assert values(totals_df) == [(0, None, None, None, None, 0, 0, 0, 0)]


def test_commission_accrues_until_pay_date(spark):
    items = [
        make_commission_item(5, cutoff_date="2025-02-28"),
        make_commission_item(7, pay_date=None),
        make_commission_item(9, cutoff_date=None),
    ]
    cutoffs = [date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 15), CUTOFF]
    accruals_df = compute_accruals(
        create_inputs(spark, commissions=items).commissions, cutoffs
    )
    assert values(accruals_df, "month_end", "accrued", "undated") == [
        ("2025-02-28", 5, 0),
        ("2025-03-31", 7, 7),
    ]


def test_top_earners_report_previous_rank_outside_top_n(spark):
    february_amounts = {"A": 30, "B": 30, "C": 20, "D": 20, "E": -5}
    items = [
        make_commission_item(amount, partner_code=code, pay_date="2025-02-28")
        for code, amount in february_amounts.items()
    ]
    items += [
        make_commission_item(75, partner_code="D"),
        make_commission_item(25, partner_code="E"),
    ]
    ranking_df = rank_top_earners(
        create_inputs(spark, commissions=items).commissions, places=2
    )
    assert values(ranking_df.drop("channel", "amount")) == [
        ("2025-02-01", 1, "A", 0.3, None),
        ("2025-02-01", 2, "B", 0.3, None),
        ("2025-03-01", 1, "D", 0.75, 4),
        ("2025-03-01", 2, "E", 0.25, None),
    ]

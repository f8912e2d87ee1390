"""Check settlement against hand-calculated values, and the effect of each rule correction."""

from datetime import date

import pytest

from paytally import (
    CORRECTED_RULES,
    CURRENT_RULES,
    Rules,
    Run,
    partner_list,
    settle,
    settle_range,
)
from paytally.plans.settlement import preview_lines, preview_statements
from tests.support import create_inputs, values
from tests.worked_example import (
    ACCOUNT,
    CUTOFF,
    GL_MAPPING,
    NAMED_ACCOUNT,
    PREVIOUS_CUTOFF,
    TABLES,
    make_cutoff,
    make_entry,
    make_commission_item,
    add_row_ids,
)


def get_statement_values(statements, columns):
    (row,) = statements.collect()
    return {name: row[name] for name in columns}


def run_backfill(spark, rules, cutoff_dates, amounts_by_date):
    inputs = create_inputs(
        spark,
        gl_mapping=GL_MAPPING,
        cutoff_calendar=[make_cutoff(day) for day in cutoff_dates],
        adjustments=add_row_ids(
            make_entry("BON", amount, day) for day, amount in amounts_by_date.items()
        ),
    )
    return (
        settle_range(inputs, date(2024, 1, 1), rules)
        .statements.sort("pay_date")
        .collect()
    )


def test_worked_example_ledger(spark):
    ledger = settle(create_inputs(spark, **TABLES), Run((CUTOFF,))).ledger
    assert values(ledger, "data_type", "type_code", "amount", "tax_amount") == [
        ("ADHOC", "DCL", 30, 0),
        ("ADHOC", "ONI", 70, 0),
        ("ADHOC", "OTD", -100, -10),
        ("ADHOC", "UPF", 900, 90),
        ("HOLD_COMP", "ALW", -40, -2),
        ("HOLD_COMP", "FY_COM", -51, -5),
        ("RELEASE_COMP", "RY_COM", 25, 3),
        ("SYSTEM", None, 50, 0),
        ("SYSTEM", "BON", 1001, 100),
        ("SYSTEM", "FY_COM", 505, 51),
        ("SYSTEM", "RY_COM", 200, 20),
        ("SYSTEM", "SG_COM", 300, 30),
    ]


@pytest.mark.parametrize(
    ("rules", "held_now", "released", "held_in_all", "transfer"),
    [(CURRENT_RULES, None, None, 200, 1940), (CORRECTED_RULES, 368, 0, 568, 1572)],
)
def test_worked_example_statement(
    spark, rules, held_now, released, held_in_all, transfer
):
    expected = {
        "cutoff_date": CUTOFF,
        "partner_name": "First Partner",
        "balance_forward": 1000,
        "paid": -800,
        "bonus": 1001,
        "allowance": -40,
        "commission": 979,
        "upfront_fee": 900,
        "taxable_income_m": 1840,
        "taxable_income_y": 6840,
        "tax_m": 0,
        "net_income": 1910,
        "ending_balance": 2140,
        "hold_payment_m": held_now,
        "release_payment": released,
        "hold_payment_y": held_in_all,
        "payment_bank_transfer": transfer,
        "debt_m": 0,
    }
    statements = settle(
        create_inputs(spark, **TABLES), Run((CUTOFF,), rules=rules)
    ).statements
    assert get_statement_values(statements, expected) == expected


def test_partner_level_release_reduces_held_balance_but_is_not_income(spark):
    release = {
        **NAMED_ACCOUNT,
        "id": 2,
        "hold_ref_id": 4,
        "cutoff_date": CUTOFF,
        "amount": 50,
    }
    inputs = create_inputs(
        spark, **{**TABLES, "releases": [*TABLES["releases"], release]}
    )
    result = settle(inputs, Run((CUTOFF,), rules=CORRECTED_RULES))
    partner_level_lines = result.ledger.filter("data_type LIKE '%PARTNER'")
    assert values(partner_level_lines, "data_type", "type_code", "amount") == [
        ("HOLD_PARTNER", None, 368),
        ("RELEASE_PARTNER", None, 50),
    ]
    expected = {
        "taxable_income_m": 1840,
        "hold_payment_y": 518,
        "payment_bank_transfer": 1622,
    }
    assert get_statement_values(result.statements, expected) == expected


@pytest.mark.parametrize(
    ("partners", "rules", "paid"),
    [
        (None, CURRENT_RULES, [7]),
        ("P1", CURRENT_RULES, []),
        (None, Rules(exclude_agent_adjustments=True), []),
    ],
)
def test_agent_adjustments_are_paid_to_partner_only_without_partner_list(
    spark, partners, rules, paid
):
    inputs = create_inputs(
        spark, adjustments=add_row_ids([make_entry("BON", 7, agent_code="A1")])
    )
    lines = preview_lines(inputs, Run((CUTOFF,), partner_list(partners), rules=rules))
    assert values(lines, "amount") == paid


@pytest.mark.parametrize(
    ("partners", "rules", "paid"),
    [
        (None, CURRENT_RULES, 300),
        ("P1", CURRENT_RULES, 200),
        (None, Rules(dedupe_eligibility=True), 100),
    ],
)
def test_commission_is_paid_once_for_every_calendar_row_in_scope(
    spark, partners, rules, paid
):
    (calendar_row,) = TABLES["scheme_calendar"]
    inputs = create_inputs(
        spark,
        gl_mapping=GL_MAPPING,
        schemes=TABLES["schemes"],
        scheme_calendar=[
            calendar_row,
            calendar_row,
            {**calendar_row, "partner_code": "P2"},
        ],
        commissions=[make_commission_item(100)],
    )
    lines = preview_lines(inputs, Run((CUTOFF,), partner_list(partners), rules=rules))
    assert values(lines, "amount") == [paid]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CURRENT_RULES, {"bonus": 200, "balance_forward": 9}),
        (Rules(carry_by_channel=True), {"bonus": 100, "balance_forward": -5}),
    ],
)
def test_two_prior_statements_double_the_totals(spark, rules, expected):
    prior = {**ACCOUNT, "pay_date": PREVIOUS_CUTOFF, "ending_balance": -5}
    inputs = create_inputs(
        spark,
        gl_mapping=GL_MAPPING,
        cutoff_calendar=TABLES["cutoff_calendar"],
        statement_history=[prior, {**prior, "channel": "WEB", "ending_balance": 9}],
        adjustments=add_row_ids([make_entry("BON", 100)]),
    )
    assert (
        get_statement_values(
            preview_statements(inputs, Run((CUTOFF,), rules=rules)), expected
        )
        == expected
    )


def test_debt_is_recovered_before_payout(spark):
    amounts_by_date = {"2024-03-31": -100, "2024-04-30": 30, "2024-05-31": 200}
    rows = run_backfill(spark, CURRENT_RULES, amounts_by_date, amounts_by_date)
    assert [
        (row.ending_balance, row.payment_bank_transfer, row.debt_m) for row in rows
    ] == [
        (-100, 0, -100),
        (-70, 0, -70),
        (130, 130, 0),
    ]


@pytest.mark.parametrize(
    ("rules", "transfer"), [(CURRENT_RULES, 300), (Rules(carry_idle_periods=True), 200)]
)
def test_idle_period_drops_debt_unless_corrected(spark, rules, transfer):
    cutoff_dates = ["2024-03-31", "2024-04-30", "2024-05-31"]
    rows = run_backfill(
        spark, rules, cutoff_dates, {"2024-03-31": -100, "2024-05-31": 300}
    )
    assert [row.payment_bank_transfer for row in rows] == [0, transfer]


@pytest.mark.parametrize(
    ("rules", "income"), [(CURRENT_RULES, 50), (Rules(reset_on_year_change=True), 150)]
)
def test_second_january_cutoff_resets_ytd_income_unless_corrected(spark, rules, income):
    amounts_by_date = {"2024-12-31": 7, "2025-01-15": 100, "2025-01-31": 50}
    rows = run_backfill(spark, rules, amounts_by_date, amounts_by_date)
    assert [row.taxable_income_y for row in rows] == [7, 100, income]


def test_backfill_ignores_stored_statements_on_or_after_start_date(spark):
    stored_balances = {"2025-02-28": -10, "2025-03-01": -20, "2025-03-31": -30}
    inputs = create_inputs(
        spark,
        cutoff_calendar=[make_cutoff(CUTOFF)],
        adjustments=add_row_ids([make_entry("BON", 100)]),
        statement_history=[
            {**ACCOUNT, "pay_date": day, "ending_balance": debt}
            for day, debt in stored_balances.items()
        ],
    )
    rules = Rules(carry_idle_periods=True)
    statements = settle_range(inputs, date(2025, 3, 1), rules).statements
    assert values(statements, "balance_forward") == [-10]


def test_partner_holds_require_carry_by_channel():
    with pytest.raises(ValueError, match="carry_by_channel"):
        Rules(partner_holds=True)


def test_run_requires_ascending_dates():
    with pytest.raises(ValueError, match="ascending"):
        Run((CUTOFF, PREVIOUS_CUTOFF))

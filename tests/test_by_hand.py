"""Test named queries against hand-computed results on synthetic data covering each reason code."""

from decimal import Decimal

import pytest

from paytally.catalog import QUERIES
from tests.support import create_data_dir, values
from tests.worked_example import (
    ACCOUNT,
    CUTOFF,
    GL_MAPPING,
    PREVIOUS_CUTOFF,
    TABLES,
    make_cutoff,
    make_entry,
    make_hold,
    make_commission_item,
    add_row_ids,
)

MARCH = str(CUTOFF)
FEBRUARY = str(PREVIOUS_CUTOFF)


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the worked example with some of its tables replaced."""

    def run_query(name, *columns, **tables):
        return values(
            QUERIES[name](spark, create_data_dir(tmp_path, **TABLES | tables)), *columns
        )

    return run_query


def make_ledger_line(type_code, amount, pay_date=CUTOFF, **overrides):
    return {
        **ACCOUNT,
        "pay_date": pay_date,
        "type_code": type_code,
        "amount": amount,
        **overrides,
    }


def result(value, **overrides):
    dates = {"cutoff_date": CUTOFF, "calculate_date": CUTOFF}
    return {**ACCOUNT, **dates, "result_code": "B1", "result_value": value, **overrides}


def due(code, cutoff=CUTOFF, **overrides):
    return {**ACCOUNT, "cnb_code": code, "cutoff_date": cutoff, **overrides}


def make_release(hold_id, amount, cutoff=CUTOFF, **overrides):
    return {
        **ACCOUNT,
        "hold_ref_id": hold_id,
        "cutoff_date": cutoff,
        "amount": amount,
        **overrides,
    }


def test_commission_overpayment(query):
    items = [
        make_commission_item(100),
        make_commission_item(7, channel="WEB"),
        make_commission_item(1000, None),
    ]
    actual = query(
        "commission_overpayment", commissions=items, scheme_calendar=[due("C1")] * 3
    )
    assert actual == [("P1", MARCH, 3, 321, 100, 221)]


def test_unpaid_commissions(query):
    cases = {
        "no_partner": {"partner_code": "", "pay_date": None},
        "no_pay_date": {"pay_date": None},
        "no_scheme": {"partner_code": "P2"},
        "not_due": {"pay_date": FEBRUARY},
        "unclassified": {"year": 0},
        "unmapped": {"channel": "POST"},
    }
    items = [
        make_commission_item(99),
        *(make_commission_item(n, **fields) for n, fields in enumerate(cases.values())),
    ]
    actual = query("unpaid_commissions", "amount", "reason", commissions=items)
    assert actual == [*enumerate(cases)]


def test_duplicate_commissions(query):
    timestamps = ["2025-03-02 00:00:00", None, "2025-03-01 00:00:00"]
    items = [
        make_commission_item(5, None, policy_no="L1", created_date=ts)
        for ts in timestamps
    ]
    items += [
        make_commission_item(5, None, policy_no="l1"),
        make_commission_item(9),
        make_commission_item(9),
    ]
    columns = ("policy_no", "copies", "excess_amount", "first_created", "last_created")
    actual = query("duplicate_commissions", *columns, commissions=items)
    assert actual == [("L1", 3, 10, timestamps[2], timestamps[0])]


def test_unpaid_bonus_results(query):
    cases = {
        "no_date": {"calculate_date": None},
        "unknown_code": {"result_code": "B9"},
        "other_partner": {"partner_code": "P2", "channel": "WEB"},
        "other_channel": {"channel": "WEB"},
        "not_partner_scheme": {"result_code": "A1"},
    }
    tables = {
        "schemes": [*TABLES["schemes"], {**ACCOUNT, "code": "A1", "cnb_type": 1}],
        "bonus_results": [
            result(99),
            *(result(n, **fields) for n, fields in enumerate(cases.values())),
        ],
    }
    assert query("unpaid_bonus_results", "total_value", "reason", **tables) == [
        *enumerate(cases)
    ]


def test_non_final_bonuses(query):
    calendar = [
        due("B1", result_type="Final"),
        due("B1", FEBRUARY, result_type="INTERIM"),
    ]
    recalculated = result("10.495", calculate_date="2025-04-30")
    results = [
        result(100),
        recalculated,
        result(5, cutoff_date=FEBRUARY, calculate_date=FEBRUARY),
    ]
    assert query(
        "non_final_bonuses", scheme_calendar=calendar, bonus_results=results
    ) == [
        ("P1", "B1", FEBRUARY, 0, 1, 0, 5),
        ("P1", "B1", MARCH, 1, 1, 100, 11),
    ]


def test_agent_adjustment_leak(query):
    agent_amounts = [("A1", 10), ("A1", 10), ("A2", -3), ("", 500)]
    entries = [
        make_entry("BON", amount, agent_code=agent) for agent, amount in agent_amounts
    ]
    entries += [
        make_entry("BON", 1, FEBRUARY),
        make_entry("BON", 1, None, agent_code="A1"),
    ]
    actual = query("agent_adjustment_leak", adjustments=add_row_ids(entries))
    assert actual == [("P1", MARCH, 3, 2, 17, 500)]


def test_unpaid_ledger_lines(query):
    cases = {
        "no_pay_date": make_ledger_line(None, 1, None),
        "no_type": make_ledger_line("", 1),
        "unclassified": make_ledger_line("NEW", 1, type_group="BONUS"),
        "upfront_fee": make_ledger_line("UPF", 1),
        "advance": make_ledger_line("ONI", 1, type_group="advance"),
        "no_bucket": make_ledger_line("BON", 1, tax_nontax="NonTaxable"),
    }
    lines = add_row_ids(
        [
            *cases.values(),
            make_ledger_line("BON", 1),
            make_ledger_line("UPF", 1, agent_code="A1"),
        ]
    )
    actual = query("unpaid_ledger_lines", "id", "reason", ledger_lines=lines)
    assert actual == [*enumerate(cases, 1)]


def test_gl_mapping_gaps(query):
    cases = {
        "bad_flag": {"tax_nontax": "taxable"},
        "bad_group": {"type_group": "BONUS "},
    }
    cases |= {"fine": {}, "no_rate": {"tax_rate": None}}
    mapping = [
        {**GL_MAPPING[0], "type_code": code, **fields} for code, fields in cases.items()
    ]
    lines = [
        *(make_ledger_line(code, 5) for code in [*cases, "missing"]),
        make_ledger_line("missing", 2, None, partner_code="P2"),
    ]
    assert query(
        "gl_mapping_gaps", gl_mapping=mapping, ledger_lines=add_row_ids(lines)
    ) == [
        ("bad_flag", "BANK", "bad_flag", 1, 1, 5, MARCH),
        ("bad_group", "BANK", "bad_group", 1, 1, 5, MARCH),
        ("missing", "BANK", "missing", 2, 2, 7, MARCH),
        ("no_rate", "BANK", "no_rate", 1, 1, 5, MARCH),
    ]


def test_statement_audit(query):
    (valid_statement,) = TABLES["statement_history"]
    history = [
        valid_statement,
        valid_statement,
        {**valid_statement, "pay_date": "2025-03-15"},
    ]
    history += [{**valid_statement, "pay_date": MARCH, "payment_bank_transfer": 830}]
    assert query("statement_audit", statement_history=history) == [
        ("P1", FEBRUARY, 2, 0, 0, False, True),
        ("P1", "2025-03-15", 1, 0, 0, True, False),
        ("P1", MARCH, 1, 1, 30, False, False),
    ]


def test_calendar_mismatches(query):
    tables = {
        "scheme_calendar": [
            due("C1"),
            due("C1", "2025-03-15", partner_code="P2"),
            due("B1", FEBRUARY),
        ],
        "cutoff_calendar": [*TABLES["cutoff_calendar"], make_cutoff(CUTOFF, "P2")],
    }
    assert query("calendar_mismatches", **tables) == [
        ("P1", FEBRUARY, "closes_not_due"),
        ("P1", "2025-03-15", "due_not_closing"),
    ]


def test_periods_to_rerun(query):
    earliest, posted, late, latest = (f"2025-04-0{day} 00:00:00" for day in range(1, 5))
    lines = [make_ledger_line("BON", 1, created_date=ts) for ts in (earliest, posted)]
    tables = {
        "ledger_lines": add_row_ids(
            [*lines, make_ledger_line("BON", 1, agent_code="A1", created_date=latest)]
        ),
        "bonus_results": [result(1, created_date=latest)],
        "commissions": [
            make_commission_item(1, created_date=ts)
            for ts in (posted, late, late, None)
        ],
        "adjustments": add_row_ids(
            [make_entry("BON", 1, FEBRUARY, created_date=latest)]
        ),
        "releases": add_row_ids([make_release(3, 1, created_date=late)]),
    }
    assert query("periods_to_rerun", **tables) == [
        ("P1", MARCH, posted, 1, 2, 0, 1, latest)
    ]


def test_posting_reconciliation(query):
    postings = [
        (1, 5, MARCH),
        (2, 5, MARCH),
        (2, 5, MARCH),
        (3, 6, FEBRUARY),
        (4, 5, FEBRUARY),
        (9, 7, MARCH),
    ]
    tables = {
        "adjustments": add_row_ids([make_entry("BON", 5)] * 4),
        "ledger_lines": add_row_ids(
            make_ledger_line("BON", *args, data_type="ADHOC", ref_id=ref_id)
            for ref_id, *args in postings
        ),
    }
    assert query("posting_reconciliation", **tables) == [
        ("ADHOC", 2, "posted_twice", 5, 2, 10),
        ("ADHOC", 3, "amount_differs", 5, 1, 6),
        ("ADHOC", 4, "date_differs", 5, 1, 5),
        ("ADHOC", 9, "no_source", None, 1, 7),
        ("RELEASE_COMP", 1, "not_posted", 25, 0, None),
    ]


def test_rerun_differences(query):
    stored_postings = [("ONI", 70), ("OTD", -90), ("BON", 8), ("UPF", 900)]
    lines = add_row_ids(
        make_ledger_line(*posting, data_type="ADHOC") for posting in stored_postings
    )
    empty_tables = dict.fromkeys(("bonus_results", "commissions", "holds"), [])
    columns = ("type_code", "status", "difference")
    assert query("rerun_differences", *columns, ledger_lines=lines, **empty_tables) == [
        ("BON", "removed", -8),
        ("DCL", "added", 30),
        ("OTD", "changed", -10),
    ]


# Current rules pay the partner an agent's adjustment (100) and the commission (1005, 50 held) twice.
INVALID_TABLES = {
    "adjustments": [
        *TABLES["adjustments"],
        make_entry("BON", 100, id=9, agent_code="A1"),
    ],
    "scheme_calendar": [due("C1")] * 2,
}


def test_rule_impact(query):
    assert query("rule_impact", **INVALID_TABLES) == [
        ("P1", 2895, 2995, 0, 1840, 1572, 0, -1423)
    ]


def test_correction_impact(query):
    prior_year_statement = {
        **ACCOUNT,
        "pay_date": "2024-12-31",
        "ending_balance": -60,
        "taxable_income_y": 5000,
    }
    actual = query(
        "correction_impact", statement_history=[prior_year_statement], **INVALID_TABLES
    )
    assert [row[2:6] for row in actual] == [
        ("exclude_agent_adjustments", -100, -100, -100),
        ("dedupe_eligibility", -955, -955, -955),
        ("carry_by_channel", 0, 0, 0),
        ("carry_idle_periods", 0, 5000, -60),
        ("reset_on_year_change", 0, -5000, 0),
        ("partner_holds", 0, 0, -368),
    ]


def test_settlement_money_bridge(query):
    history = [{**TABLES["statement_history"][0], "pay_date": "2023-10-31"}] * 2
    tables = {
        "statement_history": history,
        "cutoff_calendar": [make_cutoff("2023-10-31"), make_cutoff(CUTOFF)],
    }
    actual = query("settlement_money_bridge", **tables)
    assert actual == [(MARCH, "BANK", 200, 2890, 950, 1940, 3880, 200, 0)]


def test_restate_transfers(query):
    # February has only the fixed hold of 40, leaving a negative balance that is recovered in March.
    assert query("restate_transfers") == [
        ("P1", FEBRUARY, 0, 800, -800, -800),
        ("P1", MARCH, 1900, 0, 1900, 1100),
    ]


def test_annual_tax_report(query):
    lines = [
        make_ledger_line("BON", 5),
        make_ledger_line("UPF", 25),
        make_ledger_line("BON", -15, "2024-12-31"),
        make_ledger_line("ONI", 9),
    ]
    lines += [
        make_ledger_line("NEW", 70, tax_nontax="Taxable"),
        make_ledger_line("BON", 9, agent_code="A1"),
    ]
    columns = ("tax_year", "tax_rate", "line_count", "taxable_amount", "tax_amount")
    assert query("annual_tax_report", *columns, ledger_lines=add_row_ids(lines)) == [
        (2024, Decimal("0.1"), 1, -15, -2),
        (2025, None, 1, 70, 0),
        (2025, Decimal("0.1"), 2, 30, 4),
    ]


def test_policy_commission_breakdown(query):
    item_args = [
        (1, 2, "00"),
        (20, 1, "12"),
        (-5, 1, "12"),
        (300, 3, "01"),
        (4000, 0, "12"),
    ]
    items = [make_commission_item(*args, policy_no="L1") for args in item_args]
    items += [
        make_commission_item(None, policy_no="L1", pay_date=FEBRUARY),
        make_commission_item(7),
    ]
    assert query("policy_commission_breakdown", commissions=items) == [
        ("P1", "L1", 6, 1, 15, 300, 4000, -5, FEBRUARY, MARCH)
    ]


def test_year_to_date_income(query):
    pay_dates = ["2024-01-15", "2024-01-31", "2024-02-29", "2025-02-28"]
    lines = add_row_ids(
        make_ledger_line("BON", 10**n, pay_date) for n, pay_date in enumerate(pay_dates)
    )
    columns = ("calendar_income_y", "taxable_income_y", "difference")
    assert query("year_to_date_income", *columns, ledger_lines=lines) == [
        (1, 1, 0),
        (11, 10, -1),
        (111, 110, -1),
        (1000, 1110, 110),
    ]


def test_partner_hold_balances(query):
    tables = {
        "holds": add_row_ids(
            [make_hold("01", None, "01", 20, start_date="2024-12-01")]
        ),
        "ledger_lines": add_row_ids(
            [
                make_ledger_line("BON", 100, "2024-12-31"),
                make_ledger_line("BON", 53, FEBRUARY),
            ]
        ),
        "releases": add_row_ids(
            [make_release(1, 5, FEBRUARY), make_release(1, 40), make_release(7, 999)]
        ),
    }
    assert [row[2:] for row in query("partner_hold_balances", **tables)] == [
        ("2024-12-31", 20, 0, 20),
        (FEBRUARY, 11, 5, 26),
        (MARCH, 0, 40, -14),
    ]


def test_repair_impact(query):
    # The codes are mistyped on purpose.
    raw_rows = [
        (100, "P1", "BANK"),
        (20, " p1", "BANK"),
        (3, "P1", "bank"),
        (4000, "P404", "BANK"),
    ]
    defaults = {"cutoff_date": CUTOFF, "type_code": "BON"}
    entries = [
        defaults | dict(zip(("amount", "partner_code", "channel"), row))
        for row in raw_rows
    ]
    empty_table_names = (
        "bonus_results",
        "commissions",
        "holds",
        "releases",
        "statement_history",
    )
    tables = dict.fromkeys(empty_table_names, ()) | {
        "adjustments": add_row_ids(entries)
    }
    columns = (
        "partner_code",
        "current_transfer",
        "corrected_transfer",
        "transfer_change",
    )
    assert query("repair_impact", *columns, **tables) == [
        (" p1", 20, 0, -20),
        ("P1", 100, 123, 23),
        ("P404", 4000, 0, -4000),
    ]


def test_hold_competition(query):
    def make_component_hold(component, start_date, **overrides):
        return make_hold("02", component, "02", 5, start_date=start_date, **overrides)

    holds = [
        make_component_hold("BON", "2025-01-01", end_date="2025-01-10"),
        make_component_hold("BON", "2025-01-10", release_date="2025-02-01"),
        make_component_hold("BON", "2025-02-01"),
        make_component_hold("BON", "2024-12-01"),
        make_component_hold("BON", "2025-01-05", end_date="2025-01-04"),
        make_component_hold("UPF", "2025-01-01"),
    ]
    actual = query(
        "hold_competition", "hold_id", "competitor_count", holds=add_row_ids(holds)
    )
    assert actual == [(1, 2), (2, 2), (3, 1), (4, 3)]

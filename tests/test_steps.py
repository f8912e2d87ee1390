"""Boundary-case tests for individual transformation steps."""

from decimal import Decimal

import pytest

from paytally import partner_list
from paytally.operators import earnings, holds, ledger, statements
from paytally.operators.scope import (
    apply_scope,
    filter_out_of_scope,
    parse_partner_scope,
)
from tests.support import to_multiset, create_df, create_inputs, values
from tests.worked_example import (
    ACCOUNT,
    CUTOFF,
    GL_MAPPING,
    TABLES,
    make_entry,
    make_hold,
    add_row_ids,
)


def make_ledger_line(type_code, amount, **overrides):
    return {
        **ACCOUNT,
        "pay_date": CUTOFF,
        "type_code": type_code,
        "amount": amount,
        **overrides,
    }


def classify_ledger_lines(spark, *lines):
    inputs = create_inputs(
        spark, gl_mapping=GL_MAPPING, ledger_lines=add_row_ids(lines)
    )
    return ledger.build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping)


@pytest.mark.parametrize(
    ("text", "scope"),
    [
        (None, None),
        ("", None),
        (",", set()),
        (" ", set()),
        (" A,,b ,A,\tC", {"A", "b", "\tC"}),
    ],
)
def test_partner_list_parsing(text, scope):
    assert partner_list(text) == scope


@pytest.mark.parametrize("text", [" A,,B ,A, C", " , "])
def test_dataframe_scope_selects_same_rows_as_partner_list(spark, text):
    df = create_df(
        spark,
        {"partner_code": "string"},
        *zip(["A", "A", "a", "B ", "B", "C", "D", None])
    )
    expected_codes = ["A", "A", "B", "C"] if "A" in text else []
    scope_df = parse_partner_scope(
        create_df(spark, {"request": "string"}, (text,), (None,)), "request"
    )
    for scope in (partner_list(text), scope_df):
        assert values(apply_scope(df, scope), "partner_code") == expected_codes
        assert to_multiset(apply_scope(df, scope)) + to_multiset(
            filter_out_of_scope(df, scope)
        ) == to_multiset(df)


def test_bonuses_are_rounded_twice_and_away_from_zero(spark):
    (result,) = TABLES["bonus_results"]
    results = [
        {**result, "result_value": value}
        for value in ("10.495", "10.494", "-2.5", None)
    ]
    inputs = create_inputs(spark, bonus_results=results, schemes=TABLES["schemes"])
    lines_df = earnings.bonus_lines(inputs.bonus_results, inputs.schemes)
    assert values(lines_df, "amount") == [None, -3, 10, 11]


def test_active_holds_are_filtered_by_date_and_agent(spark):
    cases = {
        "starts today": ({"start_date": CUTOFF}, True),
        "starts tomorrow": ({"start_date": "2025-04-01"}, False),
        "never starts": ({"start_date": None}, False),
        "ends today": ({"end_date": CUTOFF}, True),
        "ended yesterday": ({"end_date": "2025-03-30"}, False),
        "released today": ({"release_date": CUTOFF, "end_date": "2099-12-31"}, False),
        "released after its end": (
            {"end_date": "2025-02-01", "release_date": "2025-04-01"},
            True,
        ),
        "on an agent": ({"agent_code": "A1"}, False),
        "on no agent": ({"agent_code": ""}, True),
    }
    rows = add_row_ids(
        make_hold("02", name, "01", 5, **overrides)
        for name, (overrides, _) in cases.items()
    )
    active_df = holds.active_holds(
        create_inputs(spark, holds=rows).holds, ["02"], [CUTOFF]
    )
    assert values(active_df, "type_code") == sorted(
        name for name, (_, is_active) in cases.items() if is_active
    )


def test_hold_amounts(spark):
    inputs = create_inputs(
        spark,
        adjustments=add_row_ids(
            [make_entry("BON", 505), make_entry("OTD", -100), make_entry("ALW", "0.01")]
        ),
        holds=add_row_ids(
            [
                make_hold("02", "BON", "01", 10),
                make_hold("02", "BON", None, 10),
                make_hold("02", "BON", "02", "9000.005"),
                make_hold("02", "BON", "01", None),
                make_hold("02", "OTD", "01", 10),
                make_hold("02", "UPF", "01", None),
                make_hold("02", "ALW", "01", "4999.9999"),
            ]
        ),
    )
    base_df = holds.hold_base(earnings.adjustment_lines(inputs.adjustments))
    lines_df = holds.component_hold_lines(inputs.holds, base_df, [CUTOFF])
    amounts = [amount for _, amount in values(lines_df, "ref_id", "amount")]
    assert amounts == [-51, -51, Decimal("-9000.01"), None, 0, 0, 0]


def test_line_tax(spark):
    lines_df = classify_ledger_lines(
        spark,
        make_ledger_line("BON", 1005),
        make_ledger_line("BON", -1005, tax_rate=50),
        make_ledger_line("BON", None),
        make_ledger_line("ONI", 1000, tax_rate=10),
        make_ledger_line("UNMAPPED", 1000, tax_nontax="Taxable"),
        make_ledger_line("UNMAPPED", 1000),
    )
    assert [row[1:] for row in values(lines_df, "id", "tax_rate", "tax_amount")] == [
        (Decimal("0.1"), 101),
        (Decimal("0.5"), -503),
        (Decimal("0.1"), None),
        (Decimal("0.1"), 0),
        (None, None),
        (None, 0),
    ]


def test_reclassification_does_not_rescale_tax_rate(spark):
    classified_df = classify_ledger_lines(
        spark,
        make_ledger_line("BON", 1000),
        make_ledger_line("ALW", 1000, tax_rate=20, type_group="WON"),
    )
    reclassified_df = ledger.classify_lines(
        classified_df, create_inputs(spark, gl_mapping=GL_MAPPING).gl_mapping
    )
    assert to_multiset(
        ledger.line_tax(reclassified_df).select(classified_df.columns)
    ) == to_multiset(classified_df)


def test_period_totals_with_null_unmapped_and_large_values(spark):
    max_amount = Decimal("9999999999999999.99")
    lines_df = classify_ledger_lines(
        spark,
        make_ledger_line("BON", None, partner_code="only null"),
        make_ledger_line("BON", None, partner_code="null and other"),
        make_ledger_line("ALW", 3, partner_code="null and other"),
        make_ledger_line("UNMAPPED", 5, partner_code="unmapped"),
        make_ledger_line(None, 5, partner_code="untyped"),
        make_ledger_line("BON", max_amount, partner_code="very large"),
    )
    totals_df = statements.period_totals(statements.bucket_lines(lines_df))
    assert values(totals_df, "partner_code", "bonus", "taxable_income_m") == [
        ("null and other", 0, 3),
        ("only null", None, 0),
        ("unmapped", 0, 0),
        ("very large", max_amount, max_amount),
    ]

"""Check that multi-period settlement matches sequential settlement under any rules."""

import random
from collections import Counter
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paytally import Rules, Run
from paytally.functions.money import MONEY
from paytally.functions.windows import window_by_date
from paytally.operators.balances import add_running_balances
from paytally.plans.settlement import preview_statements
from tests.support import to_multiset, create_df, create_inputs, values
from tests.worked_example import (
    GL_MAPPING,
    make_cutoff,
    make_entry,
    make_hold,
    add_row_ids,
)

HISTORY_DATES = ["2023-09-30", "2023-10-31"]
REPLAY_DATES = [
    "2023-11-30",
    "2024-01-15",
    "2024-01-31",
    "2024-06-30",
    "2024-12-31",
    "2025-02-28",
]
CHANNELS = [
    ("BANK", "Banks"),
    ("BANK", "Bank branches"),
    ("WEB", "Online"),
    (None, None),
]
AMOUNT_COLUMNS = (
    "ending_balance",
    "payment_bank_transfer",
    "hold_payment_y",
    "taxable_income_y",
)
HOLD_AMOUNT_PER_PERIOD = 30

CARRY_RULES = [
    Rules(
        partner_holds=holds,
        carry_by_channel=by_channel,
        carry_idle_periods=idle,
        reset_on_year_change=by_year,
    )
    for holds, by_channel, idle, by_year in product([False, True], repeat=4)
    if by_channel or not holds
]


def generate_partner_data(code, rng):
    """Generate a calendar with gaps, history with duplicate keys, and on- and off-calendar entries."""
    history = [
        {"partner_code": code, "channel": channel, "pay_date": day}
        | {name: rng.randint(-50, 150) for name in AMOUNT_COLUMNS}
        for day, (channel, _) in product([*HISTORY_DATES, REPLAY_DATES[0]], CHANNELS)
        if rng.random() < 0.35
    ]
    entries = [
        make_entry(
            type_code,
            rng.randint(-200, 200),
            day,
            partner_code=code,
            channel=channel,
            channel_name=name,
        )
        for day, (channel, name), type_code in product(
            REPLAY_DATES, CHANNELS, ["BON", "ONI"]
        )
        if rng.random() < 0.25
    ]
    return (
        [day for day in HISTORY_DATES + REPLAY_DATES if rng.random() < 0.75],
        history,
        entries,
    )


def get_prior_statements(rules, statements, calendar, channel, day):
    candidates = [row for row in statements if row["pay_date"] < day]
    if rules.carry_by_channel:
        candidates = [
            row for row in candidates if channel and row["channel"] == channel
        ]
    days = (
        [row["pay_date"] for row in candidates]
        if rules.carry_idle_periods
        else calendar
    )
    prior_date = max((cutoff for cutoff in days if cutoff < day), default=None)
    return [row for row in candidates if row["pay_date"] == prior_date]


def compute_next_statement(rules, prior, lines, channel, day):
    balance, transfer, held, income = (
        max((p[name] for p in prior), default=0) for name in AMOUNT_COLUMNS
    )
    year_changed = any(row["pay_date"][:4] != day[:4] for row in prior)
    reset_ytd = year_changed if rules.reset_on_year_change else day[5:7] == "01"
    if reset_ytd:
        income = 0
    if rules.partner_holds and channel == "BANK":
        held += HOLD_AMOUNT_PER_PERIOD
    if channel is None:
        # Null-channel lines have no general-ledger class: they produce a statement but pay nothing.
        lines = []
    fanout = 1 if rules.carry_by_channel else max(len(prior), 1)
    balance += fanout * sum(line["amount"] for line in lines) - transfer
    income += fanout * sum(
        line["amount"] for line in lines if line["type_code"] == "BON"
    )
    amounts = (balance, max(balance - held, 0), held, income)
    return {"channel": channel, "pay_date": day, **dict(zip(AMOUNT_COLUMNS, amounts))}


def settle_periods_sequentially(rules, calendar, history, entries):
    stored = [row for row in history if row["pay_date"] < REPLAY_DATES[0]]
    computed = []
    groups = {}
    for line in entries:
        channel_name = None if rules.carry_by_channel else line["channel_name"]
        groups.setdefault(
            (line["cutoff_date"], line["channel"], channel_name), []
        ).append(line)
    for (day, channel, _), lines in groups.items():
        prior = get_prior_statements(rules, stored + computed, calendar, channel, day)
        computed.append(compute_next_statement(rules, prior, lines, channel, day))
    return computed


@pytest.mark.parametrize("rules", CARRY_RULES)
def test_multi_period_run_matches_sequential_settlement(spark, rules):
    rng = random.Random(7)
    partners = {f"P{i}": generate_partner_data(f"P{i}", rng) for i in range(150)}
    recurring_hold = make_hold(
        "01", None, "02", HOLD_AMOUNT_PER_PERIOD, start_date=REPLAY_DATES[0]
    )
    inputs = create_inputs(
        spark,
        gl_mapping=GL_MAPPING,
        partners=[{"partner_code": code} for code in partners],
        holds=add_row_ids(
            {**recurring_hold, "partner_code": code} for code in partners
        ),
        cutoff_calendar=[
            make_cutoff(day, p) for p, (days, _, _) in partners.items() for day in days
        ],
        statement_history=[
            row for _, history, _ in partners.values() for row in history
        ],
        adjustments=add_row_ids(
            row for _, _, entries in partners.values() for row in entries
        ),
    )
    result = preview_statements(
        inputs, Run(tuple(map(date.fromisoformat, REPLAY_DATES)), rules=rules)
    )
    assert to_multiset(
        result.select("partner_code", "channel", "pay_date", *AMOUNT_COLUMNS)
    ) == Counter(
        (code, *statement.values())
        for code, partner_data in partners.items()
        for statement in settle_periods_sequentially(rules, *partner_data)
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-999, 999), st.integers(-99, 500)),
        min_size=1,
        max_size=25,
    )
)
def test_running_balances_follow_the_recurrence(spark, periods):
    rows, expected, carried_balance = [], [], 0
    for period, (net_change, held) in enumerate(periods):
        balance = carried_balance + net_change
        transfer = max(balance - held, 0)
        carried_balance = balance - transfer
        rows.append(("P1", period, net_change, held))
        expected.append((period, balance, transfer))
    columns = {
        "partner_code": "string",
        "pay_date": "int",
        "moved": MONEY,
        "held": MONEY,
    }
    result = add_running_balances(
        create_df(spark, columns, *rows),
        window_by_date("partner_code"),
        F.col("moved"),
        F.col("held"),
    )
    assert (
        values(result, "pay_date", "ending_balance", "payment_bank_transfer")
        == expected
    )

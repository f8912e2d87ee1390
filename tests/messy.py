"""Generate synthetic input tables with frequent data quality issues.

Values are sampled from small pools to produce duplicate keys, key collisions and dates on
business rule boundaries. Any column except an ID or lookup key can be null, and strings can
also be empty.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from paytally.functions.classes import BUCKETS
from paytally.sources.schemas import ENTRY_DETAIL_COLUMNS, INPUT_SCHEMAS

_KNOWN_PARTNERS = ["P0000000", "P0000003", "P0000007", "P0000009", "Ｐ全角", "😀"]
_PARTNERS = [
    *_KNOWN_PARTNERS,
    *_KNOWN_PARTNERS[:1] * 2,
    "p0000003",
    " P0000007",
    "GHOST",
]
_CHANNELS = ["BANK"] * 6 + ["WEB"] * 3 + ["bank"]
_CUTOFFS = [
    "2023-10-31",
    "2023-11-30",
    "2024-02-29",
    "2024-10-02",
    "2024-12-31",
    "2025-01-15",
    "2025-01-31",
    "2025-02-28",
    "2025-03-15",
    "2025-03-31",
    "2025-04-30",
]
_DATES = [
    *_CUTOFFS,
    "2025-01-15",
    "2025-03-31",
    "2025-03-31",
    "2024-03-31",
    "2025-03-30",
]
_COMMISSION_TYPES = ["SG_COM", "FY_COM", "RY_COM"]
_TYPES = [*_COMMISSION_TYPES * 3, *BUCKETS, "advance", "UNMAPPED"]
_AMOUNTS = [
    "0",
    "0.01",
    "5",
    "-5",
    "100",
    "100",
    "-100",
    "250.55",
    "-999.99",
    "25000",
    "-70000.5",
]
_TIMES = [
    datetime(2025, 3, 28) + timedelta(hours=hours, microseconds=micros)
    for hours in (-2000, -72, 0, 1, 71, 72, 96, 144, 500)
    for micros in (0, 1)
]

_VALUE_POOLS: dict[str, Sequence[object]] = {
    **dict.fromkeys(
        ENTRY_DETAIL_COLUMNS, ["x", " Padded ", 'hoàn tiền "đi lại"\n👍', "café"]
    ),
    **dict.fromkeys(
        ["code", "cnb_code", "result_code"], ["S1", "S2", "S3", "S4", "S5", "s1"]
    ),
    **dict.fromkeys(
        ["cutoff_date", "calculate_date", "pay_date", "start_date"], _DATES
    ),
    **dict.fromkeys(
        ["end_date", "release_date"], [*_DATES, *[None] * 12, "2099-12-31"]
    ),
    **dict.fromkeys(
        ["amount", "com_amount", "taxable_income_y", "ending_balance"], _AMOUNTS
    ),
    **dict.fromkeys(
        ["tax_y", "payment_bank_transfer", "hold_payment_y"], ["0", "0", "100", "-5"]
    ),
    **dict.fromkeys(["type_code", "bonus_type"], _TYPES),
    **dict.fromkeys(["ref_id", "hold_ref_id"], range(-5, 60)),
    "partner_code": _PARTNERS,
    "partner_name": [None, None, "Former & Co"],
    "bonus_code": [None, "S1"],
    "agent_code": [*[None] * 10, "A1", "A2"],
    "channel": _CHANNELS,
    "channel_name": ["Banks", "Banks", "banks ", "Ｚ", "😀"],
    "cnb_type": [2, 2, 2, 1],
    "result_type": ["FINAL", "final", "FINAL ", "INTERIM"],
    "cutoff_type": [*["CNB_CUTOFF"] * 6, "cnb_cutoff", "OTHER"],
    "result_value": ["10.495", "10.494", "-2.5", "0", "1200.5", "-0.495"],
    "frequency": ["00", "0", "04", "12", "12"],
    "component_year": [0, 1, 1, 2],
    "policy_no": ["L1", "L1", "L2", "l1", "L3"],
    "type_group": [*[None] * 8, "bonus", "BONUS ", "Other_Deduction", "ADVANCE"],
    "tax_nontax": [*[None] * 8, "Taxable", "NonTaxable", "taxable"],
    "tax_rate": [*[None] * 6, "8.3333", "0", "50"],
    "holding_type": ["01", "01", "02", "02", "02", "03"],
    "value_type": ["01", "01", "02", "2"],
    "hold_value": ["10", "50", "33.3333", "100", "0.005", "-20"],
    "data_type": [
        "SYSTEM",
        "SYSTEM",
        "ADHOC",
        "HOLD_COMP",
        "RELEASE_COMP",
        "HOLD_PARTNER",
    ],
    "created_by": ["batch", "clerk"],
    "created_date": _TIMES,
}
_TABLE_VALUE_POOLS = {
    "adjustments": {"policy_no": ["L1", "L1, L2,L1", " ,, ", "l1,\tL2", "L9 ,L3"]},
    "bonus_results": {"result_code": [*_VALUE_POOLS["code"], "S9"]},
    "cutoff_calendar": {"cutoff_date": _CUTOFFS},
}
_ROW_COUNTS = {
    "schemes": 60,
    "scheme_calendar": 400,
    "cutoff_calendar": 130,
    "bonus_results": 300,
    "commissions": 500,
    "adjustments": 250,
    "holds": 70,
    "releases": 120,
    "statement_history": 120,
    "ledger_lines": 700,
}


def _generate_gl_mapping(rng: random.Random) -> list[dict]:
    classifications = {
        **dict.fromkeys(_COMMISSION_TYPES, ("COMMISSION", "Taxable")),
        **BUCKETS,
        "advance": ("ADVANCE", "NonTaxable"),
    }
    return [
        {
            "type_code": code,
            "channel": channel,
            "type_name": f"{code} in {channel}",
            "type_group": rng.choice([*[group] * 12, group.title(), f"{group} ", None]),
            "type_group_name": group.title(),
            "tax_nontax": rng.choice([*[tax_flag] * 12, tax_flag.lower(), ""]),
            "tax_rate": rng.choice(["10", "10", "7.5", None]),
            "contract_type": "CORPORATE",
            "kpi_type": rng.choice(["SALES", ""]),
        }
        for code, (group, tax_flag) in classifications.items()
        for channel in ("BANK", "WEB")
    ]


def _table(name: str, rng: random.Random) -> list[dict]:
    pools = {**_VALUE_POOLS, **_TABLE_VALUE_POOLS.get(name, {})}

    def sample_value(column: str, dtype: str) -> object:
        if rng.random() < 0.06:
            return rng.choice([None, ""]) if dtype == "string" else None
        return rng.choice(pools[column])

    columns = {
        column: dtype for column, dtype in INPUT_SCHEMAS[name].items() if column != "id"
    }
    rows = [
        {column: sample_value(column, dtype) for column, dtype in columns.items()}
        for _ in range(_ROW_COUNTS[name])
    ]
    for row in rng.choices(rows, k=len(rows) // 5):
        overrides = (
            {"created_date": rng.choice(_TIMES)} if "created_date" in row else {}
        )
        rows.append({**row, **overrides})
    rng.shuffle(rows)
    if "id" in INPUT_SCHEMAS[name]:
        rows = [{**row, "id": row_id} for row_id, row in enumerate(rows, start=-3)]
    return rows


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the given seed."""
    rng = random.Random(seed)
    partner_names = ['Đại lý "Một", Ltd', "Twin", "Twin", None, "", " Padded "]
    return {
        "partners": [
            {"partner_code": code, "partner_name": n}
            for code, n in zip(_KNOWN_PARTNERS, partner_names)
        ],
        "gl_mapping": _generate_gl_mapping(rng),
        **{name: _table(name, rng) for name in _ROW_COUNTS},
    }

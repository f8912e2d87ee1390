"""Test data for one synthetic partner, covering every feed and small enough to verify by hand."""

from datetime import date

CUTOFF = date(2025, 3, 31)
PREVIOUS_CUTOFF = date(2025, 2, 28)

ACCOUNT = {"partner_code": "P1", "channel": "BANK"}
NAMED_ACCOUNT = {**ACCOUNT, "channel_name": "Banks"}

GL_MAPPING = [
    {
        "type_code": code,
        "channel": channel,
        "type_name": f"{code} name",
        "type_group": group,
        "tax_nontax": tax_status,
        "tax_rate": rate,
    }
    for code, group, tax_status, rate in [
        ("SG_COM", "COMMISSION", "Taxable", 10),
        ("FY_COM", "COMMISSION", "Taxable", 10),
        ("RY_COM", "COMMISSION", "Taxable", 10),
        ("BON", "Bonus", "Taxable", 10),
        ("ALW", "ALLOWANCE", "Taxable", 5),
        ("UPF", "UPFRONT_FEE", "Taxable", 10),
        ("OTD", "OTHER_DEDUCTION", "Taxable", 10),
        ("ONI", "OTHER_INCOME", "NonTaxable", 0),
        ("DCL", "DEBT_CLEARANCE", "NonTaxable", 0),
    ]
    for channel in ("BANK", "WEB")
]


def add_row_ids(rows):
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_entry(type_code, amount, cutoff_day=CUTOFF, **overrides):
    return {
        **NAMED_ACCOUNT,
        "cutoff_date": cutoff_day,
        "type_code": type_code,
        "amount": amount,
        **overrides,
    }


def make_commission_item(amount, year=1, frequency="12", **overrides):
    dates = {"cutoff_date": CUTOFF, "pay_date": CUTOFF}
    commission_fields = {
        "com_amount": amount,
        "component_year": year,
        "frequency": frequency,
    }
    return {**ACCOUNT, **dates, **commission_fields, **overrides}


def make_hold(kind, type_code, value_type, value, **overrides):
    hold_fields = {"holding_type": kind, "value_type": value_type, "hold_value": value}
    return {
        **NAMED_ACCOUNT,
        **hold_fields,
        "type_code": type_code,
        "start_date": "2025-01-01",
        **overrides,
    }


def make_cutoff(cutoff_day, partner_code="P1"):
    return {
        "partner_code": partner_code,
        "cutoff_type": "CNB_CUTOFF",
        "cutoff_date": cutoff_day,
    }


TABLES = {
    "partners": [{"partner_code": "P1", "partner_name": "First Partner"}],
    "gl_mapping": GL_MAPPING,
    "schemes": [
        {**NAMED_ACCOUNT, "code": "B1", "bonus_type": "BON", "cnb_type": 2},
        {**NAMED_ACCOUNT, "code": "C1", "bonus_type": "FY_COM", "cnb_type": 2},
    ],
    "scheme_calendar": [{**ACCOUNT, "cnb_code": "C1", "cutoff_date": CUTOFF}],
    "cutoff_calendar": [make_cutoff(PREVIOUS_CUTOFF), make_cutoff(CUTOFF)],
    "bonus_results": [
        {
            **ACCOUNT,
            "result_code": "B1",
            "calculate_date": CUTOFF,
            "result_value": "1000.495",
        }
    ],
    "commissions": [
        make_commission_item(300, frequency="00"),
        make_commission_item(400),
        make_commission_item(105),
        make_commission_item(200, 2),
        make_commission_item(50, None),
    ],
    "adjustments": add_row_ids(
        [
            make_entry("OTD", -100),
            make_entry("ONI", 70),
            make_entry("UPF", 900),
            make_entry("DCL", 30),
        ]
    ),
    "holds": add_row_ids(
        [
            make_hold("02", "FY_COM", "01", 10),
            make_hold("02", "ALW", "02", 40),
            make_hold("02", "RY_COM", "01", 50, release_date=CUTOFF),
            make_hold("01", None, "01", 20),
        ]
    ),
    "releases": [
        {
            **NAMED_ACCOUNT,
            "id": 1,
            "hold_ref_id": 3,
            "cutoff_date": CUTOFF,
            "amount": 25,
        }
    ],
    "statement_history": [
        {
            **ACCOUNT,
            "pay_date": PREVIOUS_CUTOFF,
            "ending_balance": 1000,
            "payment_bank_transfer": 800,
            "hold_payment_y": 200,
            "taxable_income_y": 5000,
        }
    ],
}

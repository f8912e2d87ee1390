"""Fixed schemas for the input tables and the two settlement output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from paytally.functions.classes import BUCKETS
from paytally.functions.money import FRACTION, MONEY, PERCENT, RAW_VALUE

# Ordered mapping of column name to SQL type.
Columns = Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """An output table definition, partitioned by its ``partition`` column."""

    name: str
    columns: Columns = field(compare=False)
    partition: str


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the given SQL type."""
    return dict.fromkeys(names, dtype)


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    existing_columns = set(df.columns)
    cast_exprs = (
        f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    return df.selectExpr(*cast_exprs)


# Columns copied from a manual entry to its ledger line: accounting segments, documents and note.
ENTRY_DETAIL_COLUMNS = (
    *(f"l{segment}" for segment in range(1, 11)),
    "rfa_no",
    "memo_no",
    "memo_name",
    "scheme_no",
    "epayment_no",
    "note",
)

INPUT_SCHEMAS: dict[str, Columns] = {
    "partners": columns_of_type("string", "partner_code", "partner_name"),
    "gl_mapping": {
        **columns_of_type(
            "string",
            "type_code",
            "channel",
            "type_name",
            "type_group",
            "type_group_name",
        ),
        "tax_nontax": "string",
        "tax_rate": PERCENT,
        **columns_of_type("string", "contract_type", "kpi_type"),
    },
    "schemes": {
        **columns_of_type(
            "string", "code", "channel", "channel_name", "partner_code", "bonus_type"
        ),
        "cnb_type": "int",
    },
    "scheme_calendar": {
        **columns_of_type("string", "cnb_code", "partner_code", "channel"),
        "cutoff_date": "date",
        "result_type": "string",
    },
    "cutoff_calendar": {
        "partner_code": "string",
        "cutoff_type": "string",
        "cutoff_date": "date",
    },
    "bonus_results": {
        **columns_of_type("string", "result_code", "channel", "partner_code"),
        **columns_of_type("date", "cutoff_date", "calculate_date"),
        "result_value": RAW_VALUE,
        "created_date": "timestamp_ntz",
    },
    "commissions": {
        **columns_of_type("string", "partner_code", "channel"),
        **columns_of_type("date", "cutoff_date", "pay_date"),
        "frequency": "string",
        "component_year": "int",
        "com_amount": MONEY,
        "policy_no": "string",
        "created_date": "timestamp_ntz",
    },
    "adjustments": {
        "id": "bigint",
        "cutoff_date": "date",
        **columns_of_type(
            "string", "channel", "channel_name", "partner_code", "agent_code"
        ),
        **columns_of_type("string", "type_code", "type_group"),
        "amount": MONEY,
        **columns_of_type("string", *ENTRY_DETAIL_COLUMNS, "policy_no"),
        "created_date": "timestamp_ntz",
    },
    "holds": {
        "id": "bigint",
        **columns_of_type(
            "string", "channel", "channel_name", "partner_code", "agent_code"
        ),
        **columns_of_type("string", "type_code", "holding_type", "value_type"),
        "hold_value": RAW_VALUE,
        **columns_of_type("date", "start_date", "end_date", "release_date"),
        "created_date": "timestamp_ntz",
    },
    "releases": {
        **columns_of_type("bigint", "id", "hold_ref_id"),
        "cutoff_date": "date",
        **columns_of_type("string", "channel", "channel_name", "partner_code"),
        "amount": MONEY,
        "created_date": "timestamp_ntz",
    },
    "statement_history": {
        "pay_date": "date",
        **columns_of_type("string", "partner_code", "channel"),
        **columns_of_type(MONEY, "taxable_income_y", "tax_y", "ending_balance"),
        **columns_of_type(MONEY, "payment_bank_transfer", "hold_payment_y"),
    },
    "ledger_lines": {
        "id": "bigint",
        **columns_of_type("date", "cutoff_date", "calculate_date", "pay_date"),
        **columns_of_type(
            "string",
            "channel",
            "channel_name",
            "partner_code",
            "partner_name",
            "agent_code",
        ),
        **columns_of_type(
            "string", "type_code", "type_group", "bonus_code", "tax_nontax"
        ),
        "tax_rate": PERCENT,
        "amount": MONEY,
        "data_type": "string",
        "ref_id": "bigint",
        "created_by": "string",
        "created_date": "timestamp_ntz",
    },
}

# For each of the four monetary feeds: the payment cutoff date column and the amount column.
FEED_DATE_COLUMNS = {
    "bonus_results": "calculate_date",
    "commissions": "pay_date",
    "adjustments": "cutoff_date",
    "releases": "cutoff_date",
}
FEED_VALUE_COLUMNS = {
    "bonus_results": "result_value",
    "commissions": "com_amount",
    "adjustments": "amount",
    "releases": "amount",
}

# Deduplication key for the commission feed, which has no ID. Matching rows are redeliveries.
COMMISSION_ITEM_KEY = (
    "policy_no",
    "partner_code",
    "channel",
    "cutoff_date",
    "pay_date",
    "frequency",
    "component_year",
    "com_amount",
)

ACCOUNT_KEY = ("partner_code", "channel")

# Only lines migrated from a legacy system have an ``id``.
LEDGER = Table(
    "ledger",
    {
        "id": "bigint",
        **columns_of_type("date", "pay_date", "cutoff_date", "calculate_date"),
        **columns_of_type(
            "string", "partner_code", "channel", "channel_name", "partner_name"
        ),
        **columns_of_type(
            "string",
            "agent_code",
            "contract_type",
            "type_code",
            "type_name",
            "type_desc",
        ),
        **columns_of_type(
            "string",
            "type_group",
            "type_group_name",
            "kpi_type",
            "bonus_code",
            "tax_nontax",
        ),
        "amount": MONEY,
        "tax_rate": FRACTION,
        "tax_amount": MONEY,
        "percentage": FRACTION,
        **columns_of_type("string", *ENTRY_DETAIL_COLUMNS, "policy_no", "data_type"),
        "ref_id": "bigint",
        "created_by": "string",
        "created_date": "timestamp_ntz",
    },
    partition="pay_date",
)

# Statement columns that other processes may populate. A partner settlement leaves them null.
RESERVED_COLUMNS = {
    **columns_of_type(
        MONEY, "cash_advance", "bank_return", "tax_hold_y", "tax_hold_return"
    ),
    **columns_of_type("string", "agent_code", "contract_type"),
}

# Columns ending in _m are period amounts; those ending in _y are running totals.
STATEMENTS = Table(
    "statements",
    {
        **columns_of_type("date", "cutoff_date", "pay_date"),
        **columns_of_type(
            "string", "partner_code", "channel", "channel_name", "partner_name"
        ),
        **columns_of_type(MONEY, "balance_forward", "paid", *BUCKETS),
        **columns_of_type(
            MONEY, "taxable_income_m", "taxable_income_y", "tax_m", "tax_y"
        ),
        **columns_of_type(MONEY, "income_after_tax", "net_income", "ending_balance"),
        **columns_of_type(MONEY, "hold_payment_m", "release_payment", "hold_payment_y"),
        **columns_of_type(MONEY, "payment_bank_transfer", "debt_m"),
        **RESERVED_COLUMNS,
        "created_by": "string",
        "created_date": "timestamp_ntz",
    },
    partition="pay_date",
)

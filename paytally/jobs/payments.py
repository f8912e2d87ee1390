"""Build a numbered batch of bank transfers from a cutoff's statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import MONEY, sum_or_zero
from paytally.operators.ordering import add_row_numbers
from paytally.sources.books import Books
from paytally.sources.schemas import Table
from paytally.sources.scratch import materialize

_TRANSFER_SCHEMA = {
    "partner_code": "string",
    "partner_name": "string",
    "statement_count": "bigint",
    "amount": MONEY,
}
PAYMENTS = Table(
    "payments",
    {
        "pay_date": "date",
        "payment_no": "bigint",
        **_TRANSFER_SCHEMA,
        "batch_total": MONEY,
    },
    "pay_date",
)
PAYMENT_CONTROLS = Table(
    "payment_controls",
    {"pay_date": "date", "payment_count": "bigint", "batch_total": MONEY},
    "pay_date",
)
UNKNOWN_PAYEES = Table(
    "unknown_payees", {"pay_date": "date", **_TRANSFER_SCHEMA}, "pay_date"
)


def compute_partner_transfers(statements: DataFrame, partners: DataFrame) -> DataFrame:
    """Sum the positive transfers per partner and flag whether the partner is ``registered``.

    A debt in one channel is not netted against a transfer in another.
    """
    amounts = (
        statements.filter(F.col("payment_bank_transfer") > 0)
        .groupBy("partner_code")
        .agg(
            F.count("*").alias("statement_count"),
            sum_or_zero("payment_bank_transfer").alias("amount"),
        )
    )
    registered_partners = partners.withColumn("registered", F.lit(True))
    return amounts.join(registered_partners, "partner_code", "left").fillna(
        {"registered": False}
    )


def post_payments(
    statements: DataFrame, partners: DataFrame, cutoff: date, books: Books
) -> None:
    """Publish the cutoff's payments, their control totals, and the transfers to unknown payees."""
    transfers_due = compute_partner_transfers(
        statements.filter(F.col("pay_date") == cutoff), partners
    )
    transfers = materialize(transfers_due)
    payments = add_row_numbers(
        transfers.filter("registered"), "payment_no", "partner_code"
    )
    control_totals = payments.agg(
        F.count("*").alias("payment_count"), sum_or_zero("amount").alias("batch_total")
    )
    tables = {
        PAYMENTS: payments.withColumn(
            "batch_total", control_totals.select("batch_total").scalar()
        ),
        PAYMENT_CONTROLS: control_totals,
        UNKNOWN_PAYEES: transfers.filter("NOT registered"),
    }
    dated_tables = {
        table: df.withColumn("pay_date", F.lit(cutoff)) for table, df in tables.items()
    }
    with books.publication() as transaction:
        for table in tables:
            transaction.clear(table, [cutoff])
        transaction.add_all(dated_tables, regroup=False)

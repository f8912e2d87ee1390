"""Aggregate classified ledger lines into statements and compute payouts and debts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.classes import (
    BUCKETS,
    PAYING_BUCKETS,
    TAX_FREE_BUCKETS,
    TAXABLE_BUCKETS,
    statement_bucket,
)
from paytally.functions.columns import all_not_null
from paytally.functions.money import (
    MONEY,
    sum_columns,
    negative_part,
    or_zero,
    positive_part,
)
from paytally.rules import CURRENT_RULES, Rules
from paytally.sources.schemas import (
    ACCOUNT_KEY,
    RESERVED_COLUMNS,
    STATEMENTS,
    conform_to_schema,
)


def bucket_lines(ledger: DataFrame) -> DataFrame:
    """Filter to statement lines and add ``bucket``, the statement column each line maps to."""
    return ledger.filter(all_not_null("pay_date", "type_code")).withColumn(
        "bucket", statement_bucket()
    )


def period_totals(bucketed_lines: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Return one row per statement with its bucket totals and the period's taxable income.

    Lines with no bucket still produce a statement. Without ``carry_by_channel``, each distinct
    ``channel_name`` spelling produces a separate statement.
    """
    keys = ["pay_date", *ACCOUNT_KEY]
    # Integer cents are as exact as decimals, and the twelve sums run in half the time.
    lines = bucketed_lines.withColumn("cents", F.expr("CAST(amount * 100 AS bigint)"))
    bucket_sums = [
        F.expr(
            f"CAST(sum(if(bucket = '{name}', cents, 0)) * 0.01 AS {MONEY}) AS {name}"
        )
        for name in BUCKETS
    ]
    if rules.carry_by_channel:
        totals = lines.groupBy(*keys).agg(
            F.max("channel_name").alias("channel_name"), *bucket_sums
        )
    else:
        totals = lines.groupBy(*keys, "channel_name").agg(*bucket_sums)
    return totals.withColumn("taxable_income_m", sum_columns(*TAXABLE_BUCKETS))


def balance_movement() -> Column:
    """Return the net change in account balance for a row of period totals."""
    return sum_columns(*PAYING_BUCKETS)


def period_multiplier(rules: Rules) -> Column:
    """Return 1 with ``carry_by_channel``, otherwise the prior statement count (at least 1)."""
    return F.lit(1) if rules.carry_by_channel else F.greatest("prior_rows", F.lit(1))


def carry_forward(opened: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Initialize statements from period totals joined with their opening figures.

    Partners are paid gross, so a statement's tax is 0; tax appears on ledger lines only.
    """
    scaled_sums = {
        name: F.expr(f"{name} * times") for name in (*BUCKETS, "taxable_income_m")
    }
    scaled_totals = opened.withColumn("times", period_multiplier(rules)).withColumns(
        scaled_sums
    )
    statements = scaled_totals.withColumns(
        {
            "cutoff_date": F.col("pay_date"),
            "taxable_income_y": sum_columns("prior_income_y", "taxable_income_m"),
            "tax_m": F.lit(0),
            "tax_y": F.lit(0),
        }
    )
    return conform_to_schema(statements, STATEMENTS.columns)


def net_income(statements: DataFrame) -> DataFrame:
    """Compute after-tax income and net income, which also includes the tax-free buckets."""
    after_tax = (or_zero("taxable_income_m") - or_zero("tax_m")).cast(MONEY)
    after_tax_df = statements.withColumn("income_after_tax", after_tax)
    return after_tax_df.withColumn(
        "net_income", sum_columns("income_after_tax", *TAX_FREE_BUCKETS)
    )


def ending_balance(statements: DataFrame) -> DataFrame:
    """Compute the account balance before this period's bank transfer."""
    balance = sum_columns(
        "balance_forward",
        "paid",
        "debt_clearance",
        "cash_advance",
        "bank_return",
        "net_income",
    )
    return statements.withColumn("ending_balance", balance)


def payout_and_debt(statements: DataFrame) -> DataFrame:
    """Compute the bank transfer (balance in excess of holds) and the debt (negative balance)."""
    payable = F.col("ending_balance") - sum_columns("tax_hold_y", "hold_payment_y")
    return statements.withColumns(
        {
            "payment_bank_transfer": positive_part(payable),
            "debt_m": negative_part("ending_balance"),
        }
    )


def select_statement_figures(
    statements: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Drop the audit columns and any columns that are never populated under ``rules``."""
    unused_cols = () if rules.partner_holds else ("hold_payment_m", "release_payment")
    return statements.drop(
        "cutoff_date", "created_by", "created_date", *RESERVED_COLUMNS, *unused_cols
    )

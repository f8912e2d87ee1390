"""Audits of stored statements and the balances they carry forward to the next period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.money import (
    MONEY,
    sum_columns,
    or_zero,
    positive_part,
    sum_or_zero,
)
from paytally.functions.windows import preceding_frame
from paytally.operators.cutoffs import get_closing_dates
from paytally.operators.joins import force_shuffle_join
from paytally.operators.opening import get_closing_figures
from paytally.sources.schemas import ACCOUNT_KEY

_PERIOD_KEY = ["partner_code", "pay_date"]


def _get_closing_dates(calendar: DataFrame) -> DataFrame:
    closing_dates = (
        get_closing_dates(calendar).filter(all_not_null("partner_code")).distinct()
    )
    return force_shuffle_join(closing_dates.withColumn("closes", F.lit(True)))


def find_dropped_balances(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find debts and held balances lost because the partner's next cutoff has no statement."""
    timeline = get_closing_figures(history, ["partner_code"]).join(
        _get_closing_dates(calendar), _PERIOD_KEY, "full"
    )
    lookahead_window = preceding_frame(
        Window.partitionBy("partner_code").orderBy(F.desc("pay_date"))
    )
    has_statement = all_not_null("prior_rows")
    next_statement = F.min(F.when(has_statement, F.col("pay_date"))).over(
        lookahead_window
    )
    cutoff = F.struct("pay_date", has_statement.alias("stated"), "next_statement")
    return (
        timeline.withColumn("next_statement", next_statement)
        .withColumn(
            "next_cutoff", F.min(F.when(F.col("closes"), cutoff)).over(lookahead_window)
        )
        .filter(has_statement & ~F.col("next_cutoff.stated"))
        .select(
            *_PERIOD_KEY,
            F.col("next_cutoff.pay_date").alias("idle_cutoff"),
            sum_columns("balance_forward", "paid").alias("unpaid_balance"),
            F.col("hold_payment_y").alias("held_balance"),
            "next_cutoff.next_statement",
        )
        .filter("unpaid_balance <> 0 OR held_balance <> 0")
    )


def transfer_excess() -> Column:
    """Return a stored statement's transfer minus the transfer expected from its balances."""
    expected_transfer = positive_part(
        or_zero("ending_balance") - or_zero("hold_payment_y")
    )
    return or_zero("payment_bank_transfer") - expected_transfer


def find_statement_errors(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find periods with an incorrect transfer, or whose carry-over will be multiplied or missed."""
    excess = transfer_excess()
    periods = (
        history.filter(all_not_null(*_PERIOD_KEY))
        .groupBy(_PERIOD_KEY)
        .agg(
            F.count("*").alias("statement_count"),
            F.count_if(excess != 0).alias("wrong_transfers"),
            sum_or_zero(excess).alias("transfer_excess"),
        )
    )
    return (
        periods.join(_get_closing_dates(calendar), _PERIOD_KEY, "left")
        .withColumn("off_calendar", F.isnull("closes"))
        .withColumn(
            "multiplies_next", all_not_null("closes") & (F.col("statement_count") > 1)
        )
        .drop("closes")
        .filter("wrong_transfers > 0 OR off_calendar OR multiplies_next")
    )


def find_missed_debt_offsets(history: DataFrame) -> DataFrame:
    """Find periods in which a partner was paid in one channel while in debt in another.

    ``recoverable`` is the amount that offsetting the debt against the payment would have recovered.
    """
    balance = F.col("balance_forward")
    in_debt = F.col("balance_forward") < 0
    return (
        get_closing_figures(history, ACCOUNT_KEY)
        .groupBy(_PERIOD_KEY)
        .agg(
            sum_or_zero(-F.col("paid"), ~in_debt).alias("transferred"),
            sum_or_zero(balance, in_debt).alias("debt"),
        )
        .withColumn("recoverable", F.least("transferred", -F.col("debt")).cast(MONEY))
        .filter("recoverable > 0")
    )

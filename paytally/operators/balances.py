"""Running balances, computed for all periods at once.

Each period's balance depends on the previous transfer, which would naively require one job per
period. However, an account's cumulative payout equals the running maximum of its cumulative total
minus its held balance (Lindley, "The theory of queues with a single server", 1952). A running sum
and a running maximum therefore give every balance and transfer.

The windows operate on period totals rather than ledger lines, so even the largest account's window
partition has no more rows than the account has statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.classes import PAYING_BUCKETS, TAXABLE_BUCKETS
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, negative_part, positive_part, sum_or_zero
from paytally.functions.windows import preceding_frame, window_by_date, cumulative_frame
from paytally.operators.holds import held_balance_delta
from paytally.operators.opening import starts_new_year
from paytally.rules import CURRENT_RULES
from paytally.sources.schemas import ACCOUNT_KEY


def aggregate_account_periods(bucketed_lines: DataFrame) -> DataFrame:
    """Sum taxable income and net ``movement`` per account and period."""
    bucket = F.col("bucket")
    return (
        bucketed_lines.filter(all_not_null(*ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY, "pay_date")
        .agg(
            sum_or_zero("amount", bucket.isin(*TAXABLE_BUCKETS)).alias(
                "taxable_income_m"
            ),
            sum_or_zero("amount", bucket.isin(*PAYING_BUCKETS)).alias("movement"),
        )
    )


def add_running_balances(
    periods: DataFrame, window: WindowSpec, movement: Column, held: Column
) -> DataFrame:
    """Add ``ending_balance``, ``payment_bank_transfer`` and ``debt_m``, starting from 0.

    ``movement`` is the amount a period adds to the balance; ``held`` is its closing held balance.
    """
    running_total = F.col("level")
    prior_payouts = F.greatest(
        F.max(running_total - held).over(preceding_frame(window)), F.lit(0)
    )
    return (
        periods.withColumn("level", F.sum(movement).over(cumulative_frame(window)))
        .withColumn("ending_balance", (running_total - prior_payouts).cast(MONEY))
        .withColumn(
            "payment_bank_transfer", positive_part(F.col("ending_balance") - held)
        )
        .withColumn("debt_m", negative_part("ending_balance"))
        .drop("level")
    )


def add_held_balances(movements: DataFrame) -> DataFrame:
    """Add the running ``hold_payment_y`` to each account's hold movements. It never resets."""
    balance = F.sum(held_balance_delta()).over(
        cumulative_frame(window_by_date(*ACCOUNT_KEY))
    )
    return movements.withColumn("hold_payment_y", balance.cast(MONEY))


def payout_chain(periods: DataFrame, movements: DataFrame) -> DataFrame:
    """Recompute each account's payouts from a zero opening balance.

    A release dated between two periods is paid out in the later period.
    """
    timeline = add_held_balances(
        periods.join(movements, [*ACCOUNT_KEY, "pay_date"], "full")
    )
    settled = timeline.filter(all_not_null("movement"))
    totals = settled.select(*ACCOUNT_KEY, "pay_date", "movement", "hold_payment_y")
    return add_running_balances(
        totals, window_by_date(*ACCOUNT_KEY), F.col("movement"), F.col("hold_payment_y")
    )


def compute_ytd_income(periods: DataFrame) -> DataFrame:
    """Compute year-to-date income by calendar year and by the current rule, and the difference."""
    reset_count = F.count_if(starts_new_year(CURRENT_RULES)).over(
        cumulative_frame(window_by_date(*ACCOUNT_KEY))
    )

    def cumulative_income(year: Column | str) -> Column:
        return (
            F.sum("taxable_income_m")
            .over(cumulative_frame(window_by_date(*ACCOUNT_KEY, year)))
            .cast(MONEY)
        )

    incomes = periods.withColumn("restarts", reset_count).select(
        *ACCOUNT_KEY,
        "pay_date",
        "taxable_income_m",
        cumulative_income(F.year("pay_date")).alias("calendar_income_y"),
        cumulative_income("restarts").alias("taxable_income_y"),
    )
    difference = F.col("taxable_income_y") - F.col("calendar_income_y")
    return incomes.withColumn("difference", difference.cast(MONEY))

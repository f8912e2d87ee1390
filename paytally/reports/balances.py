"""Reports on partner debt duration and the aging of withheld amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import all_not_null
from paytally.functions.money import sum_columns, sum_or_zero
from paytally.functions.windows import preceding_frame, window_by_date, cumulative_frame
from paytally.operators.holds import get_hold_activity, filter_holds_by_type
from paytally.sources.schemas import ACCOUNT_KEY

# Maps each aging report column to its predicate on age in days.
_AGING_BUCKETS = {
    "days_0_90": "age <= 90",
    "days_91_180": "age BETWEEN 91 AND 180",
    "days_181_365": "age BETWEEN 181 AND 365",
    "days_over_365": "age > 365",
}


def find_debt_spells(history: DataFrame) -> DataFrame:
    """Find each account's runs of consecutive negative-balance statements and when they cleared."""
    balances = (
        history.filter(all_not_null(*ACCOUNT_KEY, "pay_date", "ending_balance"))
        .groupBy(*ACCOUNT_KEY, "pay_date")
        .agg(F.max("ending_balance").alias("balance"))
    )
    in_debt = F.col("balance") < 0
    debt_date = F.when(in_debt, F.col("pay_date"))
    # Gaps and islands: a debt spell gets the same id as the statement that clears it.
    spell_id = F.count_if(~in_debt).over(preceding_frame(window_by_date(*ACCOUNT_KEY)))
    return (
        balances.withColumn("spell", spell_id)
        .groupBy(*ACCOUNT_KEY, "spell")
        .agg(
            F.min(debt_date).alias("first_date"),
            F.max(debt_date).alias("last_date"),
            F.count(debt_date).alias("periods"),
            F.min("balance").alias("deepest_debt"),
            F.max_by("balance", debt_date).alias("last_debt"),
            F.max(F.when(~in_debt, F.col("pay_date"))).alias("cleared_date"),
        )
        .filter("periods > 0")
        .drop("spell")
    )


def compute_withheld_aging(
    holds: DataFrame, releases: DataFrame, ledger_lines: DataFrame, as_of: date
) -> DataFrame:
    """Sum outstanding component holds by partner and aging bucket, applying releases FIFO."""
    withheld = F.col("withheld")
    released = F.col("released")
    daily_activity = (
        get_hold_activity(ledger_lines, releases)
        .filter(F.col("pay_date") <= as_of)
        .groupBy("hold_id", "pay_date")
        .agg(
            sum_or_zero(withheld, withheld > 0).alias("withheld"),
            sum_or_zero(released, released > 0).alias("released"),
        )
    )
    cumulative_withheld = F.sum(withheld).over(
        cumulative_frame(window_by_date("hold_id"))
    )
    total_released = F.sum(released).over(Window.partitionBy("hold_id"))
    open_holds = (
        daily_activity.withColumn(
            "remaining", F.least(withheld, cumulative_withheld - total_released)
        )
        .filter("remaining > 0")
        .withColumn("age", F.datediff(F.lit(as_of), "pay_date"))
        .groupBy("hold_id")
        .agg(
            *(
                sum_or_zero("remaining", F.expr(condition)).alias(bucket)
                for bucket, condition in _AGING_BUCKETS.items()
            )
        )
    )
    hold_partners = filter_holds_by_type(holds, codes.ONE_COMPONENT).selectExpr(
        "id AS hold_id", "partner_code"
    )
    return (
        hold_partners.join(open_holds, "hold_id")
        .groupBy("partner_code")
        .agg(
            F.count("*").alias("hold_count"),
            *(sum_or_zero(bucket).alias(bucket) for bucket in _AGING_BUCKETS),
        )
        .withColumn("still_held", sum_columns(*_AGING_BUCKETS))
    )

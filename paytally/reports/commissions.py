"""Commission reports by month end, policy and partner, regardless of payment eligibility."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import constant_array, all_not_null
from paytally.functions.money import sum_or_zero
from paytally.operators.earnings import classify_commissions
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

DEFAULT_TOP_N = 10


def compute_accruals(commissions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the commission earned but not yet payable at each month-end cutoff."""
    month_ends = [
        day for day in cutoffs if day.day == monthrange(day.year, day.month)[1]
    ]
    is_undated = F.isnull("pay_date")

    def is_accrued(as_of: Column) -> Column:
        return (F.col("cutoff_date") <= as_of) & (
            is_undated | (F.col("pay_date") > as_of)
        )

    return (
        classify_commissions(commissions.filter(is_accrued(F.col("cutoff_date"))))
        .groupBy("cutoff_date", "pay_date", "channel", "type_code")
        .agg(F.count("*").alias("items"), F.sum("com_amount").alias("earned"))
        .withColumn(
            "month_end",
            F.explode(F.filter(constant_array(month_ends, "date"), is_accrued)),
        )
        .groupBy("month_end", "channel", "type_code")
        .agg(
            F.sum("items").alias("item_count"),
            sum_or_zero("earned").alias("accrued"),
            sum_or_zero("earned", is_undated).alias("undated"),
        )
    )


def aggregate_by_policy(commissions: DataFrame) -> DataFrame:
    """Aggregate commission by partner and policy, with totals for each class and for clawbacks."""
    amount = F.col("com_amount")
    type_code = F.col("type_code")
    return (
        classify_commissions(
            commissions.filter(all_not_null("partner_code", "policy_no"))
        )
        .groupBy("partner_code", "policy_no")
        .agg(
            F.count("*").alias("item_count"),
            sum_or_zero(amount, type_code == codes.SINGLE_COMMISSION).alias(
                "single_amount"
            ),
            sum_or_zero(amount, type_code == codes.FIRST_YEAR_COMMISSION).alias(
                "first_year_amount"
            ),
            sum_or_zero(amount, type_code == codes.RENEWAL_COMMISSION).alias(
                "renewal_amount"
            ),
            sum_or_zero(amount, type_code.isNull()).alias("unclassified_amount"),
            sum_or_zero(amount, amount < 0).alias("taken_back"),
            F.min("pay_date").alias("first_pay_date"),
            F.max("pay_date").alias("last_pay_date"),
        )
    )


def rank_top_earners(commissions: DataFrame, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top earners per channel and month, with their share and previous month's rank.

    Avoids fully sorting any channel-month group. Each task emits only its local top N, and a top
    earner's previous rank, even outside the top N, is computed by counting higher-ranked partners.
    """
    group_keys = ["pay_month", "channel"]
    partner_totals = materialize(
        commissions.filter(all_not_null("partner_code", "channel", "pay_date"))
        .groupBy(
            F.trunc("pay_date", "month").alias("pay_month"), "channel", "partner_code"
        )
        .agg(sum_or_zero("com_amount").alias("amount"))
        .filter("amount > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(F.desc("amount"), "partner_code")
    )
    top_earners = partner_totals.withColumn("partner_rank", rank).filter(
        F.col("partner_rank") <= places
    )
    group_totals = partner_totals.groupBy(group_keys).agg(
        F.sum("amount").cast("double").alias("pot")
    )

    previous_month = partner_totals.select(
        F.add_months("pay_month", 1).alias("pay_month"),
        "channel",
        "partner_code",
        F.struct(-F.col("amount"), "partner_code").alias("standing"),
    )
    peer_sort_keys = previous_month.selectExpr(
        *group_keys, "standing AS rival_standing"
    )
    top_earner_sort_keys = previous_month.join(
        top_earners, [*group_keys, "partner_code"], "left_semi"
    )
    previous_ranks = (
        skew_join(peer_sort_keys, top_earner_sort_keys, group_keys)
        .filter("rival_standing <= standing")
        .groupBy(*group_keys, "partner_code")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_earners.join(group_totals, group_keys)
        .join(previous_ranks, [*group_keys, "partner_code"], "left")
        .withColumn("share", F.col("amount") / F.col("pot"))
        .select(
            *group_keys,
            "partner_rank",
            "partner_code",
            "amount",
            "share",
            "previous_rank",
        )
    )

"""Audit checks for overpaid, unpaid and duplicate commission items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_or_zero
from paytally.operators.earnings import (
    classify_commissions,
    get_commission_due_dates,
    commission_eligibility,
    match_commission_schemes,
)
from paytally.operators.joins import flag_matches
from paytally.rules import CORRECTED_RULES
from paytally.sources.schemas import ACCOUNT_KEY, COMMISSION_ITEM_KEY


def find_overpayments(
    commissions: DataFrame,
    schemes: DataFrame,
    scheme_calendar: DataFrame,
    gl_mapping: DataFrame,
) -> DataFrame:
    """Return the partners and pay dates that the current rules overpay or underpay.

    Every item that is due is also eligible under the current rules, so both amounts are computed
    in a single pass. Unclassified items are excluded because they never reach a statement.
    """
    period_keys = ["partner_code", "pay_date"]
    earned_df = (
        classify_commissions(commissions)
        .filter(all_not_null("type_code"))
        .groupBy("pay_date", *ACCOUNT_KEY)
        .agg(F.sum("com_amount").alias("earned"))
    )
    due_df = commission_eligibility(
        schemes, scheme_calendar, gl_mapping, CORRECTED_RULES
    )
    totals_df = (
        earned_df.join(due_df, ["pay_date", *ACCOUNT_KEY], "left")
        .groupBy(period_keys)
        .agg(
            sum_or_zero("earned").alias("earned"),
            sum_or_zero("earned", all_not_null("match_count")).alias("due_amount"),
        )
    )
    payment_counts_df = (
        match_commission_schemes(schemes, scheme_calendar, gl_mapping)
        .groupBy(period_keys)
        .agg(F.sum("match_count").alias("times_paid"))
    )
    paid_amount = (F.col("earned") * F.col("times_paid")).cast(MONEY)
    return (
        totals_df.join(payment_counts_df, period_keys)
        .select(
            *period_keys, "times_paid", paid_amount.alias("paid_amount"), "due_amount"
        )
        .withColumn(
            "overpaid", (F.col("paid_amount") - F.col("due_amount")).cast(MONEY)
        )
        .filter("overpaid <> 0")
    )


def find_unpaid_items(
    commissions: DataFrame,
    schemes: DataFrame,
    scheme_calendar: DataFrame,
    gl_mapping: DataFrame,
) -> DataFrame:
    """Aggregate items that no run will pay by partner, pay date and first matching ``reason``."""
    totals_df = (
        classify_commissions(commissions)
        .groupBy("pay_date", *ACCOUNT_KEY, "type_code")
        .agg(F.count("*").alias("items"), F.sum("com_amount").alias("earned"))
    )
    due_dates_df = get_commission_due_dates(schemes, scheme_calendar, gl_mapping)
    reason = (
        F.when(F.isnull("partner_code"), "no_partner")
        .when(F.isnull("pay_date"), "no_pay_date")
        .when(F.isnull("due_dates"), "no_scheme")
        .when(~F.array_contains("due_dates", F.col("pay_date")), "not_due")
        .when(F.isnull("type_code"), "unclassified")
        .when(~F.col("mapped"), "unmapped")
    )
    return (
        flag_matches(totals_df, gl_mapping, ["type_code", "channel"], "mapped")
        .join(due_dates_df, "partner_code", "left")
        .withColumn("reason", reason)
        .filter(all_not_null("reason"))
        .groupBy("partner_code", "pay_date", "reason")
        .agg(F.sum("items").alias("item_count"), sum_or_zero("earned").alias("amount"))
    )


def find_duplicate_items(commissions: DataFrame) -> DataFrame:
    """Return duplicate commission items and the excess amount from their extra copies."""
    copy_count = F.count("*")
    return (
        commissions.filter(all_not_null("policy_no"))
        .groupBy(*COMMISSION_ITEM_KEY)
        .agg(
            copy_count.alias("copies"),
            (F.col("com_amount") * (copy_count - 1)).cast(MONEY).alias("excess_amount"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )
        .filter("copies > 1")
    )

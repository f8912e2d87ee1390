"""Audit checks for bonus results that are never paid, or are paid without being final."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import all_not_null
from paytally.functions.money import RAW_TOTAL, sum_or_zero
from paytally.operators.earnings import RESULT_KEY, bonus_amount, filter_partner_schemes
from paytally.operators.joins import flag_matches, skew_join

# Maps each mismatch reason to the join keys that match no scheme. The first failure is reported.
_JOIN_KEYS_BY_REASON = {
    "unknown_code": RESULT_KEY[:1],
    "other_partner": RESULT_KEY[:2],
    "other_channel": RESULT_KEY,
}


def find_unmatched_results(bonus_results: DataFrame, schemes: DataFrame) -> DataFrame:
    """Aggregate results that never produce a ledger line by partner, code, date and reason."""
    keyed_schemes_df = schemes.withColumnRenamed("code", "result_code")
    unpaid_df = flag_matches(
        bonus_results, filter_partner_schemes(keyed_schemes_df), RESULT_KEY, "payable"
    ).filter("calculate_date IS NULL OR NOT payable")
    reason = F.when(F.isnull("calculate_date"), "no_date")
    for reason_code, join_keys in _JOIN_KEYS_BY_REASON.items():
        unpaid_df = flag_matches(
            unpaid_df, keyed_schemes_df, join_keys, f"not_{reason_code}"
        )
        reason = reason.when(~F.col(f"not_{reason_code}"), reason_code)
    return (
        unpaid_df.withColumn("reason", reason.otherwise("not_partner_scheme"))
        .groupBy("partner_code", "result_code", "calculate_date", "reason")
        .agg(
            F.count("*").alias("result_count"),
            sum_or_zero("result_value", dtype=RAW_TOTAL).alias("total_value"),
        )
    )


def find_non_final_payments(
    bonus_results: DataFrame, schemes: DataFrame, scheme_calendar: DataFrame
) -> DataFrame:
    """Return final and non-final bonus totals for each scheme and period with non-final lines.

    A result is final if it was calculated on its cutoff date and the scheme calendar marks that
    date as final. Duplicate schemes are pre-aggregated to a count to avoid join fan-out.
    """
    partner_schemes_df = filter_partner_schemes(schemes).withColumnRenamed(
        "code", "result_code"
    )
    scheme_counts_df = partner_schemes_df.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("lines")
    )
    final_days_df = (
        scheme_calendar.filter(F.upper("result_type") == codes.FINAL_RESULT)
        .groupBy(F.col("cnb_code").alias("result_code"))
        .agg(F.collect_set("cutoff_date").alias("final_days"))
    )
    scheme_lookup_df = skew_join(
        scheme_counts_df, final_days_df, ["result_code"], "left"
    )
    paid_df = skew_join(
        bonus_results.filter(all_not_null("calculate_date")),
        scheme_lookup_df,
        RESULT_KEY,
    )
    cutoff = F.col("cutoff_date")
    final_condition = (cutoff == F.col("calculate_date")) & F.array_contains(
        "final_days", cutoff
    )
    is_final = F.coalesce(final_condition, F.lit(False))
    amount = bonus_amount() * F.col("lines")
    return (
        paid_df.groupBy(
            "partner_code", F.col("result_code").alias("bonus_code"), "cutoff_date"
        )
        .agg(
            sum_or_zero("lines", is_final, "bigint").alias("final_count"),
            sum_or_zero("lines", ~is_final, "bigint").alias("non_final_count"),
            sum_or_zero(amount, is_final).alias("final_amount"),
            sum_or_zero(amount, ~is_final).alias("non_final_amount"),
        )
        .filter("non_final_count > 0")
    )

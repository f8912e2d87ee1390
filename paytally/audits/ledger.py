"""Audit checks that reconcile the stored ledger with its sources and with statement balances."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.classes import KNOWN_GROUPS, statement_bucket
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_or_zero
from paytally.operators.holds import join_releases_to_holds
from paytally.operators.joins import broadcast_if_small, skew_join
from paytally.operators.ledger import data_type_column, exclude_agent_rows
from paytally.sources.schemas import FEED_DATE_COLUMNS
from paytally.sources.scratch import materialize

_LATE_COUNTS = {
    "bonus_results": "late_bonuses",
    "commissions": "late_commissions",
    "adjustments": "late_adjustments",
    "releases": "late_releases",
}


def find_unpaid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return classified lines that never affect a balance, with the first matching ``reason``."""
    bucket = statement_bucket()
    is_advance = (F.upper("type_group") == codes.ADVANCE) & (
        F.col("tax_nontax") == codes.NON_TAXABLE
    )
    reason = (
        F.when(F.isnull("pay_date"), "no_pay_date")
        .when(F.isnull("type_code"), "no_type")
        .when(~all_not_null("type_group", "tax_nontax"), "unclassified")
        .when(bucket == "upfront_fee", "upfront_fee")
        .when(is_advance, "advance")
        .when(bucket.isNull(), "no_bucket")
    )
    return classified_lines.select(
        "id", "pay_date", "partner_code", "type_code", "amount", reason.alias("reason")
    ).filter(all_not_null("reason"))


def find_mapping_gaps(ledger_lines: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Return pay types and channels in use with a mapping ``problem``, and the amount affected."""
    join_keys = ["type_code", "channel"]
    type_group = F.upper("type_group")
    tax_flag = F.col("tax_nontax")
    problem = (
        F.when(type_group.isNull() | ~type_group.isin(KNOWN_GROUPS), "bad_group")
        .when(
            tax_flag.isNull() | ~tax_flag.isin(codes.TAXABLE, codes.NON_TAXABLE),
            "bad_flag",
        )
        .when((tax_flag == codes.TAXABLE) & F.isnull("tax_rate"), "no_rate")
        .otherwise("none")
    )
    mapping_status_df = gl_mapping.select(*join_keys, problem.alias("problem"))
    return (
        skew_join(
            ledger_lines.filter(all_not_null("type_code")),
            mapping_status_df,
            join_keys,
            "left",
        )
        .fillna({"problem": "missing"})
        .filter("problem <> 'none'")
        .groupBy(*join_keys, "problem")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("partner_code").alias("partner_count"),
            sum_or_zero("amount").alias("amount"),
            F.max("pay_date").alias("last_pay_date"),
        )
    )


def find_posting_errors(
    adjustments: DataFrame,
    releases: DataFrame,
    holds: DataFrame,
    ledger_lines: DataFrame,
) -> DataFrame:
    """Return adjustments and releases not posted exactly once with the same amount and date.

    Orphaned ledger lines with no matching source are also reported. Agent rows are included on
    both sides.
    """
    join_keys = ["data_type", "ref_id"]

    def to_expected_postings(df: DataFrame, data_type: str) -> DataFrame:
        source = F.struct("amount", "cutoff_date").alias("source")
        return df.select(
            data_type_column(data_type), F.col("id").alias("ref_id"), source
        )

    payable_df = join_releases_to_holds(
        releases, holds.filter(F.col("holding_type") == codes.ONE_COMPONENT)
    )
    expected_df = to_expected_postings(adjustments, codes.ADHOC).union(
        to_expected_postings(payable_df, codes.RELEASE_COMP)
    )
    posted_df = (
        ledger_lines.filter(F.col("data_type").isin(codes.ADHOC, codes.RELEASE_COMP))
        .filter(all_not_null("ref_id"))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount").cast(MONEY).alias("posted_amount"),
            F.max("pay_date").alias("pay_date"),
        )
    )
    status = (
        F.when(F.isnull("source"), "no_source")
        .when(F.col("line_count") == 0, "not_posted")
        .when(F.col("line_count") > 1, "posted_twice")
        .when(~F.equal_null("source.amount", "posted_amount"), "amount_differs")
        .when(~F.equal_null("source.cutoff_date", "pay_date"), "date_differs")
    )
    source_amount = F.col("source.amount").alias("source_amount")
    return (
        expected_df.join(posted_df, join_keys, "full")
        .fillna({"line_count": 0})
        .select(
            *join_keys,
            status.alias("status"),
            source_amount,
            "line_count",
            "posted_amount",
        )
        .filter(all_not_null("status"))
    )


def find_stale_periods(
    ledger_lines: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the partners and pay dates with feed rows that arrived after the latest posting."""
    period_keys = ["partner_code", "pay_date"]
    posted_df = materialize(
        exclude_agent_rows(ledger_lines)
        .filter(all_not_null(*period_keys, "created_date"))
        .groupBy(period_keys)
        .agg(F.max("created_date").alias("posted_at"))
    )
    arrivals_df = reduce(
        DataFrame.union,
        (
            feeds[feed].selectExpr(
                f"'{feed}' AS feed",
                "partner_code",
                f"{date_col} AS pay_date",
                "created_date",
            )
            for feed, date_col in FEED_DATE_COLUMNS.items()
        ),
    )
    # Nearly all rows arrive before the earliest posting for their pay date. That lookup has only
    # one row per day, so it can be broadcast to filter those rows out before the shuffle.
    min_posted_at = F.min("posted_at").alias("first_posted")
    first_posted_df = materialize(posted_df.groupBy("pay_date").agg(min_posted_at))
    joined_df = arrivals_df.join(
        broadcast_if_small(first_posted_df, first_posted_df.count()), "pay_date"
    )
    late_candidates_df = joined_df.filter("created_date > first_posted")
    counts = (
        F.count_if(F.col("feed") == feed).alias(name)
        for feed, name in _LATE_COUNTS.items()
    )
    return (
        skew_join(late_candidates_df, posted_df, period_keys)
        .filter("created_date > posted_at")
        .groupBy(*period_keys, "posted_at")
        .agg(*counts, F.max("created_date").alias("last_arrival"))
    )

"""Streaming jobs for the commission feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import on_dates, all_not_null
from paytally.functions.money import MONEY, sum_or_zero
from paytally.operators.earnings import classify_commissions, get_commission_due_dates
from paytally.sources.books import Transaction
from paytally.sources.schemas import (
    ACCOUNT_KEY,
    COMMISSION_ITEM_KEY,
    INPUT_SCHEMAS,
    Table,
    columns_of_type,
)
from paytally.streaming.appending import append
from paytally.streaming.keyed import KeyedTable
from paytally.streaming.runner import StreamingJob, cached, collect_distinct_values

COMMISSION_TOTALS = KeyedTable(
    "commission_totals",
    {
        "pay_date": "date",
        **columns_of_type("string", *ACCOUNT_KEY, "type_code"),
        "item_count": "bigint",
        "amount": MONEY,
        "eligible": "boolean",
        "month": "date",
    },
    "month",
    key=("pay_date", *ACCOUNT_KEY, "type_code"),
)
DISTINCT_COMMISSIONS = Table(
    "distinct_commissions",
    {
        **{name: INPUT_SCHEMAS["commissions"][name] for name in COMMISSION_ITEM_KEY},
        "month": "date",
    },
    "month",
)
LATE_COMMISSIONS = Table(
    "late_commissions",
    {
        "week_start": "date",
        "channel": "string",
        **columns_of_type("bigint", "item_count", "late_count"),
        "late_amount": MONEY,
        **columns_of_type("int", "longest_delay", "year"),
    },
    "year",
)


def stream_payable_totals(
    commissions: DataFrame,
    schemes: DataFrame,
    scheme_calendar: DataFrame,
    gl_mapping: DataFrame,
) -> StreamingJob:
    """Upsert totals by pay date, account and commission type, with a partner eligibility flag."""
    totals_df = (
        classify_commissions(
            commissions.filter(all_not_null("partner_code", "pay_date"))
        )
        .groupBy(*COMMISSION_TOTALS.key)
        .agg(
            F.count("*").alias("item_count"), sum_or_zero("com_amount").alias("amount")
        )
        .withColumn("month", F.trunc("pay_date", "month"))
    )
    is_eligible = F.coalesce(
        F.array_contains("due_dates", F.col("pay_date")), F.lit(False)
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            date_filter = on_dates(
                "cutoff_date", collect_distinct_values(updates_df, "pay_date")
            )
            due_dates_df = get_commission_due_dates(
                schemes, scheme_calendar.filter(date_filter), gl_mapping
            )
            flagged_df = updates_df.join(
                due_dates_df, "partner_code", "left"
            ).withColumn("eligible", is_eligible)
            COMMISSION_TOTALS.upsert(txn, flagged_df)

    return StreamingJob(COMMISSION_TOTALS, totals_df, "update", write_batch)


def stream_deduplicated_commissions(commissions: DataFrame) -> StreamingJob:
    """Deduplicate and append commission items, however often or late they are redelivered.

    Rows without a policy number cannot be identified as duplicates, so they all pass through. The
    rest use an aggregation instead of ``dropDuplicates``, which would shuffle every duplicate of
    an item to one task. An item is emitted only in the first batch that contains it.
    """
    has_policy_no = all_not_null("policy_no")
    # In a streaming query this is the checkpointed batch timestamp, so it is stable on replay.
    batch_time = F.current_timestamp()
    new_items_df = (
        commissions.filter(has_policy_no)
        .withColumn("batch_time", batch_time)
        .groupBy(*COMMISSION_ITEM_KEY)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
        .select(*COMMISSION_ITEM_KEY)
    )
    deduplicated_df = new_items_df.union(
        commissions.filter(~has_policy_no).select(*COMMISSION_ITEM_KEY)
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with_month_df = batch_df.withColumn("month", F.trunc("pay_date", "month"))
        append(txn, DISTINCT_COMMISSIONS, with_month_df)

    return StreamingJob(DISTINCT_COMMISSIONS, deduplicated_df, "update", write_batch)


def stream_late_arrivals(commissions: DataFrame) -> StreamingJob:
    """Count items created after their pay date, per channel and seven-day sliding window.

    The state has one row per day and channel. Windows are rolled up from those daily totals, so
    an item is aggregated once instead of once for each of its seven windows.
    """
    created_day = F.col("created_date").cast("date")
    delay_days = F.datediff(created_day, "pay_date")
    daily_totals_df = (
        commissions.filter(all_not_null("created_date"))
        .groupBy(created_day.alias("day"), "channel")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(delay_days > 0).alias("late_count"),
            sum_or_zero("com_amount", delay_days > 0).alias("late_amount"),
            F.max(F.when(delay_days > 0, delay_days)).alias("longest_delay"),
        )
    )

    def write_batch(txn: Transaction, all_days_df: DataFrame) -> None:
        weekly_totals_df = (
            all_days_df.withColumn(
                "week_start", F.explode(F.sequence(F.date_sub("day", 6), "day"))
            )
            .groupBy("week_start", "channel")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("item_count", "late_count", "late_amount")
                ),
                F.max("longest_delay").alias("longest_delay"),
            )
        )
        txn.clear(LATE_COMMISSIONS)
        txn.add(
            LATE_COMMISSIONS, weekly_totals_df.withColumn("year", F.year("week_start"))
        )

    return StreamingJob(LATE_COMMISSIONS, daily_totals_df, "complete", write_batch)

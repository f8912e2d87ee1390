"""Audit checks for manually entered adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import split_list, all_not_null
from paytally.functions.money import or_zero, sum_or_zero
from paytally.operators.joins import skew_join
from paytally.operators.ordering import compute_lower_median
from paytally.sources.scratch import materialize

# An entry is oversized if its absolute amount exceeds this multiple of the median for its type.
OUTLIER_FACTOR = 20
# Matching entries created within this many days (24-hour periods) are treated as duplicates.
DUPLICATE_WINDOW_DAYS = 3

_DUPLICATE_KEY = ("partner_code", "agent_code", "cutoff_date", "type_code", "amount")


def flag_oversized(entries: DataFrame) -> DataFrame:
    """Flag amounts that are ``oversized`` for their type, e.g. from a misplaced decimal point."""
    abs_amounts_df = entries.withColumn("size", F.abs("amount"))
    medians_df = materialize(compute_lower_median(abs_amounts_df, "type_code", "size"))
    joined_df = skew_join(abs_amounts_df, medians_df, ["type_code"])
    flagged_df = joined_df.withColumn(
        "oversized", F.col("size") > F.col("median") * OUTLIER_FACTOR
    )
    return flagged_df.drop("size", "median")


def flag_wrong_sign(entries: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Flag positive deductions as ``wrong_sign``, since they would be paid instead of deducted."""
    type_groups_df = gl_mapping.selectExpr(
        "type_code", "channel", "type_group AS mapped_group"
    )
    is_deduction = (
        F.upper(F.coalesce("type_group", "mapped_group")) == codes.OTHER_DEDUCTION
    )
    joined_df = skew_join(entries, type_groups_df, ["type_code", "channel"], "left")
    return joined_df.withColumn(
        "wrong_sign", is_deduction & (F.col("amount") > 0)
    ).drop("mapped_group")


def _entry_slot_key() -> Column:
    """Build a join key from the duplicate key and a ``DUPLICATE_WINDOW_DAYS``-day time slot."""
    slot = F.floor(
        F.unix_date(F.col("created_date").cast("date")) / DUPLICATE_WINDOW_DAYS
    )
    return F.struct(*_DUPLICATE_KEY, slot.alias("slot"))


def _find_duplicate_slots(entries: DataFrame) -> DataFrame:
    """Return each ``entry_slot`` containing a duplicate, with its ``original`` entry id, if any.

    Within a slot, every entry after the first is a duplicate. The first is also a duplicate if the
    previous slot's last entry falls within the duplicate window. Only each slot's first and last
    entries are needed, so hot keys never require a row-level sort or self-join.
    """
    timestamped_df = entries.filter(all_not_null("created_date"))
    slots_df = timestamped_df.groupBy(
        *_DUPLICATE_KEY, _entry_slot_key()["slot"].alias("slot")
    ).agg(
        F.min(F.struct("created_date", "id")).alias("first"),
        F.max("created_date").alias("last"),
        F.count("*").alias("entries"),
    )
    prev_ts = F.lag("last").over(Window.partitionBy(*_DUPLICATE_KEY).orderBy("slot"))
    has_gap = F.col("first.created_date") > prev_ts + F.expr(
        f"INTERVAL {DUPLICATE_WINDOW_DAYS} DAYS"
    )
    return (
        slots_df.withColumn(
            "original", F.when(prev_ts.isNull() | has_gap, F.col("first.id"))
        )
        .filter("entries > 1 OR original IS NULL")
        .select(
            F.struct(*_DUPLICATE_KEY, "slot").alias("entry_slot"), "entries", "original"
        )
    )


def find_suspect_entries(adjustments: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Return one row per entry and raised ``flag``, skipping entries with a null type or amount.

    The source is scanned once. The medians and the small set of duplicate slots are then joined
    back to the entries in a single pass.
    """
    sign_checked_df = flag_wrong_sign(
        adjustments.filter(all_not_null("type_code", "amount")), gl_mapping
    )
    entries_df = materialize(
        sign_checked_df.select("id", *_DUPLICATE_KEY, "created_date", "wrong_sign")
    )
    keyed_df = flag_oversized(entries_df).withColumn("entry_slot", _entry_slot_key())
    joined_df = skew_join(
        keyed_df, materialize(_find_duplicate_slots(entries_df)), ["entry_slot"], "left"
    )
    flag_exprs = (
        F.when(F.col(flag), flag) for flag in ("oversized", "wrong_sign", "keyed_twice")
    )
    flag = F.explode(F.array_compact(F.array(*flag_exprs))).alias("flag")
    is_duplicate = all_not_null("entries") & ~F.equal_null("id", "original")
    flagged_df = joined_df.withColumn("keyed_twice", is_duplicate)
    return flagged_df.select("id", flag, "partner_code", "type_code", "amount")


def summarize_agent_entries(adjustments: DataFrame) -> DataFrame:
    """Return agent and partner-level totals for each partner and cutoff with agent entries."""
    is_agent_entry = all_not_null("agent_code")
    return (
        adjustments.filter(all_not_null("cutoff_date"))
        .groupBy("partner_code", "cutoff_date")
        .agg(
            F.count("agent_code").alias("agent_entries"),
            F.count_distinct("agent_code").alias("agents"),
            sum_or_zero("amount", is_agent_entry).alias("agent_amount"),
            sum_or_zero("amount", ~is_agent_entry).alias("own_amount"),
        )
        .filter("agent_entries > 0")
    )


def find_policy_links(adjustments: DataFrame, commissions: DataFrame) -> DataFrame:
    """Count total and same-partner commission items for each policy an adjustment references."""
    policy_refs_df = (
        adjustments.withColumn("policy_no", F.explode(split_list("policy_no")))
        .groupBy(F.col("id").alias("adjustment_id"), "partner_code", "policy_no")
        .agg(F.count("*").alias("mentions"))
    )
    # Cleaned codes are never empty, so an empty string matches nothing, just like null. With a
    # non-null key, both joins below read the same rows, so commissions are scanned only once.
    partner_key = F.coalesce("partner_code", F.lit("")).alias("partner_code")
    partner_counts_df = commissions.groupBy("policy_no", partner_key).agg(
        F.count("*").alias("own_items")
    )
    policy_counts_df = partner_counts_df.groupBy("policy_no").agg(
        F.sum("own_items").alias("items")
    )
    joined_df = skew_join(policy_refs_df, policy_counts_df, ["policy_no"], "left")
    return skew_join(
        joined_df, partner_counts_df, ["policy_no", "partner_code"], "left"
    ).select(
        "adjustment_id",
        "policy_no",
        "mentions",
        or_zero("items").alias("item_count"),
        or_zero("own_items").alias("own_item_count"),
    )

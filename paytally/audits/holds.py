"""Audit checks for over-released, under-released and overlapping holds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_or_zero
from paytally.functions.windows import preceding_frame, window_by_date, cumulative_frame
from paytally.operators.holds import (
    get_hold_activity,
    filter_holds_by_type,
    is_active,
    last_active_day,
)
from paytally.operators.joins import skew_join
from paytally.session import get_shuffle_partitions
from paytally.sources.scratch import materialize

# Approximate limits per salted join key: holds starting on the same day, and holds active on it.
_MAX_SAME_START_HOLDS = 128
_MAX_CONCURRENT_HOLDS = 100_000
# Holds that match on these columns apply to the same funds. The target is a component or a channel.
_HOLD_TARGET_KEY = ("partner_code", "holding_type", "target")


def find_excess_releases(
    holds: DataFrame, releases: DataFrame, ledger_lines: DataFrame
) -> DataFrame:
    """Return component holds whose cumulative releases exceeded the amount withheld on any date."""
    daily_totals_df = (
        get_hold_activity(ledger_lines, releases)
        .groupBy("hold_id", "pay_date")
        .agg(
            sum_or_zero("withheld").alias("withheld"),
            sum_or_zero("released").alias("released"),
        )
    )
    excess = F.sum(F.col("released") - F.col("withheld")).over(
        cumulative_frame(window_by_date("hold_id"))
    )
    over_released_df = (
        daily_totals_df.withColumn("excess", excess)
        .groupBy("hold_id")
        .agg(
            F.min(F.when(F.col("excess") > 0, F.col("pay_date"))).alias(
                "first_excess_date"
            ),
            F.max("excess").cast(MONEY).alias("peak_excess"),
            sum_or_zero("withheld").alias("withheld"),
            sum_or_zero("released").alias("released"),
        )
        .filter("peak_excess > 0")
    )
    hold_partners_df = filter_holds_by_type(holds, codes.ONE_COMPONENT).selectExpr(
        "id AS hold_id", "partner_code"
    )
    return hold_partners_df.join(over_released_df, "hold_id")


def find_expired_holds_with_balance(
    holds: DataFrame, releases: DataFrame, ledger_lines: DataFrame, as_of: date
) -> DataFrame:
    """Return component holds that expired before ``as_of`` with an unreleased balance.

    Withheld funds are not released automatically on expiry. Releases dated after ``as_of`` also
    reduce the balance.
    """
    expired_df = (
        filter_holds_by_type(holds, codes.ONE_COMPONENT)
        .withColumn("ended", last_active_day())
        .filter(F.col("ended") < as_of)
        .selectExpr("id AS hold_id", "partner_code", "type_code", "ended")
    )
    balances_df = (
        get_hold_activity(ledger_lines, releases)
        .groupBy("hold_id")
        .agg(
            sum_or_zero("withheld").alias("withheld"),
            sum_or_zero("released").alias("released"),
        )
        .withColumn("still_held", (F.col("withheld") - F.col("released")).cast(MONEY))
    )
    return expired_df.join(balances_df.filter("still_held > 0"), "hold_id")


def find_overlapping_holds(holds: DataFrame) -> DataFrame:
    """Return pairs of holds on the same partner and target whose active intervals overlap.

    Two holds overlap if and only if one starts while the other is active. Each hold is therefore
    exploded to the start dates it covers in its group and joined to the holds starting on those
    dates, so non-overlapping pairs are never generated. To mitigate skew, large groups are
    partitioned by start date, with starting holds salted by ``salt`` and active holds by ``lane``.
    """
    group_keys = list(_HOLD_TARGET_KEY)
    intervals_df = _get_hold_intervals(holds)
    num_salts = F.ceil(F.col("count") / _MAX_SAME_START_HOLDS).alias("salts")
    start_days_df = (
        intervals_df.groupBy(*group_keys, F.col("start_date").alias("overlap_start"))
        .count()
        .groupBy(group_keys)
        .agg(
            F.collect_list(F.struct("overlap_start", num_salts)).alias("days"),
            F.sum("count").alias("size"),
        )
        .filter("size > 1")
    )
    covered_days = F.inline(
        F.filter("days", lambda day: is_active(day["overlap_start"]))
    )
    num_lanes = F.ceil(F.col("size") / _MAX_CONCURRENT_HOLDS).alias("lanes")
    active_df = materialize(
        skew_join(intervals_df, start_days_df, group_keys).select(
            *group_keys, "id", "start_date", "last_day", num_lanes, covered_days
        )
    )
    join_keys = [*group_keys, "overlap_start", "salt", "lane"]

    def salt_and_repartition(
        df: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        salted_df = df.withColumn(hash_col, F.expr(f"pmod(xxhash64(id), {hash_col}s)"))
        replicated_df = salted_df.withColumn(
            replicate_col, F.expr(f"explode(sequence(0, {replicate_col}s - 1))")
        )
        # Repartition explicitly: AQE would size tasks by the input holds, not the output pairs.
        return replicated_df.repartition(
            get_shuffle_partitions(holds.sparkSession), *join_keys
        ).hint("merge")

    starting_df = salt_and_repartition(
        active_df.filter("start_date = overlap_start"), "salt", "lane"
    )
    return (
        salt_and_repartition(active_df, "lane", "salt")
        .join(
            starting_df.selectExpr(
                *join_keys, "id AS new_id", "last_day AS new_last_day"
            ),
            join_keys,
        )
        # Deduplicate pairs with the same start date, which match in both directions.
        .filter("start_date < overlap_start OR id < new_id")
        .select(
            F.least("id", "new_id").alias("hold_id"),
            F.greatest("id", "new_id").alias("other_hold_id"),
            "partner_code",
            "holding_type",
            "overlap_start",
            F.least("last_day", "new_last_day").alias("overlap_end"),
        )
    )


def count_overlapping_holds(holds: DataFrame) -> DataFrame:
    """Count overlaps for each hold in :func:`find_overlapping_holds` without generating pairs.

    A hold overlaps all others that start by its last day, minus those that end before its first.
    Both are running counts over per-day aggregates, so the window size does not depend on the
    number of holds per day.
    """
    intervals_df = materialize(
        _get_hold_intervals(holds).select(
            *_HOLD_TARGET_KEY, "id", "start_date", "last_day"
        )
    )
    first_day = F.col("start_date")
    last_day = F.coalesce("last_day", F.expr(f"DATE '{date.max}'"))
    day_window = Window.partitionBy(*_HOLD_TARGET_KEY).orderBy("day")
    daily_counts_df = materialize(
        intervals_df.select(
            *_HOLD_TARGET_KEY,
            F.posexplode(F.array(first_day, last_day)).alias("end", "day"),
        )
        .groupBy(*_HOLD_TARGET_KEY, "day")
        .agg(F.sum(1 - F.col("end")).alias("starting"), F.sum("end").alias("ending"))
        .withColumn("started", F.sum("starting").over(cumulative_frame(day_window)))
        .withColumn(
            "ended",
            F.coalesce(F.sum("ending").over(preceding_frame(day_window)), F.lit(0)),
        )
    )
    join_keys = [*_HOLD_TARGET_KEY, "day"]
    for day, count_col in ((first_day, "ended"), (last_day, "started")):
        intervals_df = skew_join(
            intervals_df.withColumn("day", day),
            daily_counts_df.select(*join_keys, count_col),
            join_keys,
        )
    return intervals_df.selectExpr(
        "id AS hold_id",
        "partner_code",
        "holding_type",
        "start_date",
        "last_day",
        "started - ended - 1 AS competitor_count",
    ).filter("competitor_count > 0")


def _get_hold_intervals(holds: DataFrame) -> DataFrame:
    """Return partner holds active for at least one day, with their ``target`` and ``last_day``."""
    is_component_hold = F.col("holding_type") == codes.ONE_COMPONENT
    return (
        filter_holds_by_type(holds, codes.WHOLE_PAYMENT, codes.ONE_COMPONENT)
        .withColumn(
            "target",
            F.when(is_component_hold, F.col("type_code")).otherwise(F.col("channel")),
        )
        .withColumn("last_day", last_active_day())
        .filter(all_not_null(*_HOLD_TARGET_KEY) & is_active(F.col("start_date")))
    )

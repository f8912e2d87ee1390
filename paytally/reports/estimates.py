"""Approximate statistics for the commission feed, using sketches to avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY
from paytally.operators.earnings import classify_commissions
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Pre-merge each group's per-task sketches in this many buckets so no single task merges them all.
_MERGE_BUCKETS = 64
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this round-trip through a sketch's doubles without losing cents.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13

HEAVY_HITTER_SHARE = 0.01


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HLL sketches into an order-independent distinct count estimate.

    An unmerged sketch uses an estimator that depends on insertion order. Unioning the sketch with
    itself disables that estimator.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def distinct_counts(commissions: DataFrame) -> DataFrame:
    """Estimate the distinct policies and partners earning commission by channel, month and overall.

    Sketches are built only at the channel-month grain, then merged to produce the subtotals.
    """
    sketches = (
        commissions.filter(all_not_null("channel", "pay_date"))
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("channel", F.trunc("pay_date", "month").alias("pay_month"), "lane")
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg("policy_no", _DISTINCT_PRECISION).alias("policies"),
            F.hll_sketch_agg("partner_code", _DISTINCT_PRECISION).alias("partners"),
        )
    )
    # A cube over empty input has no grand total, so add a zero-count row, kept only at that level.
    placeholder_df = commissions.sparkSession.sql("SELECT 0L AS items")
    return (
        sketches.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("channel", "pay_month")
        .agg(
            F.sum("items").alias("item_count"),
            _estimate_distinct_count("policies").alias("policy_count"),
            _estimate_distinct_count("partners").alias("partner_count"),
            (F.grouping("channel") + F.grouping("pay_month") == 2).alias("overall"),
        )
        .filter("item_count > 0 OR overall")
        .drop("overall")
    )


def estimate_item_quantiles(commissions: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of item amounts by channel and class."""
    amount = F.col("com_amount")
    double_amount = F.col("com_amount").cast("double")
    approx_quantiles = F.percentile_approx(
        double_amount, [*_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    group_key = F.struct("channel", "type_code").alias("group")
    items = classify_commissions(commissions.filter(all_not_null("com_amount")))
    summaries = materialize(
        items.groupBy(group_key).agg(
            F.count("*").alias("item_count"),
            F.min(amount).alias("lowest"),
            approx_quantiles.alias("estimates"),
            F.max(amount).alias("highest"),
        )
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)
    }
    # Large estimates can lose cents as doubles, so match them back to a source decimal amount.
    # File statistics let the scan skip the smaller amounts.
    precision_limit = F.lit(_MAX_EXACT_DOUBLE_AMOUNT).cast(MONEY)
    large_items = items.filter(
        (amount >= precision_limit) | (amount <= -precision_limit)
    ).select(group_key, amount)
    exact_amounts = (
        skew_join(large_items, summaries, ["group"])
        .groupBy("group")
        .agg(
            *(
                F.min(F.when(double_amount == value, amount)).alias(name)
                for name, value in estimates.items()
            )
        )
    )
    quantiles = (
        F.coalesce(name, value.cast(MONEY)).alias(name)
        for name, value in estimates.items()
    )
    return summaries.join(exact_amounts, "group", "left").select(
        "group.*", "item_count", "lowest", *quantiles, "highest"
    )


def find_heavy_hitters(
    commissions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the partners with at least ``min_share`` of all items, with their exact counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    Only those are counted individually, so the shuffle does not grow with the number of partners.
    """
    items = commissions.filter(all_not_null("partner_code")).select("partner_code")
    candidates = items.freqItems(["partner_code"], min_share / 2).first()[0]
    partner = F.col("partner_code")
    counts = items.groupBy(
        F.when(partner.isin(candidates), partner).alias("partner_code")
    ).agg(F.count("*").alias("item_count"))
    return (
        counts.agg(
            F.collect_list(F.struct("partner_code", "item_count")).alias("candidates"),
            F.sum("item_count").alias("total_items"),
        )
        .select(F.inline("candidates"), "total_items")
        .filter(
            partner.isNotNull()
            & (F.col("item_count") / F.col("total_items") >= min_share)
        )
    )

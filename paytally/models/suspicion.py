"""Rank partners by an anomaly score over their payment mix.

Each signal is an amount measured relative to the partner's commission. The ratio is smoothed by
adding the average partner's amounts to the numerator and denominator, so that a single outlier at
a small partner does not outrank a pattern at a large one. Only positive deviations are scored.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.audits.statements import transfer_excess
from paytally.functions.columns import all_not_null
from paytally.functions.money import positive_part, sum_or_zero
from paytally.models.linear import DECIMALS, standardize_columns
from paytally.operators.joins import flag_matches
from paytally.operators.ordering import add_row_numbers
from paytally.sources.scratch import materialize

SIGNALS = (
    "manual_income",
    "released",
    "released_without_hold",
    "taken_back",
    "excess_transfers",
)


def aggregate_signal_amounts(
    commissions: DataFrame,
    adjustments: DataFrame,
    holds: DataFrame,
    releases: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Sum gross ``commission`` and each signal amount per partner."""
    keyed_holds = holds.withColumnRenamed("id", "hold_ref_id")
    flagged_releases = flag_matches(
        releases, keyed_holds, ["hold_ref_id", "partner_code"], "has_hold"
    )
    positive_amount = positive_part("amount")
    signal_dfs = (
        commissions.select(
            "partner_code",
            positive_part("com_amount").alias("commission"),
            positive_part(-F.col("com_amount")).alias("taken_back"),
        ),
        adjustments.select("partner_code", positive_amount.alias("manual_income")),
        flagged_releases.select(
            "partner_code",
            positive_amount.alias("released"),
            F.when(~F.col("has_hold"), positive_amount).alias("released_without_hold"),
        ),
        history.select(
            "partner_code", positive_part(transfer_excess()).alias("excess_transfers")
        ),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), signal_dfs)
        .filter(all_not_null("partner_code"))
        .groupBy("partner_code")
        .agg(*(sum_or_zero(name).alias(name) for name in ("commission", *SIGNALS)))
    )


def rank_for_review(amounts: DataFrame) -> DataFrame:
    """Add each partner's anomaly ``score``, strongest signal and 1-based ``review_rank``."""
    amounts = materialize(amounts)
    means = amounts.agg(
        *(F.avg(name).alias(name) for name in ("commission", *SIGNALS))
    ).first()

    def log_scale(name: str) -> Column:
        return F.log1p(F.col(name) / float(means[name] or 1))

    log_ratios = {
        f"{name}_excess": log_scale(name) - log_scale("commission") for name in SIGNALS
    }
    features = amounts.withColumns(log_ratios)
    signal_scores = [
        F.greatest(z, F.lit(0)) for z in standardize_columns(features, list(log_ratios))
    ]
    score = F.round(F.sqrt(sum(z**2 for z in signal_scores)), DECIMALS)
    top_position = F.array_position(
        F.array(*signal_scores), F.greatest(*signal_scores)
    ).cast("int")
    main_signal = F.when(score > 0, F.element_at(F.lit(list(SIGNALS)), top_position))
    scored = features.select(
        *amounts.columns, score.alias("score"), main_signal.alias("main_signal")
    )
    return add_row_numbers(
        scored, "review_rank", F.desc("score"), "partner_code"
    ).select(
        "review_rank", "partner_code", "score", "main_signal", "commission", *SIGNALS
    )

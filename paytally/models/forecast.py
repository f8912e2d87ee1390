"""Forecast each partner's commission for a month from the preceding months.

Much commission is recurring: commission on monthly premiums from last month and on quarterly
premiums from three months ago is likely to repeat. The rest is new business, approximated by the
recent mean amount and item count. A single regression over all partners fits the weights, with
every earlier month as a training target. It minimises absolute error to be robust to outliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import month_number, all_not_null
from paytally.functions.money import sum_or_zero
from paytally.models.linear import fit_lad_regression, weighted_sum
from paytally.sources.scratch import materialize

LEVEL_MONTHS = 6

# Before any fitting, the forecast is the recent monthly mean.
_INITIAL_WEIGHTS = {
    "monthly_due": 0.0,
    "quarterly_due": 0.0,
    "mean_amount": 1.0,
    "mean_items": 0.0,
}
# Residuals below this amount are weighted equally.
_TOLERANCE = 50.0


def build_training_examples(
    commissions: DataFrame, month: date, lookback_months: int
) -> DataFrame:
    """Build lagged features and actuals per partner and ``origin`` (months before the target)."""
    amount = F.col("com_amount")
    frequency = F.col("frequency")
    months_ago = month_number(F.lit(month)) - month_number("pay_date")
    monthly_totals = (
        commissions.filter(all_not_null("partner_code") & (months_ago >= 0))
        .groupBy("partner_code", months_ago.alias("age"))
        .agg(
            sum_or_zero(amount).alias("amount"),
            sum_or_zero(
                amount, (amount > 0) & (frequency == codes.MONTHLY_PREMIUM)
            ).alias("monthly"),
            sum_or_zero(
                amount, (amount > 0) & (frequency == codes.QUARTERLY_PREMIUM)
            ).alias("quarterly"),
            F.count("*").alias("items"),
        )
    )
    lag = F.col("age") - F.col("origin")
    in_lookback = lag.between(1, lookback_months)
    # Each month feeds its own example and the next few. Adding origin 0 ensures a forecast row.
    origins = F.sequence(
        F.greatest(F.col("age") - max(lookback_months, 3), F.lit(0)), "age"
    )
    available_months = F.least(
        F.col("oldest") - F.col("origin"), F.lit(lookback_months)
    )
    return (
        monthly_totals.withColumn(
            "oldest", F.max("age").over(Window.partitionBy("partner_code"))
        )
        .withColumn("origin", F.explode(F.array_union(origins, F.array(F.lit(0)))))
        .filter("origin < oldest")
        .groupBy("partner_code", "oldest", "origin")
        .agg(
            sum_or_zero("amount", lag == 1).alias("last_month"),
            sum_or_zero("amount", lag == 0).alias("actual"),
            sum_or_zero("monthly", lag == 1, "double").alias("monthly_due"),
            sum_or_zero("quarterly", lag == 3, "double").alias("quarterly_due"),
            (sum_or_zero("amount", in_lookback, "double") / available_months).alias(
                "mean_amount"
            ),
            (sum_or_zero("items", in_lookback, "double") / available_months).alias(
                "mean_items"
            ),
        )
    )


def compute_commission_forecasts(
    commissions: DataFrame,
    partners: DataFrame,
    month: date,
    lookback_months: int = LEVEL_MONTHS,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` for each registered partner with earlier items.

    The model is trained on all months before ``month``; later items do not affect it. Trailing
    means cover the previous ``lookback_months``, or the partner's full history if that is shorter.
    """
    examples = build_training_examples(commissions, month, lookback_months)
    examples = materialize(examples.join(partners, "partner_code", "left_semi"))
    # Noise grows with the square root of volume. Unweighted, one large partner would dominate.
    sample_weight = 1 / F.sqrt(1 + F.col("mean_items"))
    training_df = examples.filter("origin > 0").withColumn("importance", sample_weight)
    weights = fit_lad_regression(training_df, "actual", _INITIAL_WEIGHTS, _TOLERANCE)
    forecast = F.round(weighted_sum(weights), 2).alias("forecast")
    return examples.filter("origin = 0").select(
        "partner_code", "last_month", "actual", forecast
    )

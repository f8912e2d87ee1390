"""Score each account's risk of closing a month in debt, by logistic regression on its history."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.windows import window_by_date, cumulative_frame
from paytally.models.linear import DECIMALS, weighted_sum
from paytally.sources.schemas import ACCOUNT_KEY
from paytally.sources.scratch import materialize

_FEATURES = ("debt_depth", "credit_height", "debt_frequency", "usual_level")


def _build_monthly_features(history: DataFrame, month: date) -> DataFrame:
    """Build monthly account features before ``month``, labelled with the next month's outcome."""
    monthly_balances = (
        history.filter(all_not_null(*ACCOUNT_KEY, "ending_balance"))
        .filter(F.col("pay_date") < F.add_months(F.lit(month), 1))
        .groupBy(*ACCOUNT_KEY, F.trunc("pay_date", "month").alias("pay_date"))
        .agg(
            (F.min("ending_balance") < 0).alias("owed"),
            F.max(F.struct("pay_date", "ending_balance"))["ending_balance"].alias(
                "balance"
            ),
        )
    )
    # Use a signed log because balances span many orders of magnitude and can be negative.
    log_balance = F.signum("balance") * F.log1p(F.abs("balance"))
    account_window = window_by_date(*ACCOUNT_KEY)
    return monthly_balances.select(
        *ACCOUNT_KEY,
        "pay_date",
        F.greatest(-log_balance, F.lit(0)).alias("debt_depth"),
        F.greatest(log_balance, F.lit(0)).alias("credit_height"),
        F.avg(F.col("owed").cast("int"))
        .over(cumulative_frame(account_window))
        .alias("debt_frequency"),
        F.avg(log_balance).over(cumulative_frame(account_window)).alias("usual_level"),
        F.lead("owed").over(account_window).alias("in_debt"),
        F.coalesce(F.lead("pay_date").over(account_window) < month, F.lit(False)).alias(
            "is_past"
        ),
    ).filter(F.col("pay_date") < month)


def _fit_log_odds(examples: DataFrame) -> Column:
    total_count, debt_count = examples.agg(F.count("*"), F.count_if("in_debt")).first()
    if debt_count in (0, total_count):
        # Fitting requires both classes, so fall back to the smoothed base rate.
        return F.lit(math.log((debt_count + 1) / (total_count - debt_count + 1)))
    training_df = examples.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("in_debt").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(training_df)
    return weighted_sum(dict(zip(_FEATURES, model.coefficients))) + round(
        model.intercept, DECIMALS
    )


def score_debt_risk(history: DataFrame, month: date) -> DataFrame:
    """Return each account's debt ``risk`` for ``month`` and, if known, its ``in_debt`` outcome.

    Statements dated in or after that month do not affect the risk score.
    """
    features_df = materialize(_build_monthly_features(history, month.replace(day=1)))
    risk = 1 / (1 + F.exp(-_fit_log_odds(features_df.filter("is_past"))))
    return features_df.filter("NOT is_past").select(
        *ACCOUNT_KEY, "in_debt", risk.alias("risk")
    )

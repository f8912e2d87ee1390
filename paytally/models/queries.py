"""Named queries that run the models on a directory of input tables. Results are deterministic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally import defaults
from paytally.models import clawback, debt, entry_types, forecast, segments, suspicion
from paytally.sources.inputs import Inputs


def forecast_commission(
    spark: SparkSession,
    data_dir: str,
    month: date = defaults.CURRENT_MONTH,
    level_months: int = forecast.LEVEL_MONTHS,
) -> DataFrame:
    """Forecast each partner's commission for the month, for settlement cash planning."""
    inputs = Inputs.from_folder(spark, data_dir)
    return forecast.compute_commission_forecasts(
        inputs.commissions, inputs.partners, month, level_months
    )


def predict_debt(
    spark: SparkSession, data_dir: str, month: date = defaults.CURRENT_MONTH
) -> DataFrame:
    """Score each account's risk of closing the month in debt, to decide where to place holds."""
    return debt.score_debt_risk(
        Inputs.from_folder(spark, data_dir).statement_history, month
    )


def suggest_adjustment_type(
    spark: SparkSession, data_dir: str, learn_before: date = defaults.YEAR_START
) -> DataFrame:
    """Suggest a pay type for manual entries, since an entry without one never gets paid."""
    inputs = Inputs.from_folder(spark, data_dir)
    return entry_types.suggest_types(inputs.adjustments, learn_before)


def partner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster partners by commission volume and mix, as a basis for designing pay schemes."""
    inputs = Inputs.from_folder(spark, data_dir)
    return segments.segment_partners(
        segments.build_partner_profiles(inputs.commissions, inputs.partners)
    )


def predict_commission_clawback(
    spark: SparkSession, data_dir: str, backtest_from: date | None = None
) -> DataFrame:
    """Estimate the first-year commission clawback for each policy, to size holds."""
    commissions = Inputs.from_folder(spark, data_dir).commissions
    return clawback.estimate_clawbacks(commissions, backtest_from)


def suspicious_partner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by unusual manual income, releases and clawbacks, for review before payment."""
    inputs = Inputs.from_folder(spark, data_dir)
    signal_amounts = suspicion.aggregate_signal_amounts(
        inputs.commissions,
        inputs.adjustments,
        inputs.holds,
        inputs.releases,
        inputs.statement_history,
    )
    return suspicion.rank_for_review(signal_amounts)

"""Estimate the expected clawback of each policy's first-year commission.

Commission is clawed back when a policy lapses early. Recent policies have not had time to lapse
(right censoring), so the raw lapse ratio would understate the risk. This model uses a life table
instead: the lapse rate for each month of policy age, among policies that reached that age. The
rates are then scaled by each partner's own lapse experience, weighted by its credibility.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.classes import commission_class
from paytally.functions.columns import month_number, all_not_null
from paytally.functions.money import MONEY, PERCENT, RAW_TOTAL, sum_or_zero
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

# Number of months that first-year commission is at risk. Later lapses count in the final month.
_HORIZON_MONTHS = 12
# Expected lapse count at which the observed experience of a partner or policy age gets the same
# weight as the overall rate.
_CREDIBILITY = 3.0
# Percentile of the policies' last item months that marks the end of the observation period. Using
# a percentile prevents a few mistyped dates from inflating every policy's age.
_RECORDED_SHARE = 0.999


def get_first_year_policies(
    commissions: DataFrame, before: date | None = None
) -> DataFrame:
    """Return each policy with first-year commission, including its ``age`` in months at risk.

    Single premiums are excluded: they are a separate class, unaffected by first-year holds. A
    policy is at risk until it has ``lapsed`` (its first negative item) or ``renewed``. All items
    are used by default. To backtest on earlier items only, set ``before`` to the first of a month.
    """
    amount = F.col("com_amount")
    earned_date = F.coalesce("cutoff_date", "pay_date")
    earned_month = month_number(earned_date)
    is_first_year = commission_class() == codes.FIRST_YEAR_COMMISSION
    is_instalment = commission_class().isin(
        codes.FIRST_YEAR_COMMISSION, codes.RENEWAL_COMMISSION
    )
    items = commissions.filter(all_not_null("policy_no") & is_instalment)
    policies = materialize(
        (items.filter(earned_date < before) if before else items)
        .groupBy("partner_code", "policy_no")
        .agg(
            F.bool_or(is_first_year).alias("has_first_year"),
            F.min(earned_month).alias("first_month"),
            F.max(earned_month).alias("last_month"),
            F.min(F.when(is_first_year & (amount < 0), earned_month)).alias("lapse"),
            F.min(F.when(~is_first_year, earned_month)).alias("renewal"),
            F.bool_or(~is_first_year).alias("renewed"),
            sum_or_zero(amount, is_first_year & (amount > 0)).alias("earned"),
            sum_or_zero(-amount, is_first_year & (amount < 0)).alias("taken_back"),
        )
        .filter("has_first_year")
    )
    if before:
        as_of_month = month_number(F.lit(before)) - 1
    else:
        as_of_month = F.lit(
            policies.agg(F.ceil(F.percentile("last_month", _RECORDED_SHARE))).first()[0]
        )
    age = F.greatest(
        F.coalesce("lapse", "renewal", as_of_month) - F.col("first_month"), F.lit(0)
    )
    return policies.select(
        "partner_code",
        "policy_no",
        F.least(age, F.lit(_HORIZON_MONTHS)).alias("age"),
        (F.col("taken_back") > 0).alias("lapsed"),
        "renewed",
        "earned",
        "taken_back",
    )


def _build_life_table(policies: DataFrame) -> tuple[list[float], float]:
    """Return the cumulative hazard by age and the severity (share of commission lost on lapse).

    Rates for ages with few policies at risk are smoothed towards the overall rate.
    """
    is_lapsed = F.col("lapsed")
    cohorts = (
        policies.groupBy("age")
        .agg(
            F.count("*").alias("policies"),
            F.count_if(is_lapsed).alias("lapses"),
            sum_or_zero("earned", is_lapsed, RAW_TOTAL).alias("at_stake"),
            sum_or_zero(F.least("taken_back", "earned"), dtype=RAW_TOTAL).alias("lost"),
        )
        .collect()
    )
    lapses_by_age = {cohort.age: cohort.lapses for cohort in cohorts}
    if not any(lapses_by_age.values()):
        return [0.0] * (_HORIZON_MONTHS + 1), 0.0
    at_risk_counts = [
        sum(cohort.policies for cohort in cohorts if cohort.age >= age)
        for age in range(_HORIZON_MONTHS + 1)
    ]
    overall_rate = sum(lapses_by_age.values()) / sum(at_risk_counts)
    hazard_rates = (
        (lapses_by_age.get(age, 0) + _CREDIBILITY)
        / (count + _CREDIBILITY / overall_rate)
        for age, count in enumerate(at_risk_counts)
    )
    severity = sum(cohort.lost for cohort in cohorts) / sum(
        cohort.at_stake for cohort in cohorts
    )
    return list(accumulate(hazard_rates)), float(severity)


def estimate_clawbacks(commissions: DataFrame, month: date | None = None) -> DataFrame:
    """Estimate each policy's future clawback on the commission it has earned to date.

    ``hold_percent`` is the hold needed to cover that amount. For backtests, items from ``month``
    onwards are excluded.
    """
    policies = get_first_year_policies(commissions, month and month.replace(day=1))
    # Policies with only debits started before the available history, so their age is unreliable.
    observed_policies = policies.filter("earned > 0")
    cumulative_hazard, severity = _build_life_table(observed_policies)
    hazard_to_date = F.lit(cumulative_hazard)[F.col("age")]
    expected_lapses = F.sum(hazard_to_date.cast("decimal(18,12)"))
    experience_factors = observed_policies.groupBy("partner_code").agg(
        (
            (F.count_if("lapsed") + _CREDIBILITY) / (expected_lapses + _CREDIBILITY)
        ).alias("record")
    )
    remaining_hazard = (cumulative_hazard[-1] - hazard_to_date) * F.coalesce(
        "record", F.lit(1)
    )
    risk = F.when(F.expr("lapsed OR renewed"), 0).otherwise(
        1 - F.exp(-remaining_hazard)
    )
    return skew_join(policies, experience_factors, ["partner_code"], "left").select(
        *policies.columns,
        risk.alias("lapse_risk"),
        (risk * severity * F.col("earned")).cast(MONEY).alias("expected_clawback"),
        (risk * severity * 100).cast(PERCENT).alias("hold_percent"),
    )

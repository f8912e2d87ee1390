"""Money that is kept back, from one pay component or from the whole payment, and its release."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import constant_array, all_not_null
from paytally.functions.money import (
    MONEY,
    round_to_cents,
    fraction,
    or_zero,
    percent_of,
    sum_or_zero,
)
from paytally.operators.joins import force_shuffle_join, skew_join
from paytally.operators.ledger import (
    same_day_date_columns,
    data_type_column,
    exclude_agent_rows,
)
from paytally.sources.schemas import ACCOUNT_KEY


def filter_holds_by_type(holds: DataFrame, *kinds: str) -> DataFrame:
    """The holds with one of the holding types that are placed on a partner, not on an agent."""
    return exclude_agent_rows(holds).filter(F.col("holding_type").isin(*kinds))


def last_active_day() -> Column:
    """The day before a hold's release, or else its end date; null if it runs forever."""
    return F.coalesce(F.date_sub("release_date", 1), "end_date")


def is_active(day: Column) -> Column:
    """Whether a hold is in force on the day."""
    return day.between(F.col("start_date"), F.coalesce(last_active_day(), day))


def active_holds(
    holds: DataFrame, kinds: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Each hold of the given kinds, once for every date (``pay_date``) on which it is in force."""
    active_dates = F.explode(F.filter(constant_array(dates, "date"), is_active))
    begun = holds.filter(F.col("start_date") <= max(dates, default=None))
    return filter_holds_by_type(begun, *kinds).withColumn("pay_date", active_dates)


def _held_amount(base: str) -> Column:
    """A fixed amount, due even without earnings, or else a percentage of positive earnings."""
    share = F.when(
        F.col(base) > 0, percent_of(F.col(base), F.col("hold_value"))
    ).otherwise(0)
    return F.when(
        F.col("value_type") == codes.FIXED_AMOUNT, round_to_cents("hold_value")
    ).otherwise(share)


def hold_base(earnings: DataFrame) -> DataFrame:
    """What each partner earns of each pay type in a period, over all channels."""
    key = ("pay_date", "partner_code", "type_code")
    return (
        earnings.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(sum_or_zero("amount").alias("base"))
    )


def component_hold_lines(
    holds: DataFrame, base: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """One negative line of the held component for each date and component hold in force."""
    active = active_holds(holds, [codes.ONE_COMPONENT], dates)
    key = ["pay_date", "partner_code", "type_code"]
    return skew_join(active, force_shuffle_join(base), key, "left").select(
        F.col("id").alias("ref_id"),
        *same_day_date_columns("pay_date"),
        *ACCOUNT_KEY,
        "channel_name",
        "type_code",
        (-_held_amount("base")).alias("amount"),
        data_type_column(codes.HOLD_COMP),
    )


def join_releases_to_holds(releases: DataFrame, holds: DataFrame) -> DataFrame:
    """The releases that name one of the holds, with the ``type_code`` of the hold."""
    types = holds.selectExpr("id AS hold_ref_id", "type_code")
    return skew_join(releases, force_shuffle_join(types), ["hold_ref_id"])


def _build_release_lines(
    releases: DataFrame, holds: DataFrame, data_type: str
) -> DataFrame:
    return join_releases_to_holds(
        releases.filter(all_not_null("cutoff_date")), holds
    ).select(
        F.col("id").alias("ref_id"),
        *same_day_date_columns("cutoff_date"),
        *ACCOUNT_KEY,
        "channel_name",
        "type_code",
        "amount",
        data_type_column(data_type),
    )


def release_lines(releases: DataFrame, holds: DataFrame) -> DataFrame:
    """Pay each release of a component hold as that component, unchecked against what was held."""
    return _build_release_lines(
        releases, filter_holds_by_type(holds, codes.ONE_COMPONENT), codes.RELEASE_COMP
    )


def build_partner_release_lines(releases: DataFrame, holds: DataFrame) -> DataFrame:
    """One line for each release of a whole-payment hold. It has no type, as it is not income."""
    whole = filter_holds_by_type(holds, codes.WHOLE_PAYMENT)
    return _build_release_lines(releases, whole, codes.RELEASE_PARTNER).drop(
        "type_code"
    )


def partner_hold_lines(
    holds: DataFrame, totals: DataFrame, partners: DataFrame
) -> DataFrame:
    """One positive, untyped line for each whole-payment hold in force when its account is settled.

    The hold applies to the account's taxable ``income``, and only for registered partners.
    """
    incomes = totals.groupBy("pay_date", *ACCOUNT_KEY).agg(
        sum_or_zero("taxable_income_m").alias("income")
    )
    whole = filter_holds_by_type(holds, codes.WHOLE_PAYMENT)
    registered = skew_join(whole, force_shuffle_join(partners), ["partner_code"])
    percentage = F.when(F.col("value_type") == codes.PERCENTAGE, fraction("hold_value"))
    return (
        skew_join(registered, force_shuffle_join(incomes), ACCOUNT_KEY)
        .filter(is_active(F.col("pay_date")))
        .select(
            F.col("id").alias("ref_id"),
            *same_day_date_columns("pay_date"),
            *ACCOUNT_KEY,
            "channel_name",
            "partner_name",
            "income",
            percentage.alias("percentage"),
            _held_amount("income").alias("amount"),
            data_type_column(codes.HOLD_PARTNER),
        )
    )


def aggregate_hold_movements(lines: DataFrame) -> DataFrame:
    """What whole-payment hold and release lines add up to for each account and period."""
    data_type = F.col("data_type")
    return (
        lines.filter(all_not_null(*ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY, "pay_date")
        .agg(
            sum_or_zero("amount", data_type == codes.HOLD_PARTNER).alias(
                "hold_payment_m"
            ),
            sum_or_zero("amount", data_type == codes.RELEASE_PARTNER).alias(
                "release_payment"
            ),
        )
    )


def held_balance_delta() -> Column:
    """By how much a period raises the held balance."""
    return or_zero("hold_payment_m") - or_zero("release_payment")


def roll_holds(statements: DataFrame) -> DataFrame:
    """Move the opening held balance on by the period's holds and releases. It may turn negative."""
    balance = or_zero("hold_payment_y") + held_balance_delta()
    return statements.withColumn("hold_payment_y", balance.cast(MONEY))


def get_hold_activity(ledger_lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Every dated posting (``withheld``) and release (``released``) under its ``hold_id``."""
    postings = ledger_lines.filter(F.col("data_type") == codes.HOLD_COMP)
    withheld = postings.selectExpr(
        "ref_id AS hold_id", "pay_date", "-amount AS withheld"
    )
    released = releases.selectExpr(
        "hold_ref_id AS hold_id", "cutoff_date AS pay_date", "amount AS released"
    )
    activity = withheld.unionByName(released, allowMissingColumns=True)
    return activity.filter(all_not_null("hold_id", "pay_date"))

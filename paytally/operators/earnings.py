"""Build ledger lines for partner earnings: bonuses, commission and manual adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.classes import commission_class
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, round_to_cents, round_to_whole_units
from paytally.operators.joins import force_shuffle_join, skew_join
from paytally.operators.ledger import same_day_date_columns, data_type_column
from paytally.rules import CURRENT_RULES, Rules
from paytally.sources.schemas import ACCOUNT_KEY, ENTRY_DETAIL_COLUMNS

# Join key between a bonus result and its scheme.
RESULT_KEY = ("result_code", "partner_code", "channel")


def filter_partner_schemes(schemes: DataFrame) -> DataFrame:
    """Return partner-level schemes, excluding agent schemes."""
    return schemes.filter(
        (F.col("cnb_type") == codes.PARTNER_SCHEME) & all_not_null("partner_code")
    )


def bonus_amount() -> Column:
    """Return the bonus payout in whole units. It is rounded to cents first, so 10.495 pays 11."""
    return round_to_whole_units(round_to_cents("result_value"))


def bonus_lines(bonus_results: DataFrame, schemes: DataFrame) -> DataFrame:
    """Build one line per matching result and partner scheme, payable on the calculation date."""
    results = bonus_results.filter(all_not_null("calculate_date"))
    partner_schemes = filter_partner_schemes(schemes).withColumnRenamed(
        "code", "result_code"
    )
    return skew_join(results, force_shuffle_join(partner_schemes), RESULT_KEY).select(
        F.col("calculate_date").alias("pay_date"),
        "cutoff_date",
        "calculate_date",
        *ACCOUNT_KEY,
        "channel_name",
        F.col("bonus_type").alias("type_code"),
        F.col("result_code").alias("bonus_code"),
        bonus_amount().alias("amount"),
        data_type_column(codes.SYSTEM),
    )


def _filter_commission_schemes(
    schemes: DataFrame, gl_mapping: DataFrame, own_channel: bool
) -> DataFrame:
    """Return partner schemes whose pay type maps to commission, in their own or any ``channel``.

    Unlike on the statement, the type group only matches in upper case here.
    """
    commission_mapping = gl_mapping.filter(F.col("type_group") == codes.COMMISSION)
    pay_types = commission_mapping.selectExpr("type_code AS bonus_type", "channel")
    if own_channel:
        return skew_join(
            filter_partner_schemes(schemes), pay_types, ["bonus_type", "channel"]
        )
    return skew_join(
        filter_partner_schemes(schemes).drop("channel"), pay_types, ["bonus_type"]
    )


def _select_calendar_rows(scheme_calendar: DataFrame) -> DataFrame:
    dated_rows = scheme_calendar.filter(all_not_null("cutoff_date"))
    return dated_rows.selectExpr(
        "cnb_code AS code", *ACCOUNT_KEY, "cutoff_date AS pay_date"
    )


def match_commission_schemes(
    schemes: DataFrame, scheme_calendar: DataFrame, gl_mapping: DataFrame
) -> DataFrame:
    """Join commission schemes to their due dates, with the number of matching calendar rows.

    Under the current rules a calendar row matches every scheme with the same code, regardless of
    partner, and it is the calendar row's channel that must map to commission. The calendar is
    aggregated before the join to avoid a fan-out on codes shared by many partners.
    """
    grouped_calendar = _select_calendar_rows(scheme_calendar).groupBy(
        "code", "channel", "pay_date"
    )
    match_counts = force_shuffle_join(
        grouped_calendar.agg(F.count("*").alias("match_count"))
    )
    commission_schemes = _filter_commission_schemes(
        schemes, gl_mapping, own_channel=False
    )
    return skew_join(commission_schemes, match_counts, ["code", "channel"])


def get_commission_due_dates(
    schemes: DataFrame, scheme_calendar: DataFrame, gl_mapping: DataFrame
) -> DataFrame:
    """Return the ``due_dates`` of each partner matched by :func:`match_commission_schemes`.

    When match counts are not needed, aggregating dates into sets shuffles far less data.
    """
    grouped_calendar = _select_calendar_rows(scheme_calendar).groupBy("code", "channel")
    commission_schemes = _filter_commission_schemes(
        schemes, gl_mapping, own_channel=False
    )
    return (
        skew_join(
            commission_schemes,
            grouped_calendar.agg(F.collect_set("pay_date").alias("days")),
            ["code", "channel"],
        )
        .select("partner_code", F.explode("days").alias("pay_date"))
        .groupBy("partner_code")
        .agg(F.collect_set("pay_date").alias("due_dates"))
    )


def commission_eligibility(
    schemes: DataFrame,
    scheme_calendar: DataFrame,
    gl_mapping: DataFrame,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Return the partners eligible for commission on each date, with channel name and match count.

    With ``dedupe_eligibility`` only the partner's own calendar rows match, there is one row for
    each channel that is due, and ``match_count`` is always 1.
    """
    if not rules.dedupe_eligibility:
        return (
            match_commission_schemes(schemes, scheme_calendar, gl_mapping)
            .groupBy("pay_date", "partner_code", "channel_name")
            .agg(F.sum("match_count").alias("match_count"))
        )
    max_channel_name = F.max("channel_name").alias("channel_name")
    commission_schemes = _filter_commission_schemes(
        schemes, gl_mapping, own_channel=True
    )
    unique_schemes = commission_schemes.groupBy("code", *ACCOUNT_KEY).agg(
        max_channel_name
    )
    return (
        skew_join(
            force_shuffle_join(_select_calendar_rows(scheme_calendar)),
            unique_schemes,
            ["code", *ACCOUNT_KEY],
        )
        .groupBy("pay_date", *ACCOUNT_KEY)
        .agg(max_channel_name, F.lit(1).cast("bigint").alias("match_count"))
    )


def classify_commissions(commissions: DataFrame) -> DataFrame:
    """Add ``type_code``: single premium, first year or renewal."""
    return commissions.withColumn("type_code", commission_class())


def commission_lines(
    commissions: DataFrame, eligibility: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Sum eligible partners' commission items by earning period, channel and class.

    Items are aggregated first and the totals multiplied by ``match_count``, so individual items
    are never shuffled.
    """
    totals = (
        classify_commissions(commissions)
        .groupBy("pay_date", "cutoff_date", *ACCOUNT_KEY, "type_code")
        .agg(F.sum("com_amount").alias("earned"))
    )
    payee_key = ACCOUNT_KEY if rules.dedupe_eligibility else ["partner_code"]
    return totals.join(
        force_shuffle_join(eligibility), ["pay_date", *payee_key]
    ).select(
        "pay_date",
        "cutoff_date",
        F.col("cutoff_date").alias("calculate_date"),
        *ACCOUNT_KEY,
        "channel_name",
        "type_code",
        (F.col("earned") * F.col("match_count")).cast(MONEY).alias("amount"),
        data_type_column(codes.SYSTEM),
    )


def adjustment_lines(adjustments: DataFrame) -> DataFrame:
    """Build one line per dated adjustment. Agent adjustments are posted to the agent's partner."""
    return adjustments.filter(all_not_null("cutoff_date")).select(
        F.col("id").alias("ref_id"),
        *same_day_date_columns("cutoff_date"),
        *ACCOUNT_KEY,
        "channel_name",
        "type_code",
        "type_group",
        "amount",
        *ENTRY_DETAIL_COLUMNS,
        data_type_column(codes.ADHOC),
    )

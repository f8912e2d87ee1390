"""Audits of scheme and calendar configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.operators.cutoffs import aggregate_closing_days
from paytally.operators.earnings import get_commission_due_dates
from paytally.operators.graph import connected_components
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize


def find_calendar_conflicts(
    calendar: DataFrame,
    schemes: DataFrame,
    scheme_calendar: DataFrame,
    gl_mapping: DataFrame,
) -> DataFrame:
    """Find dates that are closing dates or due dates, but not both, for partners on commission."""
    closing_dates = F.coalesce("closing_days", F.array())
    mismatched_dates = F.concat(
        F.array_except("due_dates", closing_dates),
        F.array_except(closing_dates, "due_dates"),
    )
    is_due = F.array_contains("due_dates", F.col("cutoff_date"))
    return (
        get_commission_due_dates(schemes, scheme_calendar, gl_mapping)
        .join(aggregate_closing_days(calendar), "partner_code", "left")
        .withColumn("cutoff_date", F.explode(mismatched_dates))
        .withColumn(
            "problem", F.when(is_due, "due_not_closing").otherwise("closes_not_due")
        )
        .select("partner_code", "cutoff_date", "problem")
    )


def group_linked_partners(schemes: DataFrame, scheme_calendar: DataFrame) -> DataFrame:
    """Group partners that share scheme codes, directly or transitively.

    Each partner using a code is linked to the one with the lowest partner code rather than to all
    the others, so a code yields at most one edge per partner. Partners with no shared codes are
    excluded from the connected components computation.
    """
    scheme_usage = materialize(
        schemes.select("partner_code", "code")
        .union(scheme_calendar.select("partner_code", "cnb_code"))
        .filter(all_not_null("partner_code", "code"))
        .distinct()
    )
    shared_codes = (
        scheme_usage.groupBy("code")
        .agg(F.min("partner_code").alias("neighbour"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = skew_join(scheme_usage, shared_codes, ["code"]).selectExpr(
        "partner_code AS node", "neighbour"
    )
    members = materialize(connected_components(edges)).withColumnRenamed(
        "node", "partner_code"
    )
    groups = members.groupBy("component").agg(
        F.min("partner_code").alias("first_member"), F.count("*").alias("member_count")
    )
    return (
        scheme_usage.select("partner_code")
        .distinct()
        .join(skew_join(members, groups, ["component"]), "partner_code", "left")
        .select(
            "partner_code",
            F.coalesce("first_member", "partner_code").alias("group_code"),
            F.coalesce("member_count", F.lit(1)).alias("group_size"),
        )
    )

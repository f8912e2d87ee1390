"""Opening figures carried forward from the previous statement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import on_dates, all_not_null
from paytally.functions.money import or_zero
from paytally.operators.cutoffs import previous_cutoff
from paytally.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    force_shuffle_join,
)
from paytally.rules import CURRENT_RULES, Rules
from paytally.sources.scratch import materialize

OPENING_FIGURES = ("balance_forward", "paid", "hold_payment_y", "prior_income_y")
# Nearly every active account has a statement within this period before a run.
_LOOKBACK_PERIOD = timedelta(days=31)


def get_closing_figures(history: DataFrame, account_key: Sequence[str]) -> DataFrame:
    """Return closing figures per account and ``pay_date``, aliased to the opening column names.

    If several statements share a date, the maximum of each figure is used.
    """
    return (
        history.filter(all_not_null(*account_key, "pay_date"))
        .groupBy(*account_key, "pay_date")
        .agg(
            F.count("*").alias("prior_rows"),
            or_zero(F.max("ending_balance")).alias("balance_forward"),
            (-or_zero(F.max("payment_bank_transfer"))).alias("paid"),
            or_zero(F.max("hold_payment_y")).alias("hold_payment_y"),
            or_zero(F.max("taxable_income_y")).alias("prior_income_y"),
        )
    )


def get_latest_statements(history: DataFrame, account_key: Sequence[str]) -> DataFrame:
    """Return all statements on each account's latest date. Older rows are dropped map-side."""
    recency_rank = F.rank().over(
        Window.partitionBy(*account_key).orderBy(F.desc("pay_date"))
    )
    return (
        history.filter(all_not_null(*account_key))
        .withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age")
    )


def starts_new_year(rules: Rules) -> Column:
    """Return whether year-to-date income resets between ``prior_date`` and ``pay_date``."""
    if rules.reset_on_year_change:
        return F.year("pay_date") != F.year("prior_date")
    return F.month("pay_date") == 1


def opening_state(
    periods: DataFrame,
    history: DataFrame,
    calendar: DataFrame | None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Add ``prior_date``, ``prior_rows`` and the opening figures. Missing figures default to 0.

    Each row of ``periods`` has an account key and a ``pay_date``. With ``carry_idle_periods``,
    ``calendar`` is unused and may be None.
    """
    dated_periods = (
        periods if rules.carry_idle_periods else previous_cutoff(periods, calendar)
    )
    return join_opening_figures(dated_periods, history, rules)


def join_opening_figures(
    periods: DataFrame, history: DataFrame, rules: Rules
) -> DataFrame:
    """Join opening figures to ``periods``, as in :func:`opening_state`.

    ``periods`` must already have ``prior_date`` if the rules require it.
    """
    closing_figures = get_closing_figures(history, rules.account).withColumnRenamed(
        "pay_date", "prior_date"
    )
    if rules.carry_idle_periods:
        joined = _join_as_of(periods, closing_figures, rules.account)
    else:
        joined = periods.join(
            force_shuffle_join(closing_figures), [*rules.account, "prior_date"], "left"
        )
    figures = {name: or_zero(name) for name in ("prior_rows", *OPENING_FIGURES)}
    prior_income = F.when(starts_new_year(rules), 0).otherwise(
        figures["prior_income_y"]
    )
    return joined.withColumns({**figures, "prior_income_y": prior_income})


def filter_history_by_prior_dates(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter history to the ``prior_date`` values of the materialized ``periods``.

    Only those dates are scanned. Most are needed by just a few previously inactive partners, so a
    broadcast semi join filters their rows before any shuffle, up to the broadcast key limit.
    """
    dated_periods = periods.filter(all_not_null("prior_date"))
    lookup_keys = dated_periods.selectExpr("partner_code", "prior_date AS pay_date")
    date_counts = sorted(
        (count, day) for day, count in lookup_keys.groupBy("pay_date").count().collect()
    )
    num_rare = sum(
        total <= MAX_BROADCAST_KEYS
        for total in accumulate(count for count, _ in date_counts[:-1])
    )
    is_rare_date = on_dates("pay_date", [day for _, day in date_counts[:num_rare]])
    is_common_date = on_dates("pay_date", [day for _, day in date_counts[num_rare:]])
    broadcast_keys = F.broadcast(lookup_keys.filter(is_rare_date))
    rare_history = history.filter(is_rare_date).join(
        broadcast_keys, lookup_keys.columns, "left_semi"
    )
    return history.filter(is_common_date).unionByName(rare_history)


def get_latest_history(
    history: DataFrame, periods: DataFrame, account_key: list[str], start: date
) -> DataFrame:
    """Return the latest statements needed to open materialized ``periods`` from ``start`` onward.

    Statements older than the lookback period are shuffled only for accounts with no recent
    statement. See :func:`get_latest_statements`.
    """
    is_recent = F.col("pay_date") >= start - _LOOKBACK_PERIOD
    recent = history.filter(is_recent)
    accounts = periods.select(account_key).filter(all_not_null(*account_key))
    idle_accounts = materialize(
        accounts.join(force_shuffle_join(recent), account_key, "left_anti").distinct()
    )
    older = history.filter(~is_recent).join(
        broadcast_if_small(idle_accounts, idle_accounts.count()),
        account_key,
        "left_semi",
    )
    return get_latest_statements(recent.unionByName(older), account_key)


def _join_as_of(
    periods: DataFrame, closing_figures: DataFrame, account_key: list[str]
) -> DataFrame:
    """As-of join each period to its account's latest closing before ``pay_date``.

    An account has at most one closing per day, so all of its closings fit in one array.
    """
    closing_struct = F.struct("prior_date", "prior_rows", *OPENING_FIGURES)
    closings = closing_figures.groupBy(account_key).agg(
        F.collect_list(closing_struct).alias("closings")
    )
    prior_closings = F.filter(
        "closings", lambda closing: closing["prior_date"] < F.col("pay_date")
    )
    return (
        periods.join(force_shuffle_join(closings), account_key, "left")
        .withColumn("latest", F.array_max(prior_closings))
        .selectExpr(*periods.columns, "latest.*")
    )

"""Compute opening balances for many periods at once, without settling them sequentially.

An account's statements form chains: each takes its opening balances from the previous one, until
an idle period ends the chain. The first statement of a chain reads them from the stored history,
and the rest derive them from the running balances of :mod:`paytally.operators.balances`. Every
window is partitioned by account first, so the whole replay shuffles the period totals only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_columns
from paytally.functions.windows import preceding_frame, cumulative_frame
from paytally.operators.balances import add_running_balances
from paytally.operators.holds import held_balance_delta
from paytally.operators.opening import starts_new_year
from paytally.operators.statements import balance_movement, period_multiplier
from paytally.rules import Rules

# This sort key is unique within an account, so all windows order its statements the same way.
_SORT_COLUMNS = ("pay_date", "channel", "channel_name")


def replay_openings(opening_df: DataFrame, rules: Rules) -> DataFrame:
    """Recompute the opening balances of each row whose prior statement is also in the input.

    ``opening_df`` contains the totals of consecutive periods, with opening balances from the
    history before the first period.
    """
    closing_df = _close_periods(_link_periods(opening_df, rules), rules)
    closing_state = F.struct(
        "ending_balance", "payment_bank_transfer", "held_so_far", "income_so_far"
    )
    prior = F.col("prior")
    opening_exprs = {
        "balance_forward": prior["ending_balance"],
        "paid": -prior["payment_bank_transfer"],
        "hold_payment_y": prior["held_so_far"],
        "prior_income_y": F.when(starts_new_year(rules), 0).otherwise(
            prior["income_so_far"]
        ),
    }
    updated_cols = {
        name: F.when(F.col("linked"), expr).otherwise(F.col(name)).cast(MONEY)
        for name, expr in opening_exprs.items()
    }
    return (
        closing_df.withColumn(
            "prior", _last_carried(closing_state, _chain_window(rules))
        )
        .withColumns(updated_cols)
        .selectExpr(*opening_df.columns)
    )


def _account_window(rules: Rules, *extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*rules.account, *extra_keys).orderBy(*_SORT_COLUMNS)


def _chain_window(rules: Rules) -> WindowSpec:
    return Window.partitionBy(*rules.account, "chain").orderBy("year", *_SORT_COLUMNS)


def _last_carried(value: Column, window: WindowSpec) -> Column:
    return F.last(F.when(F.col("carried"), value), ignorenulls=True).over(
        preceding_frame(window)
    )


def _link_periods(opening_df: DataFrame, rules: Rules) -> DataFrame:
    """Flag the rows that are ``carried`` forward, and those that are ``linked`` to such a row.

    A date is carried if it supplies a later period's opening balances, which a date outside the
    partner's calendar never does. If a date has several statements, the last row represents them
    all, using the maximum of each amount.
    """
    account_window = _account_window(rules)
    date_window = Window.partitionBy(*rules.account, "pay_date")
    pay_date = F.col("pay_date")
    prior_date = F.col("prior_date")
    link_date = F.col("link.pay_date")
    is_carried = all_not_null(*rules.account) & ~F.lead(pay_date).over(
        account_window
    ).eqNullSafe(pay_date)
    is_linked = link_date.isNotNull()
    if not rules.carry_idle_periods:
        unbounded_window = account_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_carried &= F.array_contains(
            F.collect_set(prior_date).over(unbounded_window), pay_date
        )
        is_linked &= link_date.eqNullSafe(prior_date)

    date_aggregates = {
        "statement_count": F.count("*").over(date_window),
        "top_movement": F.max(balance_movement()).over(date_window),
        "top_income": F.max("taxable_income_m").over(date_window),
    }
    link_cols = {
        "linked": is_linked,
        "prior_date": F.when(is_linked, link_date).otherwise(prior_date),
        "prior_rows": F.when(is_linked, F.col("link.statement_count")).otherwise(
            F.col("prior_rows")
        ),
    }
    return (
        opening_df.withColumn("carried", is_carried)
        .withColumns(date_aggregates)
        .withColumn(
            "link",
            _last_carried(F.struct("pay_date", "statement_count"), account_window),
        )
        .withColumns(link_cols)
    )


def _close_periods(linked_df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ending balance, bank transfer, held balance and YTD income to each carried row."""
    is_carried = F.col("carried")
    starts_chain = ~F.col("linked")
    starts_year = is_carried & starts_new_year(rules)
    multiplier = period_multiplier(rules)

    def compute_delta(opening_amount: Column, change: Column) -> Column:
        initial_amount = F.when(starts_chain, opening_amount).otherwise(0)
        return (initial_amount + F.when(is_carried, change).otherwise(0)).cast(MONEY)

    held_delta = compute_delta(
        F.col("hold_payment_y"),
        held_balance_delta() if rules.partner_holds else F.lit(0),
    )
    income_delta = compute_delta(
        F.col("prior_income_y"), F.col("top_income") * multiplier
    )
    balance_delta = compute_delta(
        sum_columns("balance_forward", "paid"), F.col("top_movement") * multiplier
    )
    group_ids = {
        "chain": F.count_if(starts_chain).over(
            cumulative_frame(_account_window(rules))
        ),
        "year": F.count_if(starts_year).over(cumulative_frame(_account_window(rules))),
    }
    running_totals = (
        linked_df.withColumns(group_ids)
        .withColumn(
            "income_so_far",
            F.sum(income_delta).over(
                cumulative_frame(_account_window(rules, "chain", "year"))
            ),
        )
        .withColumn(
            "held_so_far",
            F.sum(held_delta).over(cumulative_frame(_chain_window(rules))),
        )
    )
    return add_running_balances(
        running_totals, _chain_window(rules), balance_delta, F.col("held_so_far")
    )

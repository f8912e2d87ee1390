"""Compare and reconcile the outputs of settlement runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.classes import PAYING_BUCKETS, statement_bucket
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_columns, sum_or_zero
from paytally.functions.windows import window_by_date, cumulative_frame
from paytally.operators.statements import balance_movement, period_multiplier
from paytally.plans.settlement import Settlement
from paytally.rules import Rules


def _union_sides(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Union DataFrames, tagging rows by ``side``. Unlike a join, grouping matches null keys."""
    tagged_dfs = (
        df.select(*columns, F.lit(side).alias("side")) for side, df in sides.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _is_side(side: str) -> Column:
    return F.col("side") == side


def _subtract_money(left_col: str, right_col: str) -> Column:
    return (F.col(left_col) - F.col(right_col)).cast(MONEY)


def compare_ledgers(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the ledger line groups whose count or sum differs between ``stored`` and ``fresh``."""
    group_keys = ["partner_code", "channel", "type_code", "data_type"]
    sides = ("stored", "fresh")
    counts = {side: F.count_if(_is_side(side)) for side in sides}
    status = F.when(counts["stored"] == 0, "added").when(
        counts["fresh"] == 0, "removed"
    )
    return (
        _union_sides([*group_keys, "amount"], stored=stored, fresh=fresh)
        .groupBy(group_keys)
        .agg(
            status.otherwise("changed").alias("status"),
            *(counts[side].alias(f"{side}_count") for side in sides),
            *(
                sum_or_zero("amount", _is_side(side)).alias(f"{side}_amount")
                for side in sides
            ),
        )
        .withColumn("difference", _subtract_money("fresh_amount", "stored_amount"))
        .filter("stored_count <> fresh_count OR difference <> 0")
    )


def compare_statements(current: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare each partner's income, transfer and debt under two rule sets."""
    metrics = {
        "income": "taxable_income_m",
        "transfer": "payment_bank_transfer",
        "debt": "debt_m",
    }
    agg_exprs = (
        sum_or_zero(column, _is_side(side)).alias(f"{side}_{name}")
        for side in ("current", "corrected")
        for name, column in metrics.items()
    )
    return (
        _union_sides(
            ["partner_code", *metrics.values()], current=current, corrected=corrected
        )
        .groupBy("partner_code")
        .agg(*agg_exprs)
        .withColumn(
            "transfer_change", _subtract_money("corrected_transfer", "current_transfer")
        )
    )


def compare_correction_steps(
    current: DataFrame, corrected: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the incremental impact of each correction per partner.

    ``corrected`` maps each correction, in order, to the statements produced after applying it.
    """
    metrics = {
        "income_change": "taxable_income_m",
        "income_y_change": "taxable_income_y",
        "transfer_change": "payment_bank_transfer",
        "debt_change": "debt_m",
    }

    def build_step(step_number: int, baseline: str, correction: str) -> Column:
        deltas = (
            (
                sum_or_zero(column, _is_side(correction))
                - sum_or_zero(column, _is_side(baseline))
            )
            .cast(MONEY)
            .alias(name)
            for name, column in metrics.items()
        )
        return F.struct(
            F.lit(step_number).alias("step"),
            F.lit(correction).alias("correction"),
            *deltas,
        )

    side_pairs = zip(["current", *corrected], corrected)
    steps = F.array(
        *(build_step(number, *sides) for number, sides in enumerate(side_pairs, 1))
    )
    return (
        _union_sides(["partner_code", *metrics.values()], current=current, **corrected)
        .groupBy("partner_code")
        .agg(steps.alias("steps"))
        .select("partner_code", F.inline("steps"))
    )


def build_money_bridge(settlement: Settlement, rules: Rules) -> DataFrame:
    """Reconcile the sources and uses of funds for each pay date and channel.

    Brought forward + ledger - unpaid + multiplied = transfer + kept back + debt. No term is derived
    as a balancing figure, so the equation is an independent check on the run.
    """
    group_keys = ["pay_date", "channel"]
    is_payable = F.coalesce(
        all_not_null("type_code") & statement_bucket().isin(*PAYING_BUCKETS),
        F.lit(False),
    )
    source_dfs = (
        settlement.ledger.select(
            *group_keys, "amount", F.when(~is_payable, F.col("amount")).alias("unpaid")
        ),
        settlement.opened.select(
            *group_keys,
            (balance_movement() * (period_multiplier(rules) - 1)).alias("multiplied"),
        ),
        settlement.statements.select(
            *group_keys,
            "balance_forward",
            "paid",
            "ending_balance",
            "payment_bank_transfer",
            "debt_m",
        ),
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )
        .groupBy(group_keys)
        .agg(
            sum_or_zero(sum_columns("balance_forward", "paid")).alias(
                "brought_forward"
            ),
            sum_or_zero("amount").alias("ledger_amount"),
            sum_or_zero("unpaid").alias("unpaid_amount"),
            sum_or_zero("multiplied").alias("multiplied_amount"),
            sum_or_zero("payment_bank_transfer").alias("transfer"),
            sum_or_zero(
                F.expr("ending_balance - payment_bank_transfer - debt_m")
            ).alias("kept_back"),
            sum_or_zero("debt_m").alias("debt"),
        )
    )


def compare_restated_transfers(
    restated: DataFrame, history: DataFrame, start: date
) -> DataFrame:
    """Compare restated and stored transfers on or after ``start``.

    A negative ``owed_to_date`` indicates an overpayment.
    """
    period_keys = ["partner_code", "pay_date"]
    owed_to_date = F.sum("difference").over(
        cumulative_frame(window_by_date("partner_code"))
    )
    return (
        _union_sides(
            [*period_keys, "payment_bank_transfer"], restated=restated, stored=history
        )
        .filter(all_not_null("partner_code") & (F.col("pay_date") >= start))
        .groupBy(period_keys)
        .agg(
            sum_or_zero("payment_bank_transfer", _is_side("restated")).alias(
                "restated_transfer"
            ),
            sum_or_zero("payment_bank_transfer", _is_side("stored")).alias(
                "stored_transfer"
            ),
        )
        .withColumn(
            "difference", _subtract_money("restated_transfer", "stored_transfer")
        )
        .withColumn("owed_to_date", owed_to_date.cast(MONEY))
    )


def compute_run_control_totals(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute ledger and statement control totals per pay date and partner with ledger lines."""
    period_keys = ["pay_date", "partner_code"]
    tagged_ledger_df = ledger.selectExpr(
        *period_keys, "'ledger' AS side", "amount", "tax_amount"
    )
    tagged_statements_df = statements.selectExpr(
        *period_keys, "'statements' AS side", "payment_bank_transfer", "debt_m"
    )
    return (
        tagged_ledger_df.unionByName(tagged_statements_df, allowMissingColumns=True)
        .groupBy(period_keys)
        .agg(
            F.count_if(_is_side("ledger")).alias("line_count"),
            sum_or_zero("amount").alias("line_amount"),
            sum_or_zero("tax_amount").alias("line_tax"),
            F.count_if(_is_side("statements")).alias("statement_count"),
            sum_or_zero("payment_bank_transfer").alias("transfer"),
            sum_or_zero("debt_m").alias("debt"),
        )
        .filter("line_count > 0")
    )

"""End-to-end settlement pipeline from input feeds to ledger and statements. Nothing is published.

The ledger is built in stages, because later lines depend on earlier ones:

1. earnings: bonuses, commission and manual adjustments;
2. component holds, which are a share of those earnings, and their releases;
3. whole-payment holds, which are a share of the remaining income, and their releases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from paytally.functions import codes
from paytally.functions.columns import on_dates
from paytally.operators import earnings, holds, ledger, statements
from paytally.operators.cutoffs import previous_cutoff, collect_run_dates
from paytally.operators.joins import force_shuffle_join
from paytally.operators.opening import (
    filter_history_by_prior_dates,
    get_latest_history,
    join_opening_figures,
)
from paytally.operators.replay import replay_openings
from paytally.operators.scope import apply_scope
from paytally.plans.run import Run
from paytally.rules import CURRENT_RULES, Rules
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import ACCOUNT_KEY, FEED_DATE_COLUMNS
from paytally.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]
# Takes each stage's output and returns the DataFrame that downstream stages should read.
Materializer = Transform

_SETTLEMENT_DATE_COLUMNS = {**FEED_DATE_COLUMNS, "scheme_calendar": "cutoff_date"}
# Not filtered by partner: the mapping is global, and a release may refer to another partner's hold.
_SHARED_TABLES = ("gl_mapping", "holds")


@dataclass(frozen=True)
class Settlement:
    """A run's ledger lines, statements, and intermediate period totals with opening figures."""

    ledger: DataFrame
    statements: DataFrame
    opened: DataFrame


def _identity(lines: DataFrame) -> DataFrame:
    return lines


def settle(
    inputs: Inputs, run: Run, materializer: Materializer = _identity
) -> Settlement:
    """Settle the run's dates, carrying balances forward from one period to the next.

    Period totals are computed eagerly because they determine which part of the history is read.
    Each ledger stage is read more than once, so for a large run pass a ``materializer`` that
    persists it, such as ``materialize``.
    """
    inputs = filter_inputs(inputs, run)
    return _settle_lines(
        inputs, run, build_component_ledger(inputs, run, materializer), materializer
    )


def settle_range(
    inputs: Inputs,
    start: date,
    rules: Rules = CURRENT_RULES,
    materializer: Materializer = _identity,
) -> Settlement:
    """Settle all partners on every date from ``start`` that is a closing cutoff for any partner."""
    run = Run(
        collect_run_dates(inputs.cutoff_calendar, start), rules=rules, start=start
    )
    return settle(inputs, run, materializer)


def preview_lines(inputs: Inputs, run: Run) -> DataFrame:
    """Return the run's earnings, component holds and releases before classification and tax."""
    inputs = filter_inputs(inputs, run)
    earning_lines = materialize(_build_earning_lines(inputs, run))
    return earning_lines.union(_build_withholding_lines(inputs, run, earning_lines))


def preview_statements(inputs: Inputs, run: Run) -> DataFrame:
    """Compute the same statements as :func:`settle`, skipping ledger-only steps."""
    return preview_alternatives(inputs, run, [run.rules])[0]


def preview_alternatives(
    inputs: Inputs, run: Run, rule_sets: Iterable[Rules]
) -> list[DataFrame]:
    """Compute statements for each rule set, reusing earnings where the earnings rules match."""
    inputs = filter_inputs(inputs, run)
    required_cols = (
        "pay_date",
        *ACCOUNT_KEY,
        "channel_name",
        "type_code",
        "type_group",
        "amount",
    )

    @cache
    def build_classified_lines(rules: Rules) -> DataFrame:
        earning_lines = materialize(
            _build_earning_lines(inputs, replace(run, rules=rules)).select(
                *required_cols
            )
        )
        lines = ledger.assemble_ledger(earning_lines).union(
            _build_withholding_lines(inputs, run, earning_lines)
        )
        return ledger.classify_lines(lines, inputs.gl_mapping)

    return [
        _settle_lines(
            inputs,
            replace(run, rules=rules),
            build_classified_lines(rules.for_earnings),
        ).statements
        for rules in rule_sets
    ]


def settle_ledger(
    inputs: Inputs, run: Run, materializer: Materializer = _identity
) -> DataFrame:
    """Build the same ledger as :func:`settle` without reading the history or closing calendar."""
    inputs = filter_inputs(inputs, run)
    lines = build_component_ledger(inputs, run, materializer)
    if not run.rules.partner_holds:
        return lines
    totals = statements.period_totals(statements.bucket_lines(lines), run.rules)
    return lines.unionByName(
        materializer(_build_whole_payment_lines(inputs, run, totals))
    )


def filter_inputs(inputs: Inputs, run: Run) -> Inputs:
    """Filter inputs to the run's dates and partners. Filters are pushed down to the file scans."""

    def read_table(name: str) -> DataFrame:
        df = inputs.raw(name)
        date_col = _SETTLEMENT_DATE_COLUMNS.get(name)
        if date_col:
            df = df.filter(on_dates(date_col, run.dates))
        if name == "statement_history":
            df = run.history_before(df)
        if name == "cutoff_calendar":
            before_last_date = df.cutoff_date < max(run.dates, default=None)
            df = df.filter(before_last_date & (df.cutoff_type == codes.CLOSING_CUTOFF))
        return df if name in _SHARED_TABLES else apply_scope(df, run.partners, date_col)

    return Inputs(read_table)


def build_component_ledger(
    inputs: Inputs, run: Run, materializer: Materializer = _identity
) -> DataFrame:
    """Build stages 1 and 2 from filtered inputs. A hold or release is taxed like its component."""

    def finalize_stage(lines: DataFrame) -> DataFrame:
        return materializer(
            run.stamp(ledger.line_tax(ledger.classify_lines(lines, inputs.gl_mapping)))
        )

    # Join partner names early, while the lines still have their source feed's narrow schema.
    add_names = partial(
        ledger.name_partners, partners=force_shuffle_join(inputs.partners)
    )
    earning_lines = finalize_stage(_build_earning_lines(inputs, run, add_names))
    return earning_lines.unionByName(
        finalize_stage(_build_withholding_lines(inputs, run, earning_lines, add_names))
    )


def close_statements(
    totals_with_opening: DataFrame, partners: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Build final statements, including payout and debt, from totals with opening figures."""
    return (
        totals_with_opening.join(force_shuffle_join(partners), "partner_code", "left")
        .transform(statements.carry_forward, rules)
        .transform(statements.net_income)
        .transform(statements.ending_balance)
        .transform(holds.roll_holds)
        .transform(statements.payout_and_debt)
    )


def _build_earning_lines(
    inputs: Inputs, run: Run, add_names: Transform = _identity
) -> DataFrame:
    eligibility = earnings.commission_eligibility(
        inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping, run.rules
    )
    adjustments = inputs.adjustments
    if run.rules.exclude_agent_adjustments or run.partners is not None:
        adjustments = ledger.exclude_agent_rows(adjustments)
    calculated_lines = earnings.bonus_lines(
        inputs.bonus_results, inputs.schemes
    ).unionByName(
        earnings.commission_lines(inputs.commissions, eligibility, run.rules),
        allowMissingColumns=True,
    )
    return ledger.assemble_ledger(
        add_names(calculated_lines), add_names(earnings.adjustment_lines(adjustments))
    )


def _build_withholding_lines(
    inputs: Inputs, run: Run, earning_lines: DataFrame, add_names: Transform = _identity
) -> DataFrame:
    """Build component holds and releases. Only earnings are held, so releases aren't held again."""
    hold_orders = inputs.matching("holds", "holding_type", codes.ONE_COMPONENT)
    hold_lines = holds.component_hold_lines(
        hold_orders, holds.hold_base(earning_lines), run.dates
    )
    lines = apply_scope(hold_lines, run.partners, "pay_date").unionByName(
        holds.release_lines(inputs.releases, hold_orders), allowMissingColumns=True
    )
    return ledger.assemble_ledger(add_names(lines))


def _build_whole_payment_lines(
    inputs: Inputs, run: Run, totals: DataFrame
) -> DataFrame:
    hold_orders = inputs.matching("holds", "holding_type", codes.WHOLE_PAYMENT)
    hold_lines = holds.partner_hold_lines(hold_orders, totals, inputs.partners)
    release_lines = holds.build_partner_release_lines(inputs.releases, hold_orders)
    named_releases = ledger.assemble_ledger(
        ledger.name_partners(release_lines, force_shuffle_join(inputs.partners))
    )
    return run.stamp(
        ledger.assemble_ledger(hold_lines, ledger.line_tax(named_releases))
    )


def _settle_lines(
    inputs: Inputs, run: Run, lines: DataFrame, materializer: Materializer = _identity
) -> Settlement:
    """Complete the settlement from the classified lines of stages 1 and 2."""
    rules = run.rules
    history = inputs.statement_history
    totals = statements.period_totals(statements.bucket_lines(lines), rules)
    if rules.carry_idle_periods:
        totals = materialize(totals)
        history = get_latest_history(
            history, totals, rules.account, min(run.dates, default=date.max)
        )
    else:
        totals = materialize(previous_cutoff(totals, inputs.cutoff_calendar))
        history = filter_history_by_prior_dates(history, totals)

    if rules.partner_holds:
        whole_payment_lines = materializer(
            _build_whole_payment_lines(inputs, run, totals)
        )
        lines = lines.unionByName(whole_payment_lines)
        movements = force_shuffle_join(
            holds.aggregate_hold_movements(whole_payment_lines)
        )
        totals = totals.join(movements, ["pay_date", *ACCOUNT_KEY], "left")
    totals_with_opening = join_opening_figures(totals, history, rules)
    if len(run.dates) > 1:
        totals_with_opening = replay_openings(totals_with_opening, rules)
    return Settlement(
        lines,
        run.stamp(close_statements(totals_with_opening, inputs.partners, rules)),
        totals_with_opening,
    )

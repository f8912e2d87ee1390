"""End-to-end settlements in DuckDB SQL. Recursive CTEs chain the periods sequentially."""

from collections.abc import Iterable
from datetime import date

from paytally import defaults
from paytally.functions.classes import BUCKETS
from paytally.operators import sql as steps
from paytally.rules import CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.sources.sql import HISTORY, PARTNERS

_SUM_COLUMNS = (*BUCKETS, "taxable_income_m")


def single_date_sql(run_date: date) -> str:
    """Return SQL that selects a single run date."""
    return f"SELECT DATE '{run_date}' AS pay_date"


def run_dates_from_sql(start: date) -> str:
    """Return SQL that selects all run dates on or after ``start``."""
    return f"SELECT * FROM ({steps.RUN_DATES}) WHERE pay_date >= DATE '{start}'"


def _union_all_sql(queries: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"SELECT * FROM ({query})" for query in queries)


def ledger(
    dates_sql: str,
    partners: str | None = None,
    rules: Rules = CURRENT_RULES,
    since: str = "'-infinity'",
) -> str:
    """Return SQL for the dates' classified lines, optionally filtered by a ``partners`` subquery.

    ``since`` may name a column of that subquery that holds each partner's start date.
    """

    def build_scope_filter(partner_col: str) -> str:
        condition = f"code = {partner_col} AND pay_date >= {since}"
        return (
            f"EXISTS (FROM ({partners}) AS listed (code) WHERE {condition})"
            if partners
            else "true"
        )

    scope_filter = build_scope_filter("partner_code")
    matches_sql = f"SELECT * FROM ({steps.COMMISSION_MATCHES}) WHERE {build_scope_filter('calendar_partner')}"
    commission_sql = steps.commission_lines(matches_sql)
    if rules.dedupe_eligibility:
        commission_sql = steps.CORRECTED_COMMISSION_LINES
    exclude_agents = rules.exclude_agent_adjustments or partners
    adjustments_sql = steps.adjustment_lines(
        "agent_code IS NULL" if exclude_agents else "true"
    )
    holds_sql = steps.component_hold_lines(steps.hold_base("FROM earned"), dates_sql)
    return steps.enriched_lines_sql(f"""
        WITH earned AS ({_union_all_sql([steps.BONUS_LINES, commission_sql, adjustments_sql])})
        SELECT *, NULL::VARCHAR AS tax_nontax, NULL::DECIMAL(9, 4) AS tax_rate
        FROM ({_union_all_sql(["FROM earned", holds_sql, steps.RELEASE_LINES])})
        WHERE pay_date IN ({dates_sql}) AND {scope_filter}
    """)


def _closing_figures_sql(table: str, account_key: str) -> str:
    return f"""
    SELECT {account_key}, pay_date, count(*) AS copies, max(ending_balance) AS balance,
           max(payment_bank_transfer) AS transfer, max(hold_payment_y) AS held,
           max(taxable_income_y) AS income
    FROM {table} GROUP BY ALL
    """


def _statement_columns_sql(multiplier: str, is_new_year: str, with_holds: bool) -> str:
    """Build the statement SELECT list from period totals ``t`` and opening figures ``o``."""
    taxable_income = f"{multiplier} * t.taxable_income_m"
    net_income = f"{multiplier} * {steps.NET_INCOME}"
    debt_clearance = f"{multiplier} * coalesce(t.debt_clearance, 0)"
    ending_balance = f"coalesce(o.balance, 0) - coalesce(o.transfer, 0) + {debt_clearance} + {net_income}"
    hold_balance = "coalesce(o.held, 0)"
    if with_holds:
        hold_balance += (
            " + coalesce(t.hold_payment_m, 0) - coalesce(t.release_payment, 0)"
        )
    column_exprs = {
        "balance_forward": "coalesce(o.balance, 0)",
        "paid": "-coalesce(o.transfer, 0)",
        **{name: f"{multiplier} * t.{name}" for name in _SUM_COLUMNS},
        "taxable_income_y": f"if({is_new_year}, 0, coalesce(o.income, 0)) + {taxable_income}",
        "tax_m": "0",
        "tax_y": "0",
        "income_after_tax": taxable_income,
        "net_income": net_income,
        "ending_balance": ending_balance,
        **{
            name: f"t.{name}"
            for name in ("hold_payment_m", "release_payment")
            if with_holds
        },
        "hold_payment_y": hold_balance,
        "payment_bank_transfer": f"greatest({ending_balance} - ({hold_balance}), 0)",
        "debt_m": f"least({ending_balance}, 0)",
    }
    columns = (
        f"({expr})::DECIMAL(18, 2) AS {name}" for name, expr in column_exprs.items()
    )
    keys = "t.pay_date, t.partner_code, t.channel, t.channel_name, t.partner_name"
    return ", ".join([keys, *columns])


_CURRENT_COLUMNS = _statement_columns_sql(
    "coalesce(o.copies, 1)", "month(t.pay_date) = 1", with_holds=False
)
_CORRECTED_COLUMNS = _statement_columns_sql(
    "1", "year(t.pay_date) <> year(o.pay_date)", with_holds=True
)


def _dated_totals_sql(lines_sql: str, channel_name_expr: str = "channel_name") -> str:
    return f"""
    WITH sums AS ({steps.period_totals(lines_sql, channel_name_expr)})
    SELECT * FROM sums
    LEFT JOIN {PARTNERS} USING (partner_code)
    LEFT JOIN ({steps.previous_cutoffs_sql("SELECT DISTINCT pay_date FROM sums")})
        USING (pay_date, partner_code)
    """


def statements(lines_sql: str, history: str = HISTORY) -> str:
    """Return SQL for statements under the current rules, with all opening figures from history."""
    return f"""
    SELECT {_CURRENT_COLUMNS}
    FROM ({_dated_totals_sql(lines_sql)}) t
    LEFT JOIN ({_closing_figures_sql(history, "partner_code")}) o
      ON o.partner_code = t.partner_code AND o.pay_date = t.previous_cutoff
    """


def statements_by_channel_sql(lines_sql: str, rules: Rules) -> str:
    """Return SQL for statements with per-channel balances and no whole-payment holds."""
    is_new_year = "month(t.pay_date) = 1"
    if rules.reset_on_year_change:
        is_new_year = "year(t.pay_date) <> year(o.pay_date)"
    join_modifier = ""
    date_condition = "= t.previous_cutoff"
    if rules.carry_idle_periods:
        join_modifier = "ASOF"
        date_condition = "< t.pay_date"
    return f"""
    SELECT {_statement_columns_sql("1", is_new_year, with_holds=False)}
    FROM ({_dated_totals_sql(lines_sql, "max(channel_name)")}) t
    {join_modifier} LEFT JOIN ({_closing_figures_sql(HISTORY, "partner_code, channel")}) o
      ON o.partner_code = t.partner_code AND o.channel = t.channel AND o.pay_date {date_condition}
    """


def chained_statements_sql(start: date) -> str:
    """Return SQL for statements from ``start`` under the current rules, chained by prior cutoff."""
    return statement_chains_sql(
        ledger(run_dates_from_sql(start)), f"o.pay_date < DATE '{start}'"
    )


def statement_chains_sql(lines_sql: str, history_filter: str) -> str:
    """Return SQL for chained statements, seeded by history ``o`` matching ``history_filter``."""
    return f"""
    WITH RECURSIVE totals AS MATERIALIZED ({_dated_totals_sql(lines_sql)}), chain AS (
        SELECT {_CURRENT_COLUMNS}
        FROM totals t
        LEFT JOIN (FROM ({_closing_figures_sql(HISTORY, "partner_code")}) o WHERE {history_filter}) o
          ON o.partner_code = t.partner_code AND o.pay_date = t.previous_cutoff
        ANTI JOIN totals e ON e.partner_code = t.partner_code AND e.pay_date = t.previous_cutoff
        UNION ALL
        SELECT {_CURRENT_COLUMNS}
        FROM totals t
        JOIN ({_closing_figures_sql("chain", "partner_code")}) o
          ON o.partner_code = t.partner_code AND o.pay_date = t.previous_cutoff
    )
    SELECT * FROM chain
    """


def corrected_statements_sql(dates_sql: str, start: date) -> str:
    """Return SQL for corrected-rules statements, each chained to the account's previous one."""
    return f"""
    WITH RECURSIVE sums AS MATERIALIZED (
        {steps.period_totals(ledger(dates_sql, rules=CORRECTED_RULES), "max(channel_name)")}
    ), totals AS MATERIALIZED (
        SELECT *, CASE WHEN partner_code IS NOT NULL AND channel IS NOT NULL
            THEN lag(pay_date) OVER (PARTITION BY partner_code, channel ORDER BY pay_date)
        END AS prior_date
        FROM sums
        LEFT JOIN {PARTNERS} USING (partner_code)
        LEFT JOIN ({steps.hold_movements_sql("FROM sums")}) USING (partner_code, channel, pay_date)
    ), last_stored AS (
        SELECT * FROM ({_closing_figures_sql(HISTORY, "partner_code, channel")})
        WHERE pay_date < DATE '{start}'
        QUALIFY pay_date = max(pay_date) OVER (PARTITION BY partner_code, channel)
    ), chain AS (
        SELECT {_CORRECTED_COLUMNS}
        FROM totals t
        LEFT JOIN last_stored o ON o.partner_code = t.partner_code AND o.channel = t.channel
        WHERE t.prior_date IS NULL
        UNION ALL
        SELECT {_CORRECTED_COLUMNS}
        FROM totals t
        JOIN ({_closing_figures_sql("chain", "partner_code, channel")}) o
          ON o.partner_code = t.partner_code AND o.channel = t.channel AND o.pay_date = t.prior_date
    )
    SELECT * FROM chain
    """


PERIOD_STATEMENTS = statements(ledger(single_date_sql(defaults.CUTOFF)))

ASSEMBLED_LEDGER = f"""
SELECT pay_date, cutoff_date, calculate_date, partner_code, channel, type_code, bonus_code, amount,
       data_type, ref_id
FROM ({ledger(steps.RUN_DATES)})
"""

"""DuckDB SQL for the settlement steps. Functions take their input tables as SQL subqueries."""

from datetime import date

from paytally import defaults
from paytally.sources.sql import (
    ADJUSTMENTS,
    BONUS_RESULTS,
    CLOSINGS,
    COMMISSIONS,
    GL_MAPPING,
    HISTORY,
    HOLDS,
    LEDGER_LINES,
    PARTNERS,
    RELEASES,
    SCHEME_CALENDAR,
    SCHEMES,
)


def money_sum_sql(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 when there are no values."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(18, 2)"


def due_partners_sql(cutoff: date) -> str:
    """Return SQL for the partners due for settlement on ``cutoff``."""
    return f"SELECT partner_code FROM {CLOSINGS} WHERE cutoff_date = '{cutoff}'"


RUN_DATES = f"SELECT DISTINCT cutoff_date AS pay_date FROM {CLOSINGS}"

DUE_PARTNER_HISTORY = f"""
SELECT * FROM {HISTORY} WHERE partner_code IN ({due_partners_sql(defaults.MID_MONTH_CUTOFF)})
"""

BONUS_LINES = f"""
SELECT r.calculate_date AS pay_date, r.cutoff_date, r.calculate_date, r.partner_code, r.channel,
       s.channel_name, s.bonus_type AS type_code, s.code AS bonus_code,
       round(round(r.result_value, 2), 0)::DECIMAL(18, 2) AS amount, 'SYSTEM' AS data_type
FROM {BONUS_RESULTS} r
JOIN {SCHEMES} s
  ON s.code = r.result_code AND s.channel = r.channel AND s.partner_code = r.partner_code
WHERE s.cnb_type = 2 AND r.calculate_date IS NOT NULL
"""

COMMISSION_MATCHES = f"""
SELECT c.cutoff_date AS pay_date, s.partner_code, s.channel, s.channel_name,
       c.partner_code AS calendar_partner, c.channel AS calendar_channel
FROM {SCHEMES} s
JOIN {SCHEME_CALENDAR} c ON c.cnb_code = s.code
JOIN {GL_MAPPING} g ON g.type_code = s.bonus_type AND g.channel = c.channel
WHERE s.cnb_type = 2 AND g.type_group = 'COMMISSION'
  AND s.partner_code IS NOT NULL AND c.cutoff_date IS NOT NULL
"""

COMMISSION_ELIGIBILITY = f"""
SELECT pay_date, partner_code, channel_name, count(*) AS match_count
FROM ({COMMISSION_MATCHES}) GROUP BY ALL
"""

CLASSIFIED_COMMISSIONS = f"""
SELECT *, CASE WHEN frequency = '00' THEN 'SG_COM'
               WHEN component_year = 1 THEN 'FY_COM'
               WHEN component_year > 1 THEN 'RY_COM' END AS type_code
FROM {COMMISSIONS}
"""


def commission_lines(matches: str) -> str:
    """Return SQL for commission lines, counting each item once per joined row of ``matches``."""
    return f"""
    SELECT i.pay_date, i.cutoff_date, i.cutoff_date AS calculate_date, i.partner_code, i.channel,
           m.channel_name, i.type_code, sum(i.com_amount)::DECIMAL(18, 2) AS amount,
           'SYSTEM' AS data_type
    FROM ({CLASSIFIED_COMMISSIONS}) i JOIN ({matches}) m USING (pay_date, partner_code)
    GROUP BY ALL
    """


COMMISSION_LINES = commission_lines(COMMISSION_MATCHES)

CORRECTED_COMMISSION_LINES = f"""
WITH due AS (
    SELECT pay_date, partner_code, channel, max(channel_name) AS channel_name
    FROM ({COMMISSION_MATCHES})
    WHERE calendar_partner = partner_code AND calendar_channel = channel
    GROUP BY ALL
)
SELECT pay_date, cutoff_date, cutoff_date AS calculate_date, partner_code, channel, channel_name,
       type_code, sum(com_amount)::DECIMAL(18, 2) AS amount, 'SYSTEM' AS data_type
FROM ({CLASSIFIED_COMMISSIONS}) JOIN due USING (pay_date, partner_code, channel)
GROUP BY ALL
"""


def adjustment_lines(condition: str) -> str:
    """Return SQL for the ledger lines of manual adjustments that match ``condition``."""
    return f"""
    SELECT id AS ref_id, cutoff_date AS pay_date, cutoff_date, cutoff_date AS calculate_date,
           partner_code, channel, channel_name, partner_name, type_code, type_group, amount,
           l1, l2, l3, l4, l5, l6, l7, l8, l9, l10,
           rfa_no, memo_no, memo_name, scheme_no, epayment_no, note, 'ADHOC' AS data_type
    FROM {ADJUSTMENTS} LEFT JOIN {PARTNERS} USING (partner_code)
    WHERE cutoff_date IS NOT NULL AND {condition}
    """


ADJUSTMENT_LINES = adjustment_lines("true")

_ACTIVE_HOLD_CONDITION = """
h.agent_code IS NULL AND d.pay_date >= h.start_date
AND (d.pay_date < h.release_date
     OR h.release_date IS NULL AND (d.pay_date <= h.end_date OR h.end_date IS NULL))
"""

ACTIVE_HOLDS = f"""
SELECT h.id AS hold_id, d.pay_date, partner_code, channel, holding_type, type_code, value_type,
       hold_value
FROM {HOLDS} h JOIN ({RUN_DATES}) d ON {_ACTIVE_HOLD_CONDITION}
WHERE holding_type IN ('01', '02')
"""


def _held_amount_sql(base_col: str) -> str:
    return f"""
    CASE WHEN value_type = '02' THEN round(hold_value, 2)
         WHEN {base_col} > 0 THEN round({base_col} * hold_value * 0.01, 0)::DECIMAL(18, 2)
         ELSE 0 END::DECIMAL(18, 2)
    """


def hold_base(lines: str) -> str:
    """Return SQL that sums line amounts by pay date, partner and pay type."""
    return f"""
    SELECT pay_date, partner_code, type_code, {money_sum_sql("amount")} AS base FROM ({lines})
    WHERE pay_date IS NOT NULL AND partner_code IS NOT NULL AND type_code IS NOT NULL
    GROUP BY ALL
    """


def component_hold_lines(hold_base: str, dates: str) -> str:
    """Return SQL for the ledger lines of component holds active on the given dates."""
    return f"""
    SELECT h.id AS ref_id, d.pay_date, d.pay_date AS cutoff_date, d.pay_date AS calculate_date,
           h.partner_code, h.channel, h.channel_name, h.type_code, -({_held_amount_sql("base")}) AS amount,
           'HOLD_COMP' AS data_type
    FROM {HOLDS} h
    JOIN ({dates}) d ON {_ACTIVE_HOLD_CONDITION}
    LEFT JOIN ({hold_base}) b
      ON b.pay_date = d.pay_date AND b.partner_code = h.partner_code AND b.type_code = h.type_code
    WHERE holding_type = '02'
    """


HOLD_BASE = hold_base(
    f"SELECT * FROM {LEDGER_LINES} WHERE data_type IN ('SYSTEM', 'ADHOC') AND agent_code IS NULL"
)
COMPONENT_HOLD_LINES = component_hold_lines(HOLD_BASE, RUN_DATES)

RELEASE_LINES = f"""
SELECT r.id AS ref_id, r.cutoff_date AS pay_date, r.cutoff_date, r.cutoff_date AS calculate_date,
       r.partner_code, r.channel, r.channel_name, h.type_code, r.amount,
       'RELEASE_COMP' AS data_type
FROM {RELEASES} r JOIN {HOLDS} h ON h.id = r.hold_ref_id
WHERE h.holding_type = '02' AND h.agent_code IS NULL AND r.cutoff_date IS NOT NULL
"""


def enriched_lines_sql(lines: str) -> str:
    """Return SQL that adds partner name, GL class and tax. Input tax rates are percentages."""
    return f"""
    SELECT *, round(amount::DECIMAL(24, 2) * if(tax_nontax = 'Taxable', tax_rate, 0), 0)
              ::DECIMAL(18, 2) AS tax_amount
    FROM (
        SELECT l.* REPLACE (
                   coalesce(l.partner_name, p.partner_name) AS partner_name,
                   coalesce(l.type_group, g.type_group) AS type_group,
                   coalesce(l.tax_nontax, g.tax_nontax) AS tax_nontax,
                   (coalesce(l.tax_rate, g.tax_rate) * 0.01)::DECIMAL(11, 6) AS tax_rate),
               g.type_name, g.type_name AS type_desc, g.type_group_name, g.kpi_type
        FROM ({lines}) l
        LEFT JOIN {PARTNERS} p ON p.partner_code = l.partner_code
        LEFT JOIN {GL_MAPPING} g ON g.type_code = l.type_code AND g.channel = l.channel
    )
    """


PARTNER_LEDGER = enriched_lines_sql(
    f"SELECT * FROM {LEDGER_LINES} WHERE agent_code IS NULL"
)

ENRICHED_LINES = f"""
SELECT id, partner_code, channel, partner_name, type_code, type_name, type_group, tax_nontax
FROM ({enriched_lines_sql(LEDGER_LINES)})
"""

LINE_TAX = f"""
SELECT id, pay_date, partner_code, amount, tax_nontax, tax_rate, tax_amount FROM ({PARTNER_LEDGER})
"""

BUCKETED_LINES = f"""
SELECT id, pay_date, partner_code, channel, channel_name, CASE
    WHEN tax_nontax = 'Taxable' AND class IN (
        'BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'UPFRONT_FEE', 'OTHER_INCOME',
        'OTHER_DEDUCTION') THEN replace(lower(class), 'other_', 'other_taxable_')
    WHEN tax_nontax = 'NonTaxable' AND class IN (
        'DEBT_CLEARANCE', 'WOFF', 'WON', 'OTHER_INCOME',
        'OTHER_DEDUCTION') THEN replace(lower(class), 'other_', 'other_non_taxable_')
END AS bucket, amount
FROM (SELECT *, upper(type_group) AS class FROM ({PARTNER_LEDGER}))
WHERE pay_date IS NOT NULL AND type_code IS NOT NULL
"""


def _bucket_sum_sql(type_group: str, tax_flag: str) -> str:
    condition = f"upper(type_group) = '{type_group}' AND tax_nontax = '{tax_flag}'"
    return f"sum(CASE WHEN {condition} THEN amount ELSE 0 END)::DECIMAL(18, 2)"


def period_totals(lines: str, channel_name: str = "channel_name") -> str:
    """Return SQL that aggregates classified ledger lines into statement columns."""
    return f"""
    SELECT pay_date, partner_code, channel, {channel_name} AS channel_name,
           {_bucket_sum_sql("BONUS", "Taxable")} AS bonus,
           {_bucket_sum_sql("ALLOWANCE", "Taxable")} AS allowance,
           {_bucket_sum_sql("COMMISSION", "Taxable")} AS commission,
           {_bucket_sum_sql("CONTEST", "Taxable")} AS contest,
           {_bucket_sum_sql("UPFRONT_FEE", "Taxable")} AS upfront_fee,
           {_bucket_sum_sql("OTHER_INCOME", "Taxable")} AS other_taxable_income,
           {_bucket_sum_sql("OTHER_DEDUCTION", "Taxable")} AS other_taxable_deduction,
           {_bucket_sum_sql("OTHER_INCOME", "NonTaxable")} AS other_non_taxable_income,
           {_bucket_sum_sql("OTHER_DEDUCTION", "NonTaxable")} AS other_non_taxable_deduction,
           {_bucket_sum_sql("DEBT_CLEARANCE", "NonTaxable")} AS debt_clearance,
           {_bucket_sum_sql("WOFF", "NonTaxable")} AS woff,
           {_bucket_sum_sql("WON", "NonTaxable")} AS won,
           coalesce(sum(amount) FILTER (tax_nontax = 'Taxable' AND upper(type_group) IN (
               'BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION'
           )), 0)::DECIMAL(18, 2) AS taxable_income_m
    FROM ({lines})
    WHERE pay_date IS NOT NULL AND type_code IS NOT NULL
    GROUP BY ALL
    """


PERIOD_TOTALS = period_totals(PARTNER_LEDGER)

NET_INCOME = """(
taxable_income_m + coalesce(other_non_taxable_income, 0) + coalesce(other_non_taxable_deduction, 0)
+ coalesce(won, 0) + coalesce(woff, 0)
)"""


def previous_cutoffs_sql(dates: str) -> str:
    """Return SQL for each partner's latest cutoff before each of the given dates."""
    return f"""
    SELECT d.pay_date, c.partner_code, max(c.cutoff_date) AS previous_cutoff
    FROM ({dates}) d JOIN {CLOSINGS} c ON c.cutoff_date < d.pay_date
    WHERE c.partner_code IS NOT NULL
    GROUP BY ALL
    """


PREVIOUS_CUTOFFS = previous_cutoffs_sql(RUN_DATES)

_OPENING_FIGURES = """
coalesce(max(h.ending_balance), 0) AS balance_forward,
-coalesce(max(h.payment_bank_transfer), 0) AS paid,
coalesce(max(h.hold_payment_y), 0) AS hold_payment_y
"""


def opening_state(dates: str) -> str:
    """Return SQL for each partner's opening balances per date, as of its previous cutoff."""
    return f"""
    SELECT p.pay_date, p.partner_code, p.previous_cutoff, count(h.pay_date) AS prior_rows,
           {_OPENING_FIGURES},
           coalesce(max(h.taxable_income_y) FILTER (month(p.pay_date) <> 1), 0) AS prior_income_y
    FROM ({previous_cutoffs_sql(dates)}) p
    LEFT JOIN {HISTORY} h ON h.partner_code = p.partner_code AND h.pay_date = p.previous_cutoff
    GROUP BY ALL
    """


def corrected_opening_state_sql(dates: str) -> str:
    """Return SQL for each account's opening balances per date, from its latest prior statement."""
    return f"""
    WITH latest AS (
        SELECT d.pay_date, h.partner_code, h.channel, max(h.pay_date) AS prior_date
        FROM ({dates}) d JOIN {HISTORY} h ON h.pay_date < d.pay_date
        GROUP BY ALL
    )
    SELECT p.pay_date, p.partner_code, p.channel, p.prior_date, {_OPENING_FIGURES},
           coalesce(max(h.taxable_income_y) FILTER (year(h.pay_date) = year(p.pay_date)), 0)
               AS prior_income_y
    FROM latest p
    JOIN {HISTORY} h
      ON h.partner_code = p.partner_code AND h.channel = p.channel AND h.pay_date = p.prior_date
    GROUP BY ALL
    """


OPENING_STATE = opening_state(RUN_DATES)
CORRECTED_OPENING_STATE = corrected_opening_state_sql(RUN_DATES)

_LEDGER_DATES = "SELECT DISTINCT pay_date FROM ledger_lines"


def _statement_figures_sql(**column_exprs: str) -> str:
    columns = (
        f"({expr})::DECIMAL(18, 2) AS {name}" for name, expr in column_exprs.items()
    )
    return f"""
    SELECT pay_date, partner_code, channel, channel_name, {", ".join(columns)}
    FROM (
        SELECT t.*, greatest(prior_rows, 1) AS times, coalesce(balance_forward, 0) AS brought,
               coalesce(paid, 0) AS paid_out, coalesce(hold_payment_y, 0) AS held,
               coalesce(prior_income_y, 0) AS prior_income
        FROM ({PERIOD_TOTALS}) t
        LEFT JOIN ({opening_state(_LEDGER_DATES)}) USING (pay_date, partner_code)
    )
    """


_BALANCE = f"brought + paid_out + times * ({NET_INCOME} + coalesce(debt_clearance, 0))"

CARRIED_FIGURES = _statement_figures_sql(
    balance_forward="brought",
    paid="paid_out",
    hold_payment_y="held",
    taxable_income_m="times * taxable_income_m",
    taxable_income_y="prior_income + times * taxable_income_m",
)
NET_INCOMES = _statement_figures_sql(
    taxable_income_m="times * taxable_income_m",
    tax_m="0",
    income_after_tax="times * taxable_income_m",
    other_non_taxable_income="times * other_non_taxable_income",
    other_non_taxable_deduction="times * other_non_taxable_deduction",
    woff="times * woff",
    won="times * won",
    net_income=f"times * {NET_INCOME}",
)
ENDING_BALANCES = _statement_figures_sql(
    balance_forward="brought",
    paid="paid_out",
    debt_clearance="times * debt_clearance",
    net_income=f"times * {NET_INCOME}",
    ending_balance=_BALANCE,
)
PAYOUTS_AND_DEBTS = _statement_figures_sql(
    ending_balance=_BALANCE,
    hold_payment_y="held",
    payment_bank_transfer=f"greatest({_BALANCE} - held, 0)",
    debt_m=f"least({_BALANCE}, 0)",
)


def partner_hold_lines(totals: str) -> str:
    """Return SQL for whole-payment hold lines, based on the income in the given period totals."""
    return f"""
    SELECT h.id AS ref_id, d.pay_date, h.partner_code, h.channel, d.income,
           if(value_type = '01', hold_value * 0.01, NULL)::DECIMAL(11, 6) AS percentage,
           {_held_amount_sql("income")} AS amount, 'HOLD_PARTNER' AS data_type
    FROM {HOLDS} h
    JOIN (
        SELECT pay_date, partner_code, channel, {money_sum_sql("taxable_income_m")} AS income
        FROM ({totals}) GROUP BY ALL
    ) d ON d.partner_code = h.partner_code AND d.channel = h.channel AND {_ACTIVE_HOLD_CONDITION}
    WHERE holding_type = '01' AND h.partner_code IN (SELECT partner_code FROM {PARTNERS})
    """


def hold_movements_sql(totals: str) -> str:
    """Return SQL for the held and released amounts by account and pay date, given period totals."""
    return f"""
    SELECT partner_code, channel, pay_date, {money_sum_sql("amount")} AS hold_payment_m,
           {money_sum_sql("released")} AS release_payment
    FROM (
        SELECT * FROM ({partner_hold_lines(totals)})
        UNION ALL BY NAME
        SELECT r.partner_code, r.channel, r.cutoff_date AS pay_date, r.amount AS released
        FROM {RELEASES} r JOIN {HOLDS} h ON h.id = r.hold_ref_id
        WHERE h.holding_type = '01' AND h.agent_code IS NULL
    )
    WHERE partner_code IS NOT NULL AND channel IS NOT NULL AND pay_date IS NOT NULL
    GROUP BY ALL
    """


PARTNER_HOLD_LINES = partner_hold_lines(PERIOD_TOTALS)

ROLLED_HOLDS = f"""
SELECT pay_date, partner_code, channel, hold_payment_m, release_payment,
       (coalesce(o.hold_payment_y, 0) + coalesce(hold_payment_m - release_payment, 0))
           ::DECIMAL(18, 2) AS hold_payment_y
FROM (SELECT DISTINCT pay_date, partner_code, channel FROM ({PERIOD_TOTALS}))
LEFT JOIN ({hold_movements_sql(PERIOD_TOTALS)}) USING (pay_date, partner_code, channel)
LEFT JOIN ({corrected_opening_state_sql(_LEDGER_DATES)}) o USING (pay_date, partner_code, channel)
"""

PARTNER_HOLD_BALANCES = f"""
SELECT *, (sum(hold_payment_m - release_payment)
           OVER (PARTITION BY partner_code, channel ORDER BY pay_date))::DECIMAL(18, 2)
          AS hold_payment_y
FROM ({hold_movements_sql(PERIOD_TOTALS)})
"""

ACCOUNT_PERIODS = f"""
SELECT partner_code, channel, pay_date, {money_sum_sql("taxable_income_m")} AS taxable_income_m,
       {money_sum_sql(f"{NET_INCOME} + coalesce(debt_clearance, 0)")} AS movement,
       row_number() OVER (PARTITION BY partner_code, channel ORDER BY pay_date) AS step
FROM ({PERIOD_TOTALS})
WHERE partner_code IS NOT NULL AND channel IS NOT NULL
GROUP BY partner_code, channel, pay_date
"""

PAYOUT_CHAIN = f"""
WITH RECURSIVE periods AS MATERIALIZED (
    SELECT p.*, coalesce(b.hold_payment_y, 0) AS hold_payment_y
    FROM ({ACCOUNT_PERIODS}) p
    ASOF LEFT JOIN ({PARTNER_HOLD_BALANCES}) b
      ON b.partner_code = p.partner_code AND b.channel = p.channel AND p.pay_date >= b.pay_date
), chain AS (
    SELECT *, movement AS ending_balance FROM periods WHERE step = 1
    UNION ALL
    SELECT p.*, c.ending_balance - greatest(c.ending_balance - c.hold_payment_y, 0) + p.movement
    FROM chain c
    JOIN periods p ON p.partner_code = c.partner_code AND p.channel = c.channel
                  AND p.step = c.step + 1
)
SELECT partner_code, channel, pay_date, movement, hold_payment_y, ending_balance,
       greatest(ending_balance - hold_payment_y, 0)::DECIMAL(18, 2) AS payment_bank_transfer,
       least(ending_balance, 0) AS debt_m
FROM chain
"""

YEAR_TO_DATE_INCOME = f"""
WITH RECURSIVE periods AS MATERIALIZED ({ACCOUNT_PERIODS}), chain AS (
    SELECT *, taxable_income_m AS calendar_income_y, taxable_income_m AS taxable_income_y
    FROM periods WHERE step = 1
    UNION ALL
    SELECT p.*,
           p.taxable_income_m + if(year(p.pay_date) = year(c.pay_date), c.calendar_income_y, 0),
           p.taxable_income_m + if(month(p.pay_date) = 1, 0, c.taxable_income_y)
    FROM chain c
    JOIN periods p ON p.partner_code = c.partner_code AND p.channel = c.channel
                  AND p.step = c.step + 1
)
SELECT partner_code, channel, pay_date, taxable_income_m, calendar_income_y, taxable_income_y,
       (taxable_income_y - calendar_income_y)::DECIMAL(18, 2) AS difference
FROM chain
"""

PERIODS_TO_RERUN = f"""
WITH posted AS (
    SELECT partner_code, pay_date, max(created_date) AS posted_at
    FROM {LEDGER_LINES} WHERE agent_code IS NULL GROUP BY ALL
), arrivals (feed, partner_code, pay_date, created_date) AS (
    SELECT 'bonus', partner_code, calculate_date, created_date FROM {BONUS_RESULTS}
    UNION ALL SELECT 'commission', partner_code, pay_date, created_date FROM {COMMISSIONS}
    UNION ALL SELECT 'adjustment', partner_code, cutoff_date, created_date FROM {ADJUSTMENTS}
    UNION ALL SELECT 'release', partner_code, cutoff_date, created_date FROM {RELEASES}
)
SELECT partner_code, pay_date, posted_at,
       count(*) FILTER (feed = 'bonus') AS late_bonuses,
       count(*) FILTER (feed = 'commission') AS late_commissions,
       count(*) FILTER (feed = 'adjustment') AS late_adjustments,
       count(*) FILTER (feed = 'release') AS late_releases,
       max(created_date) AS last_arrival
FROM posted JOIN arrivals USING (partner_code, pay_date)
WHERE created_date > posted_at
GROUP BY ALL
"""

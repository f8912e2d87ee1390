"""DuckDB SQL reference queries for the exact reports, using their default arguments."""

from paytally import defaults
from paytally.operators.sql import (
    CLASSIFIED_COMMISSIONS,
    PARTNER_LEDGER,
    RUN_DATES,
    money_sum_sql,
)
from paytally.sources.sql import COMMISSIONS, HISTORY, HOLDS, LEDGER_LINES, PARTNERS

GL_POSTING_TOTALS = f"""
SELECT (4 - bit_count(grouping(pay_date, channel, type_group, type_code)))::INTEGER AS depth,
       pay_date, channel, type_group, type_code, count(*) AS line_count,
       {money_sum_sql("amount", "amount > 0")} AS credits,
       {money_sum_sql("amount", "amount < 0")} AS debits,
       {money_sum_sql("tax_amount")} AS tax_amount
FROM (SELECT * REPLACE (upper(type_group) AS type_group) FROM ({PARTNER_LEDGER}))
GROUP BY ROLLUP (pay_date, channel, type_group, type_code)
"""

ANNUAL_TAX_REPORT = f"""
SELECT partner_code, year(pay_date)::INTEGER AS tax_year, tax_rate, p.partner_name,
       count(*) AS line_count, {money_sum_sql("amount")} AS taxable_amount,
       {money_sum_sql("tax_amount")} AS tax_amount
FROM ({PARTNER_LEDGER}) LEFT JOIN {PARTNERS} p USING (partner_code)
WHERE pay_date IS NOT NULL AND partner_code IS NOT NULL AND tax_nontax = 'Taxable'
GROUP BY ALL
"""

AUDIT_SAMPLE = f"""
WITH laid_out AS (
    SELECT id, partner_code, pay_date, amount,
           (sum(abs(amount)) OVER (ORDER BY id))::DECIMAL(28, 2) AS running_total
    FROM {LEDGER_LINES} WHERE amount <> 0
), points AS (
    SELECT unnest(generate_series(25000, floor(max(running_total))::BIGINT, 50000)) AS point
    FROM laid_out
)
SELECT l.*, count(*) AS hits
FROM laid_out l JOIN points ON point > running_total - abs(amount) AND point <= running_total
GROUP BY ALL
"""

COMMISSION_ACCRUAL = f"""
SELECT d.pay_date AS month_end, channel, type_code, count(*) AS item_count,
       {money_sum_sql("com_amount")} AS accrued,
       {money_sum_sql("com_amount", "i.pay_date IS NULL")} AS undated
FROM ({RUN_DATES}) d
JOIN ({CLASSIFIED_COMMISSIONS}) i
  ON i.cutoff_date <= d.pay_date AND (i.pay_date > d.pay_date OR i.pay_date IS NULL)
WHERE d.pay_date = last_day(d.pay_date)
GROUP BY ALL
"""

POLICY_COMMISSION_BREAKDOWN = f"""
SELECT partner_code, policy_no, count(*) AS item_count,
       {money_sum_sql("com_amount", "type_code = 'SG_COM'")} AS single_amount,
       {money_sum_sql("com_amount", "type_code = 'FY_COM'")} AS first_year_amount,
       {money_sum_sql("com_amount", "type_code = 'RY_COM'")} AS renewal_amount,
       {money_sum_sql("com_amount", "type_code IS NULL")} AS unclassified_amount,
       {money_sum_sql("com_amount", "com_amount < 0")} AS taken_back,
       min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date
FROM ({CLASSIFIED_COMMISSIONS})
WHERE partner_code IS NOT NULL AND policy_no IS NOT NULL
GROUP BY ALL
"""

TOP_PARTNERS = f"""
WITH amounts AS (
    SELECT date_trunc('month', pay_date)::DATE AS pay_month, channel, partner_code,
           {money_sum_sql("com_amount")} AS amount
    FROM {COMMISSIONS}
    WHERE partner_code IS NOT NULL AND channel IS NOT NULL AND pay_date IS NOT NULL
    GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, (row_number() OVER (league ORDER BY amount DESC, partner_code))::INTEGER AS place,
           amount::DOUBLE / (sum(amount) OVER league)::DOUBLE AS share
    FROM amounts WINDOW league AS (PARTITION BY pay_month, channel)
)
SELECT r.pay_month, r.channel, r.place AS partner_rank, r.partner_code, r.amount, r.share,
       p.place AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.channel = r.channel AND p.partner_code = r.partner_code
                  AND p.pay_month + INTERVAL 1 MONTH = r.pay_month
WHERE r.place <= 10
"""

DEBT_SPELLS = f"""
WITH balances AS (
    SELECT partner_code, channel, pay_date, max(ending_balance) AS balance FROM {HISTORY}
    WHERE partner_code IS NOT NULL AND channel IS NOT NULL AND pay_date IS NOT NULL
    GROUP BY ALL
), debts AS (
    SELECT *, (SELECT min(c.pay_date) FROM balances c
               WHERE c.partner_code = d.partner_code AND c.channel = d.channel
                 AND c.pay_date > d.pay_date AND c.balance >= 0) AS cleared_date
    FROM balances d WHERE balance < 0
)
SELECT partner_code, channel, min(pay_date) AS first_date, max(pay_date) AS last_date,
       count(*) AS periods, min(balance) AS deepest_debt, arg_max(balance, pay_date) AS last_debt,
       cleared_date
FROM debts GROUP BY ALL
"""

HELD_MONEY_AGING = f"""
WITH lots AS (
    SELECT ref_id AS id, DATE '{defaults.CUTOFF}' - pay_date AS days, -sum(amount) AS lot
    FROM ledger_lines WHERE data_type = 'HOLD_COMP' AND amount < 0 AND days >= 0
    GROUP BY ALL
), used AS (
    SELECT *, lot - greatest(0,
        (SELECT coalesce(sum(amount), 0) FROM releases
         WHERE hold_ref_id = l.id AND amount > 0 AND cutoff_date <= '{defaults.CUTOFF}')
        - (SELECT coalesce(sum(o.lot), 0) FROM lots o WHERE o.id = l.id AND o.days > l.days)
    ) AS rest
    FROM lots l
)
SELECT partner_code, count(DISTINCT id) AS hold_count,
       {money_sum_sql("rest", "days <= 90")} AS days_0_90,
       {money_sum_sql("rest", "days > 90 AND days <= 180")} AS days_91_180,
       {money_sum_sql("rest", "days > 180 AND days <= 365")} AS days_181_365,
       {money_sum_sql("rest", "days > 365")} AS days_over_365, {money_sum_sql("rest")} AS still_held
FROM used JOIN {HOLDS} USING (id)
WHERE rest > 0 AND holding_type = '02' AND agent_code IS NULL
GROUP BY ALL
"""

HEAVY_PARTNERS = f"""
SELECT partner_code, count(*) AS item_count, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM {COMMISSIONS} WHERE partner_code IS NOT NULL
GROUP BY partner_code QUALIFY item_count * 100 >= total_items
"""

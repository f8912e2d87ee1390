"""DuckDB reference queries for the streaming tables' contents after all input is processed."""

from paytally.operators.sql import (
    ACCOUNT_PERIODS,
    CLASSIFIED_COMMISSIONS,
    COMMISSION_MATCHES,
    adjustment_lines,
    enriched_lines_sql,
    money_sum_sql,
)
from paytally.sources.sql import COMMISSIONS, HOLDS, RELEASES

COMMISSION_TOTALS = f"""
SELECT pay_date, partner_code, channel, type_code, count(*) AS item_count,
       {money_sum_sql("com_amount")} AS amount,
       EXISTS (FROM ({COMMISSION_MATCHES}) m
               WHERE m.partner_code = i.partner_code AND m.pay_date = i.pay_date) AS eligible
FROM ({CLASSIFIED_COMMISSIONS}) i
WHERE partner_code IS NOT NULL AND pay_date IS NOT NULL
GROUP BY pay_date, partner_code, channel, type_code
"""

DISTINCT_COMMISSIONS = f"""
WITH items AS (
    SELECT policy_no, partner_code, channel, cutoff_date, pay_date, frequency, component_year,
           com_amount
    FROM {COMMISSIONS}
)
SELECT DISTINCT * FROM items WHERE policy_no IS NOT NULL
UNION ALL
SELECT * FROM items WHERE policy_no IS NULL
"""

LATE_COMMISSIONS = f"""
SELECT week_start, channel, count(*) AS item_count, count(*) FILTER (delay > 0) AS late_count,
       {money_sum_sql("com_amount", "delay > 0")} AS late_amount,
       (max(delay) FILTER (delay > 0))::INTEGER AS longest_delay
FROM (
    SELECT channel, com_amount, created_date::DATE - pay_date AS delay,
           created_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start
    FROM {COMMISSIONS} WHERE created_date IS NOT NULL
)
GROUP BY ALL
"""

_PARTNER_ADJUSTMENTS = f"""
SELECT *, NULL::VARCHAR AS tax_nontax, NULL::DECIMAL(9, 4) AS tax_rate
FROM ({adjustment_lines("agent_code IS NULL")})
"""

ADJUSTMENT_POSTINGS = f"""
SELECT ref_id, pay_date, partner_code, partner_name, channel, type_code, type_group, tax_nontax,
       amount, tax_amount
FROM ({enriched_lines_sql(_PARTNER_ADJUSTMENTS)})
"""

ACCOUNT_BALANCES = f"""
WITH RECURSIVE periods AS MATERIALIZED ({ACCOUNT_PERIODS}), chain AS (
    SELECT *, movement AS balance FROM periods WHERE step = 1
    UNION ALL
    SELECT p.*, least(c.balance, 0) + p.movement
    FROM chain c
    JOIN periods p ON p.partner_code = c.partner_code AND p.channel = c.channel
                  AND p.step = c.step + 1
)
SELECT partner_code, channel, count(*) AS periods, max(pay_date) AS last_pay_date,
       {money_sum_sql("balance", "balance > 0")} AS total_transferred,
       least(arg_max(balance, pay_date), 0) AS debt
FROM chain GROUP BY ALL
"""

RELEASE_MATCHES = f"""
SELECT r.id AS release_id, r.hold_ref_id, r.cutoff_date, r.partner_code, r.amount, h.type_code,
       CASE WHEN h.id IS NULL THEN 'unmatched'
            WHEN h.agent_code IS NOT NULL THEN 'agent'
            WHEN h.holding_type = '02' THEN 'component'
            WHEN h.holding_type = '01' THEN 'partner'
            ELSE 'unknown_kind' END AS status,
       (h.partner_code = r.partner_code) IS TRUE AS same_partner
FROM {RELEASES} r LEFT JOIN {HOLDS} h ON h.id = r.hold_ref_id
"""

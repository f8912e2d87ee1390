"""DuckDB SQL equivalents of the audit queries with their default arguments."""

from paytally import defaults
from paytally.jobs.sql import (
    CORRECTED_PERIOD_STATEMENTS,
    PERIOD_LEDGER,
    PERIOD_STATEMENTS,
    RANGE_STATEMENTS,
    REPAIRED_PERIOD_STATEMENTS,
)
from paytally.operators.sql import (
    BONUS_LINES,
    CLASSIFIED_COMMISSIONS,
    COMMISSION_LINES,
    COMMISSION_MATCHES,
    CORRECTED_COMMISSION_LINES,
    PARTNER_LEDGER,
    money_sum_sql,
    previous_cutoffs_sql,
)
from paytally.plans.sql import (
    run_dates_from_sql,
    ledger,
    single_date_sql,
    statements,
    statements_by_channel_sql,
)
from paytally.rules import ADOPTION_ORDER, Rules
from paytally.sources.sql import (
    ADJUSTMENTS,
    BONUS_RESULTS,
    CLOSINGS,
    COMMISSIONS,
    GL_MAPPING,
    HISTORY,
    HOLDS,
    LEDGER_LINES,
    SCHEME_CALENDAR,
    SCHEMES,
)


def _impact_sql(corrected_statements: str) -> str:
    return f"""
SELECT partner_code,
       {money_sum_sql("taxable_income_m", "NOT corrected")} AS current_income,
       {money_sum_sql("payment_bank_transfer", "NOT corrected")} AS current_transfer,
       {money_sum_sql("debt_m", "NOT corrected")} AS current_debt,
       {money_sum_sql("taxable_income_m", "corrected")} AS corrected_income,
       {money_sum_sql("payment_bank_transfer", "corrected")} AS corrected_transfer,
       {money_sum_sql("debt_m", "corrected")} AS corrected_debt,
       (corrected_transfer - current_transfer)::DECIMAL(18, 2) AS transfer_change
FROM (
    SELECT *, false AS corrected FROM ({PERIOD_STATEMENTS})
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM ({corrected_statements})
)
GROUP BY partner_code
"""


RULE_IMPACT = _impact_sql(CORRECTED_PERIOD_STATEMENTS)
REPAIR_IMPACT = _impact_sql(REPAIRED_PERIOD_STATEMENTS)


def _after_corrections_sql(count: int) -> str:
    rules = Rules(**dict.fromkeys(ADOPTION_ORDER[:count], True))
    ledger_sql = ledger(single_date_sql(defaults.CUTOFF), rules=rules)
    statements_sql = (
        statements_by_channel_sql(ledger_sql, rules)
        if rules.carry_by_channel
        else statements(ledger_sql)
    )
    if rules.partner_holds:
        statements_sql = CORRECTED_PERIOD_STATEMENTS
    return f"SELECT *, {count} AS adopted FROM ({statements_sql})"


def _step_change_sql(column: str) -> str:
    return money_sum_sql(
        f"if(adopted = step, {column}, -{column})", "adopted IN (step, step - 1)"
    )


CORRECTION_IMPACT = f"""
SELECT partner_code, step, correction,
       {_step_change_sql("taxable_income_m")} AS income_change,
       {_step_change_sql("taxable_income_y")} AS income_y_change,
       {_step_change_sql("payment_bank_transfer")} AS transfer_change,
       {_step_change_sql("debt_m")} AS debt_change
FROM ({" UNION ALL BY NAME ".join(map(_after_corrections_sql, range(len(ADOPTION_ORDER) + 1)))}),
     (VALUES {", ".join(map(str, enumerate(ADOPTION_ORDER, 1)))}) AS steps (step, correction)
GROUP BY ALL
"""

RERUN_DIFFERENCES = f"""
SELECT partner_code, channel, type_code, data_type,
       CASE WHEN bool_and(fresh) THEN 'added' WHEN bool_or(fresh) THEN 'changed'
            ELSE 'removed' END AS status,
       count(*) FILTER (NOT fresh) AS stored_count, count(*) FILTER (fresh) AS fresh_count,
       {money_sum_sql("amount", "NOT fresh")} AS stored_amount,
       {money_sum_sql("amount", "fresh")} AS fresh_amount,
       (fresh_amount - stored_amount)::DECIMAL(18, 2) AS difference
FROM (
    SELECT *, false AS fresh FROM {LEDGER_LINES} WHERE pay_date = '{defaults.CUTOFF}'
    UNION ALL BY NAME
    SELECT *, true AS fresh FROM ({PERIOD_LEDGER})
)
GROUP BY partner_code, channel, type_code, data_type
HAVING stored_count <> fresh_count OR stored_amount <> fresh_amount
"""

POSTING_RECONCILIATION = """
WITH expected AS (
    SELECT 'ADHOC' AS data_type, id AS ref_id, amount, cutoff_date FROM adjustments
    UNION ALL
    SELECT 'RELEASE_COMP', id, amount, cutoff_date FROM releases
    WHERE hold_ref_id IN (SELECT id FROM holds WHERE holding_type = '02')
), posted AS (
    SELECT * FROM ledger_lines WHERE data_type IN ('ADHOC', 'RELEASE_COMP') AND ref_id IS NOT NULL
)
SELECT data_type, ref_id,
       CASE WHEN count(e.ref_id) = 0 THEN 'no_source'
            WHEN count(p.id) = 0 THEN 'not_posted'
            WHEN count(p.id) > 1 THEN 'posted_twice'
            WHEN bool_or(p.amount IS DISTINCT FROM e.amount) THEN 'amount_differs'
            WHEN bool_or(p.pay_date IS DISTINCT FROM e.cutoff_date) THEN 'date_differs'
       END AS status,
       max(e.amount) AS source_amount, count(p.id) AS line_count,
       sum(p.amount)::DECIMAL(18, 2) AS posted_amount
FROM expected e FULL JOIN posted p USING (data_type, ref_id)
GROUP BY ALL
HAVING status IS NOT NULL
"""

COMMISSION_OVERPAYMENT = f"""
SELECT partner_code, pay_date, times_paid, {money_sum_sql("amount", "NOT due")} AS paid_amount,
       {money_sum_sql("amount", "due")} AS due_amount,
       (paid_amount - due_amount)::DECIMAL(18, 2) AS overpaid
FROM (
    SELECT *, false AS due FROM ({COMMISSION_LINES})
    UNION ALL
    SELECT *, true AS due FROM ({CORRECTED_COMMISSION_LINES})
)
LEFT JOIN (
    SELECT partner_code, pay_date, count(*) AS times_paid FROM ({COMMISSION_MATCHES}) GROUP BY ALL
) USING (partner_code, pay_date)
WHERE type_code IS NOT NULL
GROUP BY partner_code, pay_date, times_paid
HAVING paid_amount <> due_amount
"""

UNPAID_COMMISSIONS = f"""
WITH matches AS ({COMMISSION_MATCHES}), judged AS (
    SELECT *, CASE
        WHEN partner_code IS NULL THEN 'no_partner'
        WHEN pay_date IS NULL THEN 'no_pay_date'
        WHEN NOT EXISTS (FROM matches m WHERE m.partner_code = i.partner_code) THEN 'no_scheme'
        WHEN NOT EXISTS (
            FROM matches m WHERE m.partner_code = i.partner_code AND m.pay_date = i.pay_date
        ) THEN 'not_due'
        WHEN type_code IS NULL THEN 'unclassified'
        WHEN NOT EXISTS (
            FROM gl_mapping g WHERE g.type_code = i.type_code AND g.channel = i.channel
        ) THEN 'unmapped'
    END AS reason
    FROM ({CLASSIFIED_COMMISSIONS}) i
)
SELECT partner_code, pay_date, reason, count(*) AS item_count, {money_sum_sql("com_amount")} AS amount
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

DUPLICATE_COMMISSIONS = f"""
SELECT policy_no, partner_code, channel, cutoff_date, pay_date, frequency, component_year,
       com_amount, count(*) AS copies,
       (sum(com_amount) - min(com_amount))::DECIMAL(18, 2) AS excess_amount,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM {COMMISSIONS} WHERE policy_no IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

UNPAID_BONUS_RESULTS = f"""
WITH judged AS (
    SELECT *, if(calculate_date IS NULL, 'no_date', (
        SELECT CASE max(CASE WHEN (s.partner_code = r.partner_code) IS NOT TRUE THEN 1
                             WHEN (s.channel = r.channel) IS NOT TRUE THEN 2
                             WHEN s.cnb_type IS DISTINCT FROM 2 THEN 3 ELSE 4 END)
                    WHEN 1 THEN 'other_partner' WHEN 2 THEN 'other_channel'
                    WHEN 3 THEN 'not_partner_scheme' WHEN 4 THEN NULL ELSE 'unknown_code' END
        FROM {SCHEMES} s WHERE s.code = r.result_code
    )) AS reason
    FROM {BONUS_RESULTS} r
)
SELECT partner_code, result_code, calculate_date, reason, count(*) AS result_count,
       coalesce(sum(result_value), 0)::DECIMAL(30, 4) AS total_value
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

NON_FINAL_BONUSES = f"""
WITH judged AS (
    SELECT *, EXISTS (
        FROM {SCHEME_CALENDAR} c
        WHERE c.cnb_code = l.bonus_code AND upper(c.result_type) = 'FINAL'
          AND c.cutoff_date = l.cutoff_date AND c.cutoff_date = l.calculate_date
    ) AS is_final
    FROM ({BONUS_LINES}) l
)
SELECT partner_code, bonus_code, cutoff_date, count(*) FILTER (is_final) AS final_count,
       count(*) FILTER (NOT is_final) AS non_final_count,
       {money_sum_sql("amount", "is_final")} AS final_amount,
       {money_sum_sql("amount", "NOT is_final")} AS non_final_amount
FROM judged GROUP BY ALL HAVING non_final_count > 0
"""

SUSPECT_ADJUSTMENTS = f"""
WITH entries AS (
    SELECT * FROM {ADJUSTMENTS} WHERE type_code IS NOT NULL AND amount IS NOT NULL
), flags AS (
    SELECT id, 'oversized' AS flag FROM entries
    QUALIFY abs(amount) > 20 * quantile_disc(abs(amount)::DECIMAL(24, 2), 0.5)
                               OVER (PARTITION BY type_code)
    UNION ALL
    SELECT id, 'wrong_sign' FROM entries e LEFT JOIN {GL_MAPPING} g USING (type_code, channel)
    WHERE amount > 0 AND upper(coalesce(e.type_group, g.type_group)) = 'OTHER_DEDUCTION'
    UNION ALL
    SELECT DISTINCT e.id, 'keyed_twice' FROM entries e JOIN entries o USING (type_code, amount)
    WHERE e.partner_code IS NOT DISTINCT FROM o.partner_code
      AND e.agent_code IS NOT DISTINCT FROM o.agent_code
      AND e.cutoff_date IS NOT DISTINCT FROM o.cutoff_date
      AND o.created_date >= e.created_date - INTERVAL 72 HOUR
      AND (o.created_date < e.created_date OR o.created_date = e.created_date AND o.id < e.id)
)
SELECT id, flag, partner_code, type_code, amount FROM flags JOIN entries USING (id)
"""

AGENT_ADJUSTMENT_LEAK = f"""
SELECT partner_code, cutoff_date, count(agent_code) AS agent_entries,
       count(DISTINCT agent_code) AS agents,
       {money_sum_sql("amount", "agent_code IS NOT NULL")} AS agent_amount,
       {money_sum_sql("amount", "agent_code IS NULL")} AS own_amount
FROM {ADJUSTMENTS} WHERE cutoff_date IS NOT NULL
GROUP BY ALL HAVING agent_entries > 0
"""

ADJUSTMENT_POLICY_LINKS = f"""
WITH pieces AS (
    SELECT id, partner_code, trim(unnest(string_split(policy_no, ',')), ' ') AS piece
    FROM {ADJUSTMENTS}
)
SELECT id AS adjustment_id, piece AS policy_no, count(*) AS mentions,
       (SELECT count(*) FROM commissions c WHERE c.policy_no = p.piece) AS item_count,
       (SELECT count(*) FROM commissions c
        WHERE c.policy_no = p.piece AND c.partner_code = p.partner_code) AS own_item_count
FROM pieces p WHERE piece <> ''
GROUP BY id, partner_code, piece
"""

_UNPAID_REASON = """CASE
    WHEN pay_date IS NULL THEN 'no_pay_date'
    WHEN type_code IS NULL THEN 'no_type'
    WHEN type_group IS NULL OR tax_nontax IS NULL THEN 'unclassified'
    WHEN tax_nontax = 'Taxable' AND upper(type_group) = 'UPFRONT_FEE' THEN 'upfront_fee'
    WHEN tax_nontax = 'NonTaxable' AND upper(type_group) = 'ADVANCE' THEN 'advance'
    WHEN tax_nontax = 'Taxable' AND upper(type_group) IN (
        'BONUS', 'ALLOWANCE', 'COMMISSION', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION') THEN NULL
    WHEN tax_nontax = 'NonTaxable' AND upper(type_group) IN (
        'OTHER_INCOME', 'OTHER_DEDUCTION', 'DEBT_CLEARANCE', 'WOFF', 'WON') THEN NULL
    ELSE 'no_bucket'
END"""

UNPAID_LEDGER_LINES = f"""
SELECT id, pay_date, partner_code, type_code, amount, {_UNPAID_REASON} AS reason
FROM ({PARTNER_LEDGER}) WHERE reason IS NOT NULL
"""

_BACKFILL_DATES = run_dates_from_sql(defaults.BACKFILL_START)
MONEY_BRIDGE = f"""
WITH made AS MATERIALIZED ({RANGE_STATEMENTS}), prior AS (
    SELECT partner_code, pay_date AS previous_cutoff, count(*) AS prior_rows
    FROM (FROM made UNION ALL BY NAME FROM {HISTORY} WHERE pay_date < '{defaults.BACKFILL_START}')
    GROUP BY ALL
), lines AS (
    SELECT pay_date, channel, amount, prior_rows, {_UNPAID_REASON} AS reason
    FROM ({ledger(_BACKFILL_DATES)})
    LEFT JOIN ({previous_cutoffs_sql(_BACKFILL_DATES)}) USING (pay_date, partner_code)
    LEFT JOIN prior USING (partner_code, previous_cutoff)
)
SELECT pay_date, channel, {money_sum_sql("balance_forward + paid")} AS brought_forward,
       {money_sum_sql("amount")} AS ledger_amount,
       {money_sum_sql("amount", "reason IS NOT NULL")} AS unpaid_amount,
       {money_sum_sql("amount * (prior_rows - 1)", "reason IS NULL")} AS multiplied_amount,
       {money_sum_sql("payment_bank_transfer")} AS transfer,
       {money_sum_sql("ending_balance - payment_bank_transfer - debt_m")} AS kept_back,
       {money_sum_sql("debt_m")} AS debt
FROM (FROM lines UNION ALL BY NAME FROM made) GROUP BY ALL
"""

GL_MAPPING_GAPS = f"""
SELECT l.type_code, l.channel, CASE
           WHEN g.type_code IS NULL THEN 'missing'
           WHEN coalesce(upper(g.type_group), '') NOT IN (
               'COMMISSION', 'BONUS', 'ALLOWANCE', 'CONTEST', 'OTHER_INCOME', 'OTHER_DEDUCTION',
               'UPFRONT_FEE', 'DEBT_CLEARANCE', 'WOFF', 'WON', 'ADVANCE') THEN 'bad_group'
           WHEN coalesce(g.tax_nontax, '') NOT IN ('Taxable', 'NonTaxable') THEN 'bad_flag'
           WHEN g.tax_nontax = 'Taxable' AND g.tax_rate IS NULL THEN 'no_rate'
       END AS problem,
       count(*) AS line_count, count(DISTINCT partner_code) AS partner_count,
       {money_sum_sql("amount")} AS amount, max(pay_date) AS last_pay_date
FROM {LEDGER_LINES} l LEFT JOIN {GL_MAPPING} g USING (type_code, channel)
WHERE l.type_code IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
"""

LOST_BALANCES = f"""
WITH periods AS (
    SELECT partner_code, pay_date,
           (SELECT min(cutoff_date) FROM {CLOSINGS} c
            WHERE c.partner_code = h.partner_code AND c.cutoff_date > h.pay_date) AS idle_cutoff,
           (coalesce(max(ending_balance), 0) - coalesce(max(payment_bank_transfer), 0))
               ::DECIMAL(18, 2) AS unpaid_balance,
           coalesce(max(hold_payment_y), 0) AS held_balance
    FROM {HISTORY} h GROUP BY partner_code, pay_date
)
SELECT *, (SELECT min(n.pay_date) FROM periods n
           WHERE n.partner_code = p.partner_code AND n.pay_date > p.idle_cutoff) AS next_statement
FROM periods p
WHERE idle_cutoff IS NOT NULL AND (unpaid_balance <> 0 OR held_balance <> 0)
  AND NOT EXISTS (FROM periods n
                  WHERE n.partner_code = p.partner_code AND n.pay_date = p.idle_cutoff)
"""

STATEMENT_AUDIT = f"""
WITH judged AS (
    SELECT *, coalesce(payment_bank_transfer, 0)
              - greatest(coalesce(ending_balance, 0) - coalesce(hold_payment_y, 0), 0) AS excess,
           EXISTS (FROM {CLOSINGS} c
                   WHERE c.partner_code = h.partner_code AND c.cutoff_date = h.pay_date) AS closes
    FROM {HISTORY} h WHERE partner_code IS NOT NULL AND pay_date IS NOT NULL
)
SELECT partner_code, pay_date, count(*) AS statement_count,
       count(*) FILTER (excess <> 0) AS wrong_transfers, {money_sum_sql("excess")} AS transfer_excess,
       NOT closes AS off_calendar, closes AND count(*) > 1 AS multiplies_next
FROM judged GROUP BY partner_code, pay_date, closes
HAVING wrong_transfers > 0 OR off_calendar OR multiplies_next
"""

MISSED_DEBT_OFFSETS = f"""
WITH accounts AS (
    SELECT partner_code, channel, pay_date, coalesce(max(ending_balance), 0) AS balance,
           max(payment_bank_transfer) AS transfer
    FROM {HISTORY} WHERE partner_code IS NOT NULL AND channel IS NOT NULL AND pay_date IS NOT NULL
    GROUP BY ALL
)
SELECT partner_code, pay_date, {money_sum_sql("transfer", "balance >= 0")} AS transferred,
       {money_sum_sql("balance", "balance < 0")} AS debt, least(transferred, -debt) AS recoverable
FROM accounts GROUP BY partner_code, pay_date HAVING transferred > 0 AND debt < 0
"""

OVER_RELEASED_HOLDS = f"""
WITH activity (hold_id, dated, withheld, released) AS (
    SELECT ref_id, pay_date, -amount, 0 FROM ledger_lines WHERE data_type = 'HOLD_COMP'
    UNION ALL
    SELECT hold_ref_id, cutoff_date, 0, amount FROM releases
), to_date AS (
    SELECT d.hold_id, d.dated, {money_sum_sql("withheld")} AS kept, {money_sum_sql("released")} AS freed
    FROM (SELECT DISTINCT hold_id, dated FROM activity) d
    JOIN activity a ON a.hold_id = d.hold_id AND a.dated <= d.dated
    GROUP BY ALL
)
SELECT hold_id, partner_code, min(dated) FILTER (freed > kept) AS first_excess_date,
       max(freed - kept)::DECIMAL(18, 2) AS peak_excess, arg_max(kept, dated) AS withheld,
       arg_max(freed, dated) AS released
FROM to_date JOIN {HOLDS} ON id = hold_id
WHERE holding_type = '02' AND agent_code IS NULL
GROUP BY ALL HAVING peak_excess > 0
"""

FORGOTTEN_HOLDS = f"""
WITH sums AS (
    SELECT id AS hold_id, partner_code, type_code, coalesce(release_date - 1, end_date) AS ended,
           (SELECT {money_sum_sql("-amount")} FROM ledger_lines
            WHERE data_type = 'HOLD_COMP' AND ref_id = h.id AND pay_date IS NOT NULL) AS withheld,
           (SELECT {money_sum_sql("amount")} FROM releases
            WHERE hold_ref_id = h.id AND cutoff_date IS NOT NULL) AS released
    FROM {HOLDS} h WHERE holding_type = '02' AND agent_code IS NULL
)
SELECT *, (withheld - released)::DECIMAL(18, 2) AS still_held
FROM sums WHERE ended < '{defaults.CUTOFF}' AND withheld > released
"""

OVERLAPPING_HOLDS = f"""
WITH spans AS (
    SELECT *, coalesce(release_date - 1, end_date) AS last_day FROM {HOLDS}
    WHERE start_date IS NOT NULL AND agent_code IS NULL
)
SELECT a.id AS hold_id, b.id AS other_hold_id, partner_code, holding_type,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.last_day, b.last_day) AS overlap_end
FROM spans a JOIN spans b USING (partner_code, holding_type)
WHERE a.id < b.id AND (overlap_end IS NULL OR overlap_start <= overlap_end)
  AND (holding_type = '02' AND a.type_code = b.type_code
       OR holding_type = '01' AND a.channel = b.channel)
"""

HOLD_COMPETITION = f"""
SELECT id AS hold_id, partner_code, holding_type, start_date,
       coalesce(release_date - 1, end_date) AS last_day, count(*) AS competitor_count
FROM (SELECT unnest([hold_id, other_hold_id]) AS id FROM ({OVERLAPPING_HOLDS}))
JOIN {HOLDS} USING (id)
GROUP BY ALL
"""

CALENDAR_MISMATCHES = f"""
WITH due AS (SELECT DISTINCT partner_code, pay_date AS cutoff_date FROM ({COMMISSION_MATCHES}))
SELECT *, 'closes_not_due' AS problem FROM ({CLOSINGS} EXCEPT FROM due)
WHERE partner_code IN (SELECT partner_code FROM due)
UNION ALL
SELECT *, 'due_not_closing' FROM (FROM due EXCEPT {CLOSINGS})
"""

SHARED_SCHEME_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT partner_code, code FROM {SCHEMES}
    UNION
    SELECT partner_code, cnb_code FROM {SCHEME_CALENDAR}
), pairs AS MATERIALIZED (
    SELECT DISTINCT a.partner_code, b.partner_code AS other FROM uses a JOIN uses b USING (code)
    WHERE a.partner_code IS NOT NULL AND b.partner_code IS NOT NULL
), reached AS (
    SELECT * FROM pairs
    UNION
    SELECT r.partner_code, p.other FROM reached r JOIN pairs p ON p.partner_code = r.other
)
SELECT partner_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL
"""

"""DuckDB SQL equivalents of the batch jobs, run with their default arguments."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from paytally import defaults
from paytally.jobs.repairs import FEEDS
from paytally.operators.sql import (
    PARTNER_LEDGER,
    PERIODS_TO_RERUN,
    RUN_DATES,
    due_partners_sql,
    enriched_lines_sql,
    money_sum_sql,
    partner_hold_lines,
    period_totals,
)
from paytally.plans.sql import (
    chained_statements_sql,
    corrected_statements_sql,
    run_dates_from_sql,
    ledger,
    single_date_sql,
    statement_chains_sql,
    statements,
)
from paytally.rules import CORRECTED_RULES
from paytally.sources.sql import HISTORY, HOLDS, LEDGER_LINES, PARTNERS, RELEASES

PERIOD_LEDGER = f"""
SELECT pay_date, cutoff_date, calculate_date, partner_code, channel, channel_name, partner_name,
       type_code, type_name, type_desc, type_group, type_group_name, kpi_type, bonus_code,
       tax_nontax, amount, tax_rate, tax_amount, l1, l2, l3, l4, l5, l6, l7, l8, l9, l10,
       rfa_no, memo_no, memo_name, scheme_no, epayment_no, note, data_type, ref_id,
       'batch' AS created_by
FROM ({ledger(single_date_sql(defaults.CUTOFF))})
"""

PERIOD_STATEMENTS = statements(PERIOD_LEDGER)
CORRECTED_PERIOD_STATEMENTS = corrected_statements_sql(
    single_date_sql(defaults.CUTOFF), defaults.CUTOFF
)
RANGE_STATEMENTS = chained_statements_sql(defaults.BACKFILL_START)
CORRECTED_RANGE_STATEMENTS = corrected_statements_sql(
    run_dates_from_sql(defaults.BACKFILL_START), defaults.BACKFILL_START
)
STORED_LEDGER_STATEMENTS = statements(PARTNER_LEDGER)

_LISTED_PARTNERS = (
    f"SELECT trim(unnest(string_split('{defaults.PARTNER_LIST}', ',')), ' ')"
)
LISTED_PARTNER_STATEMENTS = statements(
    ledger(single_date_sql(defaults.CUTOFF), _LISTED_PARTNERS)
)

_DUE_PARTNERS = due_partners_sql(defaults.MID_MONTH_CUTOFF)
STATEMENTS_AFTER_DUE_PARTNERS = f"""
SELECT *, false AS is_new FROM {HISTORY}
WHERE (pay_date = '{defaults.MID_MONTH_CUTOFF}' AND partner_code IN ({_DUE_PARTNERS})) IS NOT TRUE
UNION ALL
SELECT pay_date, partner_code, channel, taxable_income_y, tax_y, ending_balance,
       payment_bank_transfer, hold_payment_y, true
FROM ({statements(ledger(single_date_sql(defaults.MID_MONTH_CUTOFF), _DUE_PARTNERS))})
"""


def _ledger_after_sql(cutoff: date, partners: str | None = None) -> str:
    partner_filter = f"partner_code IN ({partners})" if partners else "true"
    return f"""
    SELECT pay_date, cutoff_date, calculate_date, partner_code, channel, channel_name, agent_code,
           type_code, bonus_code, amount, data_type, ref_id, created_by
    FROM (
        SELECT * FROM {LEDGER_LINES} WHERE (pay_date = '{cutoff}' AND {partner_filter}) IS NOT TRUE
        UNION ALL BY NAME
        SELECT *, 'batch' AS created_by FROM ({ledger(single_date_sql(cutoff), partners)})
    )
    """


LEDGER_AFTER_RERUN = _ledger_after_sql(defaults.REOPENED_CUTOFF)
LEDGER_AFTER_DUE_PARTNERS = _ledger_after_sql(
    defaults.CUTOFF, due_partners_sql(defaults.CUTOFF)
)

RUN_CONTROL_TOTALS = f"""
SELECT l.*, count(s.pay_date) AS statement_count,
       {money_sum_sql("payment_bank_transfer")} AS transfer, {money_sum_sql("debt_m")} AS debt
FROM (
    SELECT pay_date, partner_code, count(*) AS line_count, {money_sum_sql("amount")} AS line_amount,
           {money_sum_sql("tax_amount")} AS line_tax
    FROM ({ledger(run_dates_from_sql(defaults.CURRENT_MONTH))}) GROUP BY ALL
) l
LEFT JOIN ({chained_statements_sql(defaults.CURRENT_MONTH)}) s
  ON s.pay_date = l.pay_date AND s.partner_code IS NOT DISTINCT FROM l.partner_code
GROUP BY ALL
"""

RESTATED_TRANSFERS = f"""
WITH restated AS (
    SELECT partner_code, pay_date, {money_sum_sql("payment_bank_transfer")} AS transfer
    FROM ({chained_statements_sql(defaults.YEAR_START)}) GROUP BY ALL
), kept AS (
    SELECT partner_code, pay_date, {money_sum_sql("payment_bank_transfer")} AS transfer
    FROM {HISTORY} WHERE pay_date >= '{defaults.YEAR_START}' GROUP BY ALL
)
SELECT partner_code, pay_date, coalesce(restated.transfer, 0) AS restated_transfer,
       coalesce(kept.transfer, 0) AS stored_transfer,
       (restated_transfer - stored_transfer)::DECIMAL(18, 2) AS difference,
       (sum(difference) OVER (PARTITION BY partner_code ORDER BY pay_date))::DECIMAL(18, 2)
           AS owed_to_date
FROM restated FULL JOIN kept USING (partner_code, pay_date)
WHERE partner_code IS NOT NULL
"""

FEED_CONTROL_TOTALS = f"""
WITH feeds (feed, settlement_date, amount) AS (
    SELECT 'bonus_results', calculate_date, result_value FROM bonus_results
    UNION ALL SELECT 'commissions', pay_date, com_amount FROM commissions
    UNION ALL SELECT 'adjustments', cutoff_date, amount FROM adjustments
    UNION ALL SELECT 'releases', cutoff_date, amount FROM releases
)
SELECT feed, settlement_date,
       CASE WHEN settlement_date IS NULL THEN 'no_date'
            WHEN pay_date IS NULL THEN 'off_calendar' ELSE 'loaded' END AS status,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(30, 4) AS total
FROM feeds LEFT JOIN ({RUN_DATES}) ON pay_date = settlement_date
GROUP BY ALL
"""


def _duplicate_keys_sql(table: str, *key_columns: str) -> str:
    key_exprs = ", ".join(f"nullif({column}::VARCHAR, '')" for column in key_columns)
    return f"""
    SELECT '{table}', 'repeated_key', count(*) FILTER (copies > 1), count(*)
    FROM (SELECT count(*) OVER (PARTITION BY {key_exprs}) AS copies FROM {table})
    """


def _unknown_partners_sql(table: str) -> str:
    is_known = f"partner_code IN (SELECT partner_code FROM {PARTNERS})"
    return f"""
    SELECT '{table}', 'unknown_partner', count(*) FILTER (({is_known}) IS NOT TRUE), count(*)
    FROM {table}
    """


INPUT_CHECKS = f"""
WITH checks (table_name, check_name, bad_rows, total_rows) AS (
    {_duplicate_keys_sql("partners", "partner_code")}
    UNION ALL {_duplicate_keys_sql("gl_mapping", "type_code", "channel")}
    UNION ALL {_duplicate_keys_sql("schemes", "code", "channel", "partner_code")}
    UNION ALL {_duplicate_keys_sql("scheme_calendar", "cnb_code", "channel", "partner_code", "cutoff_date")}
    UNION ALL {_duplicate_keys_sql("cutoff_calendar", "partner_code", "cutoff_type", "cutoff_date")}
    UNION ALL {_duplicate_keys_sql("statement_history", "partner_code", "channel", "pay_date")}
    UNION ALL {_unknown_partners_sql("bonus_results")}
    UNION ALL {_unknown_partners_sql("commissions")}
    UNION ALL {_unknown_partners_sql("adjustments")}
    UNION ALL {_unknown_partners_sql("holds")}
    UNION ALL {_unknown_partners_sql("releases")}
    UNION ALL
    SELECT 'releases', 'unknown_hold', count(*) - count(holds.id), count(*)
    FROM releases LEFT JOIN holds ON holds.id = hold_ref_id
)
SELECT *, table_name IN ('partners', 'gl_mapping') AND bad_rows > 0 AS blocking FROM checks
"""

ENRICHED_LEDGER = f"""
SELECT id, partner_name, type_name, type_desc, type_group, type_group_name, kpi_type, tax_nontax,
       amount, tax_rate, tax_amount
FROM ({enriched_lines_sql(LEDGER_LINES)})
"""

BANK_TRANSFERS = f"""
SELECT row_number() OVER (ORDER BY partner_code) AS payment_no, partner_code, partner_name,
       statement_count, amount, (sum(amount) OVER ())::DECIMAL(18, 2) AS batch_total
FROM (
    SELECT partner_code, count(*) FILTER (payment_bank_transfer > 0) AS statement_count,
           {money_sum_sql("payment_bank_transfer")} AS amount
    FROM ({PERIOD_STATEMENTS}) GROUP BY ALL
) JOIN {PARTNERS} USING (partner_code)
WHERE amount > 0
"""

STATEMENT_DOCUMENTS = f"""
SELECT partner_code, pay_date, p.partner_name, count(*) AS line_count,
       {money_sum_sql("amount", "amount > 0")} AS credits,
       {money_sum_sql("amount", "amount < 0")} AS debits,
       list(struct_pack(id, channel, data_type, type_code, amount) ORDER BY id) AS lines
FROM {LEDGER_LINES} LEFT JOIN {PARTNERS} p USING (partner_code)
WHERE partner_code IS NOT NULL AND pay_date IS NOT NULL AND type_code IS NOT NULL
  AND agent_code IS NULL
GROUP BY ALL
"""

DOCUMENT_PAGES = f"""
SELECT partner_code, pay_date, page_no, max(page_no) OVER document AS page_count, partner_name,
       count(*) AS line_count, {money_sum_sql("line.amount", "line.amount > 0")} AS credits,
       {money_sum_sql("line.amount", "line.amount < 0")} AS debits, list(line ORDER BY place) AS lines
FROM (
    SELECT *, (place - 1) // {defaults.PRINTED_PAGE_LENGTH} + 1 AS page_no
    FROM (
        SELECT partner_code, pay_date, partner_name, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS place
        FROM ({STATEMENT_DOCUMENTS})
    )
)
GROUP BY partner_code, pay_date, page_no, partner_name
WINDOW document AS (PARTITION BY partner_code, pay_date)
"""

CORRECTED_PERIOD_LEDGER = f"""
WITH typed AS MATERIALIZED (
    {ledger(single_date_sql(defaults.CUTOFF), rules=CORRECTED_RULES)}
), untyped AS (
    SELECT l.* EXCLUDE (income), h.channel_name
    FROM ({partner_hold_lines(period_totals("FROM typed"))}) l JOIN {HOLDS} h ON h.id = l.ref_id
    UNION ALL BY NAME
    SELECT r.id AS ref_id, r.cutoff_date AS pay_date, r.partner_code, r.channel, r.channel_name,
           r.amount, r.amount * 0 AS tax_amount, 'RELEASE_PARTNER' AS data_type
    FROM {RELEASES} r JOIN {HOLDS} h ON h.id = r.hold_ref_id
    WHERE h.holding_type = '01' AND h.agent_code IS NULL AND r.cutoff_date = '{defaults.CUTOFF}'
)
SELECT pay_date, cutoff_date, calculate_date, partner_code, channel, channel_name, partner_name,
       type_code, type_name, type_desc, type_group, type_group_name, kpi_type, bonus_code,
       tax_nontax, percentage, amount, tax_rate, tax_amount::DECIMAL(18, 2) AS tax_amount,
       l1, l2, l3, l4, l5, l6, l7, l8, l9, l10, rfa_no, memo_no, memo_name, scheme_no, epayment_no,
       note, data_type, ref_id, 'batch' AS created_by
FROM (
    FROM typed UNION ALL BY NAME
    SELECT *, pay_date AS cutoff_date, pay_date AS calculate_date
    FROM untyped LEFT JOIN {PARTNERS} USING (partner_code)
)
"""

_CORRECTED_PARTNERS = "VALUES ('P0000007'), ('P0000000'), ('P0000003')"
SUCCESSIVE_STATEMENTS = f"""
WITH march AS MATERIALIZED ({PERIOD_STATEMENTS}), march_again AS MATERIALIZED (
    {statements(ledger(single_date_sql(defaults.CUTOFF), _CORRECTED_PARTNERS))}
), after_march AS (
    FROM {HISTORY} WHERE pay_date <> '{defaults.CUTOFF}'
    UNION ALL BY NAME FROM march WHERE partner_code NOT IN ({_CORRECTED_PARTNERS})
    UNION ALL BY NAME FROM march_again
), mid_april AS MATERIALIZED (
    {statements(ledger(single_date_sql(date(2025, 4, 15))), "after_march")}
), after_mid_april AS (
    FROM after_march WHERE pay_date <> '2025-04-15' UNION ALL BY NAME FROM mid_april
)
SELECT 1 AS run_no, * FROM march
UNION ALL SELECT 2, * FROM march_again
UNION ALL SELECT 3, * FROM mid_april
UNION ALL SELECT 4, * FROM ({statements(ledger(single_date_sql(date(2025, 4, 30))), "after_mid_april")})
"""

_STILL_STORED = (
    "EXISTS (FROM stale WHERE code = o.partner_code AND o.pay_date < stale_from)"
)
CAUGHT_UP_STATEMENTS = f"""
WITH stale AS MATERIALIZED (
    SELECT partner_code AS code, min(pay_date) AS stale_from
    FROM ({PERIODS_TO_RERUN}) WHERE last_arrival >= DATE '{defaults.FIRST_ARRIVAL}' GROUP BY ALL
)
SELECT * EXCLUDE (code)
FROM ({statement_chains_sql(ledger(RUN_DATES, "FROM stale", since="stale_from"), _STILL_STORED)})
JOIN stale ON code = partner_code
"""


def _resolve_code_sql(column: str, table: str) -> str:
    def normalize(expr: str) -> str:
        return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"

    return f"""(
        SELECT CASE WHEN bool_or(k.{column} = f.{column}) THEN f.{column}
                    WHEN count(DISTINCT k.{column}) = 1 THEN min(k.{column}) END
        FROM {table} k
        WHERE k.{column} <> '' AND f.{column} <> ''
          AND {normalize(f"k.{column}")} = {normalize(f"f.{column}")}
    )"""


def _repaired_feed_sql(feed: str) -> str:
    return f"""{feed} AS MATERIALIZED (
        FROM (
            SELECT * REPLACE ({_resolve_code_sql("partner_code", "partners")} AS partner_code,
                              {_resolve_code_sql("channel", "gl_mapping")} AS channel)
            FROM main.{feed} f
        ) WHERE partner_code IS NOT NULL AND channel IS NOT NULL
    )"""


# The CTEs for the repaired feeds shadow the source tables of the same name.
REPAIRED_PERIOD_STATEMENTS = (
    f"WITH {', '.join(map(_repaired_feed_sql, FEEDS))} FROM ({PERIOD_STATEMENTS})"
)

REPAIR_TOTALS = f"""
WITH feeds (feed, partner_code, channel, amount) AS (
    SELECT 'bonus_results', partner_code, channel, result_value FROM bonus_results
    UNION ALL SELECT 'commissions', partner_code, channel, com_amount FROM commissions
    UNION ALL SELECT 'adjustments', partner_code, channel, amount FROM adjustments
    UNION ALL SELECT 'holds', partner_code, channel, NULL FROM holds
    UNION ALL SELECT 'releases', partner_code, channel, amount FROM releases
), judged AS (
    SELECT *, CASE WHEN new_code IS NULL OR new_channel IS NULL THEN 'rejected'
                   WHEN new_code = partner_code AND new_channel = channel THEN 'clean'
                   ELSE 'repaired' END AS status
    FROM (
        SELECT *, {_resolve_code_sql("partner_code", "partners")} AS new_code,
               {_resolve_code_sql("channel", "gl_mapping")} AS new_channel
        FROM feeds f
    )
)
SELECT feed, status, if(status = 'rejected', nullif(partner_code, ''), new_code) AS partner_code,
       if(status = 'rejected', nullif(channel, ''), new_channel) AS channel,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(30, 4) AS total
FROM judged GROUP BY ALL
"""

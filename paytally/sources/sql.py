"""The input tables as DuckDB subqueries, with empty text as null.

Every package states its queries a second time in a ``sql`` module, as plain SQL that gives no
thought to scale. The tests compare the two.
"""

from paytally.sources.schemas import INPUT_SCHEMAS


def _cleaned(table: str) -> str:
    columns = (
        f"nullif({name}, '') AS {name}" if dtype == "string" else name
        for name, dtype in INPUT_SCHEMAS[table].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"


PARTNERS = _cleaned("partners")
GL_MAPPING = _cleaned("gl_mapping")
SCHEMES = _cleaned("schemes")
SCHEME_CALENDAR = _cleaned("scheme_calendar")
BONUS_RESULTS = _cleaned("bonus_results")
COMMISSIONS = _cleaned("commissions")
ADJUSTMENTS = _cleaned("adjustments")
HOLDS = _cleaned("holds")
RELEASES = _cleaned("releases")
HISTORY = _cleaned("statement_history")
LEDGER_LINES = _cleaned("ledger_lines")

CLOSINGS = """(
SELECT DISTINCT nullif(partner_code, '') AS partner_code, cutoff_date
FROM cutoff_calendar WHERE cutoff_type = 'CNB_CUTOFF' AND cutoff_date IS NOT NULL
)"""

"""Full-table maintenance jobs: legacy import, enrichment, rebuild and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.stamps import BATCH_USER, audit_columns, utc_now
from paytally.jobs.validation import require_unique_keys
from paytally.operators.ledger import (
    enrich_lines,
    convert_legacy_lines,
    line_tax,
    build_partner_ledger,
)
from paytally.operators.opening import opening_state
from paytally.operators.ordering import paginate
from paytally.operators.statements import bucket_lines, period_totals
from paytally.plans.settlement import close_statements
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import (
    INPUT_SCHEMAS,
    LEDGER,
    STATEMENTS,
    Table,
    conform_to_schema,
)

# Bookmark key for the min and max id of the imported ledger lines.
_STORED_IDS_KEY = "stored ledger ids"
# Each pay date has its own block of ids for new lines. 2**22 blocks cover 10,000 years.
_IDS_PER_DAY = 2**38
_NEW_ID_RANGE_SIZE = 2**22 * _IDS_PER_DAY


def import_legacy_tables(inputs: Inputs, books: Books, *tables: Table) -> None:
    """Import the legacy ledger or statements into ``books``, skipping tables that already exist."""
    loaders = {
        LEDGER: lambda: convert_legacy_lines(inputs.ledger_lines),
        STATEMENTS: lambda: inputs.statement_history,
    }
    missing_tables = [
        table for table in tables if table.name not in books.edition().tables
    ]
    if missing_tables:
        with books.publication() as publication:
            publication.add_all({table: loaders[table]() for table in missing_tables})
            if LEDGER in missing_tables:
                publication.bookmarks[_STORED_IDS_KEY] = _get_id_range(
                    publication.read(LEDGER)
                )


def with_published_history(inputs: Inputs, books: Books) -> Inputs:
    """Return the inputs with the published statements as ``statement_history``.

    If ``books`` has no statements table yet, the legacy statements are imported first.
    """
    import_legacy_tables(inputs, books, STATEMENTS)
    return inputs.replace(statement_history=books.read(STATEMENTS))


def export(books: Books, output_dir: str) -> None:
    """Export the latest ledger and statements as ``ledger_lines`` and ``statement_history``.

    Controls, reports and other tools read these plain Parquet tables. Imported lines keep their
    id, which is also their ``stored_id``. All other ids depend only on the lines with the same pay
    date, so they are stable across exports until that date is settled with a different result.
    Existing tables in ``output_dir`` are never overwritten.
    """
    edition = books.edition()
    ledger = books.read(LEDGER, edition=edition).withColumn(
        "tax_rate", F.col("tax_rate") * 100
    )
    lines = conform_to_schema(ledger, INPUT_SCHEMAS["ledger_lines"]).withColumn(
        "stored_id", F.col("id")
    )
    min_id, max_id = edition.bookmarks.get(_STORED_IDS_KEY) or _get_id_range(lines)
    first_id = (
        max_id + 1
        if max_id < 2**63 - _NEW_ID_RANGE_SIZE
        else min_id - _NEW_ID_RANGE_SIZE
    )
    imported_lines = lines.filter("id IS NOT NULL")
    new_lines = lines.filter("id IS NULL")
    lines_with_ids = imported_lines.union(_assign_line_ids(new_lines, first_id))
    lines_with_ids.write.parquet(f"{output_dir}/ledger_lines.parquet")
    statements = conform_to_schema(
        books.read(STATEMENTS, edition=edition), INPUT_SCHEMAS["statement_history"]
    )
    statements.write.parquet(f"{output_dir}/statement_history.parquet")


def _get_id_range(lines: DataFrame) -> list[int]:
    return [bound or 0 for bound in lines.agg(F.min("id"), F.max("id")).first()]


def _assign_line_ids(lines: DataFrame, first_id: int) -> DataFrame:
    sort_columns = [
        name for name in lines.columns if name not in ("created_by", "created_date")
    ]
    day_ordinal = F.coalesce(
        F.datediff("pay_date", F.expr("DATE '0000-12-31'")), F.lit(0)
    )
    ranked = DataFrame.union(
        *paginate(lines.withColumn("day", day_ordinal), ["day"], sort_columns, 1)
    )
    id_offset = F.col("day").cast("bigint") * _IDS_PER_DAY + F.col("page_no")
    new_id = (F.expr(str(first_id)) + id_offset).cast("bigint")
    return ranked.withColumn("id", new_id).select(lines.columns)


def enrich_stored_ledger(inputs: Inputs, books: Books) -> DataFrame:
    """Enrich every published ledger line with its partner name, classification and tax.

    The lookup keys are checked for uniqueness first, so each line is returned exactly once, with
    its original id.
    """
    require_unique_keys(inputs)
    with books.publication() as publication:
        lines = enrich_lines(
            publication.read(LEDGER), inputs.partners, inputs.gl_mapping
        )
        publication.clear(LEDGER)
        return publication.add(LEDGER, line_tax(lines))


def rebuild_statements(
    inputs: Inputs, books: Books, user: str = BATCH_USER
) -> DataFrame:
    """Recompute all statements from the stored ledger lines and overwrite the published ones.

    Each period takes its opening state from the stored history, so an error in one period does not
    propagate to the next.
    """
    require_unique_keys(inputs)
    totals = period_totals(
        bucket_lines(build_partner_ledger(inputs.ledger_lines, inputs.gl_mapping))
    )
    with_opening_state = opening_state(
        totals, inputs.statement_history, inputs.cutoff_calendar
    )
    statements = close_statements(with_opening_state, inputs.partners).withColumns(
        audit_columns(user, utc_now())
    )
    with books.publication() as publication:
        publication.clear(STATEMENTS)
        return publication.add(STATEMENTS, statements)

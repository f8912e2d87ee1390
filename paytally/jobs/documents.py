"""Build statement documents that list the ledger lines behind each partner's payment.

The ledger is skewed: one partner may account for a third of it, far more than fits in a row.
Documents are therefore built and stored as bounded pages, which a mailer can stream in
``page_no`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY, sum_or_zero
from paytally.operators.ledger import name_partners, exclude_agent_rows
from paytally.operators.ordering import paginate
from paytally.sources.books import Books
from paytally.sources.schemas import Table, columns_of_type

PAGE_LENGTH = 50_000

_DOCUMENT_KEY = ("partner_code", "pay_date")
_LINE_SCHEMA = {
    "id": "bigint",
    **columns_of_type("string", "channel", "data_type", "type_code"),
    "amount": MONEY,
}
_LINE_TYPE = ",".join(f"{name}:{dtype}" for name, dtype in _LINE_SCHEMA.items())

DOCUMENT_PAGES = Table(
    "statement_documents",
    {
        "partner_code": "string",
        "pay_date": "date",
        **columns_of_type("bigint", "page_no", "page_count"),
        "partner_name": "string",
        "line_count": "bigint",
        **columns_of_type(MONEY, "credits", "debits"),
        "lines": f"array<struct<{_LINE_TYPE}>>",
    },
    "pay_date",
)


def paginate_documents(
    ledger_lines: DataFrame, partners: DataFrame, page_length: int = PAGE_LENGTH
) -> DataFrame:
    """Group lines with a type code into pages per partner and pay date, ordered by id.

    Pages are numbered from 1. Every page except a document's last has exactly ``page_length``
    lines, regardless of gaps in the ids.
    """
    lines = exclude_agent_rows(ledger_lines).filter(
        all_not_null(*_DOCUMENT_KEY, "type_code")
    )
    projected = lines.select(*_DOCUMENT_KEY, *_LINE_SCHEMA)
    paginated = DataFrame.union(
        *paginate(projected, _DOCUMENT_KEY, ["id"], page_length)
    )
    amount = F.col("amount")
    pages = paginated.groupBy(*_DOCUMENT_KEY, "page_no", "page_count").agg(
        F.count("*").alias("line_count"),
        sum_or_zero(amount, amount > 0).alias("credits"),
        sum_or_zero(amount, amount < 0).alias("debits"),
        F.sort_array(F.collect_list(F.struct(*_LINE_SCHEMA))).alias("lines"),
    )
    return name_partners(pages, partners)


def post_documents(
    ledger_lines: DataFrame,
    partners: DataFrame,
    books: Books,
    page_length: int = PAGE_LENGTH,
) -> DataFrame:
    """Overwrite the documents table, partitioned by pay date, and return the pages."""
    with books.publication() as transaction:
        transaction.clear(DOCUMENT_PAGES)
        return transaction.add(
            DOCUMENT_PAGES, paginate_documents(ledger_lines, partners, page_length)
        )


def merge_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one row per document. The largest document must fit in the reader's memory.

    Nearly all documents have a single page; these need no merging and skip the shuffle.
    """
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "lines")))
    multi_page_groups = pages.filter("page_count > 1").groupBy(
        *_DOCUMENT_KEY, "partner_name"
    )
    merged = multi_page_groups.agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero("credits").alias("credits"),
        sum_or_zero("debits").alias("debits"),
        F.flatten(sorted_pages["lines"]).alias("lines"),
    )
    return pages.filter("page_count = 1").select(merged.columns).union(merged)

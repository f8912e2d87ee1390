"""Append streaming micro-batches to a table, using tiered compaction to limit small files."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from paytally.sources.books import Transaction
from paytally.sources.schemas import Table

# Number of writes at one level that triggers compaction into a single write at the next level.
_MERGED_WRITES = 32


def append(transaction: Transaction, table: Table, rows: DataFrame) -> None:
    """Append a micro-batch to a table and compact any level that reaches the write threshold.

    Writes are only compacted with others at the same level. After a million batches, the data
    spans fewer than 128 writes and no row has been rewritten more than three times. Compaction
    runs in the same transaction as the append, so a crash cannot lose or duplicate rows.
    """
    writes_by_level = transaction.bookmarks.setdefault(f"{table.name}_writes", [])
    for level in count():
        if level == len(writes_by_level):
            writes_by_level.append([])
        existing_writes = transaction.writes(table)
        transaction.add(table, rows)
        writes_by_level[level].extend(transaction.writes(table) - existing_writes)
        if len(writes_by_level[level]) < _MERGED_WRITES:
            return
        rows = transaction.take(table, writes_by_level[level])
        writes_by_level[level].clear()

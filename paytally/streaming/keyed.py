"""Keyed tables for streaming upserts, with a write cost proportional to the size of the change."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.joins import filter_by_key
from paytally.sources.books import Books, Transaction
from paytally.sources.schemas import Table

# Compact the change log into the base table once it reaches this fraction of the table's rows. This
# caps write amplification at four rewritten rows per changed row, regardless of table size.
_COMPACTION_RATIO = 0.25
# Between compactions, merge this many change batches into one to limit the number of files.
_MERGED_BATCHES = 32


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, compared with null-safe equality.

    Each batch appends to a separate change log table, and readers take the latest row for each
    key. A ``clustered`` table is sorted by key, so that key filters can skip most files.
    """

    key: tuple[str, ...]
    clustered: bool = False

    @property
    def changes(self) -> Table:
        """The change log of rows not yet compacted, partitioned by batch number."""
        return Table(f"{self.name}_changes", {**self.columns, "batch": "int"}, "batch")

    def current(self, source: Books | Transaction) -> DataFrame:
        """Return the base table merged with its change log."""
        read = source.read
        if isinstance(source, Books):
            read = partial(read, edition=source.edition())
        changes = read(self.changes)
        unchanged = filter_by_key(read(self), changes, self.key, "left_anti")
        return unchanged.unionByName(self._latest(changes))

    def upsert(self, transaction: Transaction, rows: DataFrame) -> None:
        """Insert the rows, replacing any existing rows with the same key."""
        bookmarks = transaction.bookmarks
        if self.changes.name not in bookmarks:
            bookmarks[self.changes.name] = {
                "rows": transaction.read(self).count(),
                "batches": [],
            }
        row_counts = bookmarks[self.changes.name]
        if row_counts["rows"]:
            self._append(transaction, rows, row_counts["batches"])
            if sum(row_counts["batches"]) < _COMPACTION_RATIO * row_counts["rows"]:
                return
            rows = self.current(transaction)
        transaction.clear(self)
        transaction.clear(self.changes)
        if self.clustered:
            rows = rows.sort(self.partition, *self.key)
        written = transaction.add(self, rows, regroup=not self.clustered)
        row_counts.update(rows=written.count(), batches=[])

    def _append(
        self, transaction: Transaction, rows: DataFrame, batches: list[int]
    ) -> None:
        if len(batches) == _MERGED_BATCHES:
            merged = self._latest(transaction.read(self.changes))
            transaction.clear(self.changes)
            batches.clear()
            self._append(transaction, merged, batches)
        written = transaction.add(
            self.changes, rows.withColumn("batch", F.lit(len(batches)))
        )
        batches.append(written.count())

    def _latest(self, changes: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            changes.withColumn("age", row_number).filter("age = 1").drop("age", "batch")
        )

"""Run streaming jobs that commit each micro-batch to the books exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paytally.errors import CheckpointMismatchError
from paytally.session import settings
from paytally.sources.books import Books, Transaction
from paytally.sources.schemas import Table
from paytally.streaming.keyed import KeyedTable

# State never expires, so store it on disk in RocksDB rather than on the executor heap. Changelog
# checkpointing saves only each batch's changes, and disabling row count tracking avoids a read on
# every write. Values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the handler that writes its micro-batches to a table in the books.

    Attributes:
        table: The target table. Its name is also used for the checkpoint directory.
        rows: The streaming DataFrame.
        mode: The output mode.
        apply: Writes one batch within a transaction. Use :func:`cached` to read the batch repeatedly.
    """

    table: Table
    rows: DataFrame
    mode: str
    apply: Callable[[Transaction, DataFrame], object]

    def start(self, books: Books, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its last checkpoint.

        With a trigger interval such as ``"5 minutes"``, the query runs indefinitely. Without one,
        it stops after processing all data that was available when it started.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .option("checkpointLocation", f"{books.root}/checkpoints/{self.table.name}")
            .foreachBatch(lambda batch, batch_id: self._publish(books, batch, batch_id))
            .trigger(**trigger)
        )
        with _START_LOCK:
            state_conf = {
                key: books.spark.conf.get(key, default)
                for key, default in _STATE_STORE_SETTINGS.items()
            }
            with settings(books.spark, state_conf):
                return writer.start()

    def catch_up(self, books: Books) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(books).awaitTermination()
        if isinstance(self.table, KeyedTable):
            return self.table.current(books)
        return books.read(self.table)

    def _publish(self, books: Books, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch together with its ID, so that a replay after a crash can be detected."""
        last_committed_id = books.edition().bookmarks.get(self.table.name, -1)
        if batch_id == last_committed_id:
            # The rows are already committed, but Spark only saves state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != last_committed_id + 1:
            raise CheckpointMismatchError(
                f"the {self.table.name} checkpoint does not belong to the books"
            )
        # Spark disables AQE for stateful streams. The batch is already planned, so re-enable it:
        # downstream processing needs skew handling and output file sizing like any other job.
        aqe_settings = settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_settings, books.publication() as transaction:
            self.apply(transaction, batch)
            transaction.bookmarks[self.table.name] = batch_id


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date."""
    return [value for (value,) in rows.select(column).distinct().collect()]

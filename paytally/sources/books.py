"""A store of partitioned Parquet tables (the books) with atomic multi-table commits.

A run's ledger and statements must become visible together, and Parquet has no transactions. Jobs
therefore only write new directories, then commit a small snapshot file listing the active ones::

    <root>/ledger/write=<id>/pay_date=2025-03-31/part-*.parquet
    <root>/statements/write=<id>/pay_date=2025-03-31/part-*.parquet
    <root>/editions/0000000007.json

A job that fails before committing leaves the tables unchanged. Nothing is overwritten or deleted,
so readers are isolated from writers and auditors can read any earlier snapshot (edition).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paytally.errors import ConcurrentModificationError
from paytally.sources.files import HadoopFileSystem
from paytally.sources.schemas import Table, conform_to_schema, to_ddl

PartitionValue = date | int | str | None

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Snapshot:
    """Metadata for one version of the table store.

    Attributes:
        tables: The IDs of the writes holding the data, by table and partition directory.
        bookmarks: JSON-serializable progress state for each restartable job.
    """

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    bookmarks: dict[str, Any] = field(default_factory=dict)


def _partition_dir_name(table: Table, value: PartitionValue) -> str:
    return f"{table.partition}={_NULL_PARTITION if value is None else value}"


def _snapshot_filename(version: int) -> str:
    return f"{version:010}.json"


def _merge_changes(base: dict, staged: dict, latest: dict) -> dict:
    """Three-way merge staged changes into ``latest``, raising if both changed the same entry."""
    changes = {name: entry for name, entry in staged.items() if entry != base.get(name)}
    if conflicts := [name for name in changes if latest.get(name) != base.get(name)]:
        raise ConcurrentModificationError(
            f"another job changed {', '.join(conflicts)} while this one ran"
        )
    return {**latest, **changes}


class Books:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.files = HadoopFileSystem(spark, root)
        self._editions = f"{root}/editions"

    def edition(self, version: int | None = None) -> Snapshot:
        """Load the snapshot with the given version number, or the latest by default."""
        pattern = f"{self._editions}/*.json"
        filename = (
            self.files.last_match(pattern)
            if version is None
            else _snapshot_filename(version)
        )
        if filename is None:
            return Snapshot()
        return Snapshot(
            **json.loads(self.files.read_text(f"{self._editions}/{filename}"))
        )

    def superseded(self) -> list[str]:
        """List write paths the latest snapshot doesn't reference, such as replaced or failed ones.

        An operator may archive or delete them while no job is running, at the cost of losing
        earlier snapshots.
        """
        unreferenced_paths = []
        for name, index in sorted(self.edition().tables.items()):
            active_ids = {
                write_id for write_ids in index.values() for write_id in write_ids
            }
            write_ids = self.files.names(f"{self.root}/{name}")
            unreferenced_paths += [
                f"{self.root}/{name}/{write_id}"
                for write_id in write_ids
                if write_id not in active_ids
            ]
        return unreferenced_paths

    def read(
        self,
        table: Table,
        partitions: Iterable[PartitionValue] | None = None,
        edition: Snapshot | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions from a snapshot, the latest by default.

        Later commits don't affect the result.
        """
        index = (edition or self.edition()).tables.get(table.name, {})
        partition_dirs = (
            index
            if partitions is None
            else {_partition_dir_name(table, p) for p in partitions}
        )
        base_path = f"{self.root}/{table.name}"
        paths = [
            f"{base_path}/{write_id}/{partition_dir}"
            for partition_dir in partition_dirs
            for write_id in index.get(partition_dir, [])
        ]
        if not paths:
            return conform_to_schema(
                self.spark.range(0).drop("id").limit(0), table.columns
            )
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", base_path
        )
        return reader.parquet(*paths).selectExpr(*table.columns)

    @contextmanager
    def publication(self) -> Iterator[Transaction]:
        """Open a transaction and commit it as one snapshot if the block exits without an error.

        Other jobs may commit concurrently, as long as they modify different tables.
        """
        base = self.edition()
        staged = deepcopy(base)
        yield Transaction(self, staged)
        while True:
            latest = self.edition()
            snapshot = Snapshot(
                latest.number + 1,
                _merge_changes(base.tables, staged.tables, latest.tables),
                _merge_changes(base.bookmarks, staged.bookmarks, latest.bookmarks),
            )
            with suppress(FileExistsError):
                payload = json.dumps(asdict(snapshot))
                self.files.create_text(
                    self._editions, _snapshot_filename(snapshot.number), payload
                )
                return


class Transaction:
    """Staged changes to the table store, invisible to other readers until committed."""

    def __init__(self, books: Books, draft: Snapshot) -> None:
        self._books = books
        self._draft = draft

    @property
    def bookmarks(self) -> dict[str, Any]:
        """Job progress state, committed atomically with the data it describes."""
        return self._draft.bookmarks

    def read(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table with the changes staged so far. Later changes don't affect the result."""
        return self._books.read(table, partitions, self._draft)

    def has_rows(self, table: Table, partitions: Iterable[PartitionValue]) -> bool:
        """Return whether the table has rows in any of the given partitions."""
        index = self._draft.tables.get(table.name, {})
        return any(_partition_dir_name(table, value) in index for value in partitions)

    def clear(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> None:
        """Logically delete the given partitions, or all by default. Data files are retained."""
        index = self._draft.tables.setdefault(table.name, {})
        if partitions is None:
            index.clear()
        for value in partitions or ():
            index.pop(_partition_dir_name(table, value), None)

    def writes(self, table: Table) -> set[str]:
        """Return the IDs of the writes that hold a table's rows."""
        return set().union(*self._draft.tables.get(table.name, {}).values())

    def take(self, table: Table, write_ids: Collection[str]) -> DataFrame:
        """Logically delete the given writes and return the removed rows. Files are retained."""
        removed, remaining = {}, {}
        for partition_dir, partition_write_ids in self._draft.tables.get(
            table.name, {}
        ).items():
            for write_id in partition_write_ids:
                (removed if write_id in write_ids else remaining).setdefault(
                    partition_dir, []
                ).append(write_id)
        self._draft.tables[table.name] = remaining
        return self._books.read(table, edition=Snapshot(tables={table.name: removed}))

    def add(self, table: Table, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Append rows to a table and return a DataFrame backed by the written files.

        ``regroup`` rebalances the data into a few well-sized files per partition, regardless of
        its size, instead of one per task. Single-partition writes can skip that shuffle.
        """
        df = conform_to_schema(df, table.columns)
        if regroup:
            df = df.hint("rebalance", table.partition)
        write_id = f"write={uuid.uuid4()}"
        path = f"{self._books.root}/{table.name}/{write_id}"
        df.write.partitionBy(table.partition).parquet(path)

        written_partitions = {
            partition_dir: [write_id] for partition_dir in self._books.files.names(path)
        }
        index = self._draft.tables.setdefault(table.name, {})
        for partition_dir in written_partitions:
            index.setdefault(partition_dir, []).append(write_id)
        return self._books.read(
            table, edition=Snapshot(tables={table.name: written_partitions})
        )

    def add_all(self, tables: Mapping[Table, DataFrame], regroup: bool = True) -> None:
        """Append to multiple tables concurrently to keep the cluster fully utilized."""
        with ThreadPoolExecutor() as pool:
            futures = []
            for table, df in tables.items():
                add = inheritable_thread_target(self._books.spark)(self.add)
                futures.append(pool.submit(add, table, df, regroup))
            for future in futures:
                future.result()

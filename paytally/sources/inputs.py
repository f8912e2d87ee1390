"""Typed readers for the input tables. The source systems encode missing values as empty strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.errors import SchemaMismatchError
from paytally.sources.files import HadoopFileSystem
from paytally.sources.schemas import INPUT_SCHEMAS, to_ddl

MAX_BROADCAST_MAPPINGS = 50_000


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``.

    If ``data_dir`` is a comma-separated list, the first directory containing the table is used.
    """
    *candidates, fallback = (
        f"{directory}/{name}.parquet" for directory in str(data_dir).split(",")
    )
    return next(
        (path for path in candidates if HadoopFileSystem(spark, path).exists(path)),
        fallback,
    )


def normalize_input(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of input table ``name``, converting empty strings to null."""
    select_exprs = (
        (
            f"nullif({column}, '') AS {column}"
            if dtype == "string"
            else f"CAST({column} AS {dtype}) AS {column}"
        )
        for column, dtype in INPUT_SCHEMAS[name].items()
    )
    return df.selectExpr(*select_exprs)


class SchemaDifference(NamedTuple):
    """An input column that is ``missing``, ``retyped`` or ``extra`` relative to its schema."""

    table_name: str
    column_name: str
    problem: str
    found: str

    @property
    def blocking(self) -> bool:
        """Whether the difference could cause incorrect payments. Extra columns are ignored."""
        return self.problem != "extra"


def diff_schema(df: DataFrame, name: str) -> list[SchemaDifference]:
    """Compare a DataFrame's schema with that of input table ``name``, ignoring column order."""
    actual = dict(df.dtypes)
    expected = INPUT_SCHEMAS[name]
    mismatches = [
        (
            SchemaDifference(name, column, "retyped", actual[column])
            if column in actual
            else SchemaDifference(name, column, "missing", "missing")
        )
        for column, dtype in expected.items()
        # Writers may emit either timestamp or timestamp_ntz, and both are read the same way.
        if actual.get(column) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    return mismatches + [
        SchemaDifference(name, c, "extra", actual[c])
        for c in actual
        if c not in expected
    ]


def raise_on_blocking_differences(differences: Iterable[SchemaDifference]) -> None:
    """Raise a ``SchemaMismatchError`` listing all blocking differences, if there are any."""
    errors = [
        f"{table}.{column} should be {INPUT_SCHEMAS[table][column]} but is {actual}"
        for table, column, _, actual in dict.fromkeys(
            d for d in differences if d.blocking
        )
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the files don't match the table's schema. A missing column would read as all null.

    For a directory, only the oldest and newest files are checked. This detects upstream schema
    drift without opening every file for a run that reads one date.
    """
    path = resolve_table_path(spark, data_dir, name)
    fs = HadoopFileSystem(spark, path)
    if fs.is_file(path):
        files_to_check = [(fs.modified(path), path)]
    else:
        mtime_and_path = F.struct("modificationTime", "path")
        files_df = spark.read.format("binaryFile").load(path)
        files_to_check = filter(
            None, files_df.agg(F.min(mtime_and_path), F.max(mtime_and_path)).first()
        )
    raise_on_blocking_differences(
        diff
        for file_info in files_to_check
        for diff in _diff_file_schema(spark, name, path, *file_info)
    )


@lru_cache(maxsize=256)
def _diff_file_schema(
    spark: SparkSession, name: str, table: str, modified: object, file: str
) -> list[SchemaDifference]:
    """Diff one file's schema. ``modified`` is in the cache key so a changed file is read again."""
    reader = spark.read if file == table else spark.read.option("basePath", table)
    return diff_schema(reader.parquet(file), name)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, with up to ``batch_bytes`` per micro-batch."""
    validate_schema(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = resolve_table_path(spark, data_dir, name)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source requires a directory or a glob, so match a single file by glob.
        path = path.removesuffix("parquet") + "{parquet}"
    return normalize_input(reader.parquet(path), name)


class Inputs:
    """The input tables as attributes. Each is loaded lazily, so unused tables may be absent."""

    partners: DataFrame
    schemes: DataFrame
    scheme_calendar: DataFrame
    cutoff_calendar: DataFrame
    bonus_results: DataFrame
    commissions: DataFrame
    adjustments: DataFrame
    holds: DataFrame
    releases: DataFrame
    statement_history: DataFrame
    ledger_lines: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)
        self._cleaned: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Read tables from ``<data_dir>/<name>.parquet``, validating each schema on first use."""

        def open_table(name: str) -> DataFrame:
            validate_schema(spark, data_dir, name)
            return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
                resolve_table_path(spark, data_dir, name)
            )

        return cls(open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Inputs:
        """Read catalog tables ``<database>.<name>``, casting columns to the expected types."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown := sorted(set(tables) - set(INPUT_SCHEMAS)):
            raise ValueError(f"no such input table: {', '.join(unknown)}")
        return Inputs(lambda name: tables[name] if name in tables else self.raw(name))

    def raw(self, name: str) -> DataFrame:
        """Return a table as stored. String predicates are pushed down only if applied here."""
        return self._open_table(name)

    def matching(self, name: str, column: str, *values: str) -> DataFrame:
        """Return the rows whose string ``column`` is in ``values``, using predicate pushdown."""
        raw_df = self.raw(name)
        return normalize_input(raw_df.filter(raw_df[column].isin(*values)), name)

    @cached_property
    def gl_mapping(self) -> DataFrame:
        """The general-ledger mapping, with a broadcast hint if its row count is small enough.

        Entire ledgers are joined to it on low-cardinality keys. That join is too expensive to rely
        on Spark's size estimate, which some sources cannot provide.
        """
        sample_rows = self.raw("gl_mapping").select().take(MAX_BROADCAST_MAPPINGS + 1)
        mapping_df = self["gl_mapping"]
        return (
            F.broadcast(mapping_df)
            if len(sample_rows) <= MAX_BROADCAST_MAPPINGS
            else mapping_df
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cleaned:
            self._cleaned[name] = normalize_input(self.raw(name), name)
        return self._cleaned[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self[name]

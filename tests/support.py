"""Test helpers for building small tables, comparing results and inspecting query plans."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from paytally import Inputs
from paytally.sources.schemas import INPUT_SCHEMAS, Columns, to_ddl

Rows = Iterable[Mapping[str, object]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def _to_arrow_array(dtype: str, values: list[object]) -> pa.Array:
    if dtype.startswith("decimal"):
        arrow_type, parse = pa.decimal128(*map(int, re.findall(r"\d+", dtype))), Decimal
    else:
        arrow_type, parse = _ARROW_TYPES[dtype], _PARSERS.get(dtype)
    if parse:
        values = [None if value is None else parse(str(value)) for value in values]
    return pa.array(values, arrow_type)


def to_arrow(schema: Columns, rows: Rows) -> pa.Table:
    """Build a typed Arrow table. Dates and decimals may be strings; omitted columns are null."""
    rows = list(rows)
    assert all(set(row) <= set(schema) for row in rows)
    return pa.table(
        {
            name: _to_arrow_array(dtype, [row.get(name) for row in rows])
            for name, dtype in schema.items()
        }
    )


def _create_df_from_dicts(
    spark: SparkSession, schema: Columns, rows: Rows
) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), to_ddl(schema))


def create_df(spark: SparkSession, schema: Columns, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples."""
    return _create_df_from_dicts(
        spark, schema, (dict(zip(schema, row)) for row in rows)
    )


def create_inputs(spark: SparkSession, **tables: Rows) -> Inputs:
    """Create Inputs from the given rows. Omitted tables are empty."""
    return Inputs(
        lambda name: _create_df_from_dicts(
            spark, INPUT_SCHEMAS[name], tables.get(name, [])
        )
    )


def append_table_files(data_dir: Path, **tables: Rows) -> str:
    """Append one Parquet file to each of the given tables in a data directory."""
    for name, rows in tables.items():
        table_path = data_dir / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(INPUT_SCHEMAS[name], rows), table_path / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def create_data_dir(data_dir: Path, **tables: Rows) -> str:
    """Create a data directory containing the given rows. Omitted tables are empty."""
    return append_table_files(
        data_dir, **{name: tables.get(name, []) for name in INPUT_SCHEMAS}
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, date):
        return str(value)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a Counter of tuples, converting dates to strings."""
    return Counter(map(_normalize_value, df.toArrow().to_pylist()))


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, nulls first, or as scalars if one column is requested."""
    rows = to_multiset(df.select(*columns) if columns else df).elements()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(file_pattern)).create_view(name)
        result = conn.sql(query)
        return result.columns, [_normalize_value(row) for row in result.fetchall()]


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert result.columns == columns
    assert to_multiset(result) == Counter(rows)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    result.toArrow()
    return get_physical_plan(result).split("== Initial Plan ==")[0]


def assert_distributed(result: DataFrame) -> None:
    """Assert no Cartesian or nested loop joins, Python UDFs, or single-partition windows or sorts."""
    plan = get_physical_plan(result)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plan)


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call `inspect` on each DataFrame before it is written to Parquet.

    Jobs and streams do most of their work in these writes.
    """
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args: object) -> None:
        inspect(writer._df)
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def find_table_scans(query: Callable[[], DataFrame], table_name: str) -> list[str]:
    """Find an input table's file scans in the plans of all DataFrames a query writes or returns."""
    plans = []
    with before_each_write(lambda df: plans.append(get_physical_plan(df))):
        plans.append(get_physical_plan(query()))
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", "\n".join(plans))


def count_shuffled_rows(result: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        num_records = 0
        if node.nodeName() == "Exchange":
            num_records = node.metrics().apply("shuffleRecordsWritten").value()
        return num_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    result.toArrow()
    return count_records_written(
        result._jdf.queryExecution().executedPlan().executedPlan()
    )

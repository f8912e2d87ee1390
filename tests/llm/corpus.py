"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ko ri mun sel ta vo len di sha pu gor ne fi lo ast".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Create documents with IDs starting at 0. Each extra column is filled with its own name."""
    df = table(spark, "doc_id long, text string", enumerate(texts))
    return df.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()


def assert_extra_columns_preserved(rows: list, *extra_columns: str) -> None:
    """Assert that the extra columns added by :func:`make_documents` are unchanged."""
    assert all(row[name] == name for row in rows for name in extra_columns)


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    """Generate a text of ``count`` space-separated synthetic words."""
    return " ".join(words(seed, count))


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result is non-empty and has the same columns and rows as the DuckDB query."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "conversations"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        expected_rows = Counter(map(repr, expected.fetchall()))
    assert expected_rows
    assert (
        Counter(repr(tuple(row.values())) for row in result.toArrow().to_pylist())
        == expected_rows
    )

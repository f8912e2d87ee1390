"""Helpers for running NumPy code over a DataFrame in size-limited slices of Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Intermediate arrays are tens of times larger than the slice and should fit in the CPU cache.
SLICE_SIZE = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` text bytes or list elements, never splitting a value."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values)
    else:
        lengths = pc.binary_length(values.cast(pa.binary()))
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def annotate(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., Sequence],
    added_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_columns``, without a shuffle.

    ``func`` receives one Arrow array per input column, sliced by the size of the first, and returns
    one array per column in the schema ``added_ddl``. It is broadcast along with any model it
    references, and each task gets its own copy. An added column replaces one of the same name.
    """
    spark = df.sparkSession
    limit_batch_size(spark)
    added_schema = StructType.fromDDL(added_ddl)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_columns]
    added_names = {name.lower() for name in added_schema.names}
    passthrough_indices = [i for i, name in enumerate(names) if name not in added_names]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional aliases so that arbitrary column names are supported.
    aliases = [f"c{i}" for i in range(len(names) + len(added_schema))]
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_func = None
        for batch in batches:
            task_func = task_func or pickle.loads(broadcast_func.value)
            for row_slice in iter_slices(batch.column(input_indices[0]), slice_size):
                arrays = batch[row_slice].columns
                results = zip(
                    task_func(*(arrays[i] for i in input_indices)),
                    arrow_types,
                    strict=True,
                )
                columns = [arrays[i] for i in passthrough_indices]
                columns += [
                    pa.array(values, arrow_type) for values, arrow_type in results
                ]
                yield pa.record_batch(columns, aliases[: len(columns)])

    schema = StructType(
        [StructField(alias, f.dataType) for alias, f in zip(aliases, fields)]
    )
    result = df.toDF(*aliases[: len(names)]).mapInArrow(process_batches, schema)
    return result.toDF(*(field.name for field in fields))


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sql_type(df: DataFrame, column: str) -> str:
    """Return the column's data type as a DDL string."""
    return df.select(column).dtypes[0][1]


def aggregate_counts(
    tables: Iterator[pa.Table], max_rows: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of ``count`` by all other columns, buffering about ``max_rows`` rows."""

    def sum_counts(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = [name for name in parts[0].column_names if name != "count"]
        groups = pa.concat_tables(parts).group_by(keys, use_threads=False)
        sums = groups.aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).to_batches(2**16)

    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += table.num_rows
        if row_count >= max_rows:
            yield from sum_counts(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield from sum_counts(buffer)

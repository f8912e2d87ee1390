"""Distributed row numbers, running totals and medians for tables too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paytally.functions.columns import constant_array
from paytally.functions.windows import cumulative_frame
from paytally.operators.joins import skew_join
from paytally.session import get_shuffle_partitions
from paytally.sources.scratch import materialize

# At this accuracy, the quantile sketch has a relative rank error of at most 1/10,000.
_SKETCH_ACCURACY = 10_000


def _partition_offset(
    partition_col: str, totals: Mapping[int, int | Decimal], dtype: str
) -> Column:
    """Return the sum of all partitions before the row's own, given totals by partition ID."""
    ordered_totals = (
        totals.get(partition_id) or 0 for partition_id in range(max(totals, default=0))
    )
    return constant_array(accumulate(ordered_totals, initial=0), dtype)[
        F.col(partition_col)
    ]


def _range_partition_id(key_col: str, boundaries: Sequence[float]) -> Column:
    """Count the sorted boundaries that are less than or equal to the key, using binary search."""
    boundary_array = constant_array(boundaries, "double")
    strides = (2**power for power in reversed(range(len(boundaries).bit_length())))

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.col(key_col) >= F.get(boundary_array, next_index - 1), next_index
        ).otherwise(index)

    return F.aggregate(constant_array(strides, "int"), F.lit(0), advance)


def add_row_numbers(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Range partitions are sorted and counted in parallel. The sorted data is materialized first,
    since recomputing the sort may change the partition boundaries. Only the partition sizes are
    collected to the driver.
    """
    # The generated ID has the partition ID in its upper bits and the row index in its lower 33.
    position = F.col("position")
    partition_id = F.shiftright(position, 33)
    row_index = position.bitwiseAND(2**33 - 1)
    sorted_df = df.sort(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df).withColumn(
        "part", partition_id.cast("int")
    )
    partition_sizes = dict(materialized_df.groupBy("part").count().collect())
    row_number = _partition_offset("part", partition_sizes, "bigint") + row_index + 1
    return materialized_df.withColumn(output_col, row_number).drop("part", "position")


def collect_first_rows(df: DataFrame, limit: int, *order_by: Column | str) -> list[Row]:
    """Collect the first ``limit`` rows in the given order.

    The result is materialized first. Collecting directly would send every task's top rows to the
    driver, and their number grows with the table.
    """
    return materialize(df.sort(*order_by).limit(limit)).sort(*order_by).take(limit)


def paginate(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each group into pages in the given order. Only the last page may be partial.

    Adds a 1-based ``page_no`` and the group's ``page_count``. Returns the rows of single-page
    groups, which need no sort, and the rows of multi-page groups. The latter are numbered by range
    partition, so that no task sorts a whole group. The ``group_cols`` columns must not be null.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    multi_page_groups = materialize(
        df.groupBy(*group_cols).count().filter(F.col("count") > page_size)
    )
    one = F.lit(1).cast("bigint")
    single_page_df = skew_join(df, multi_page_groups, group_cols, "left_anti")

    # Break ties on the source partition ID so even duplicate rows can span range partitions.
    tagged_df = df.withColumn("origin", F.spark_partition_id())
    multi_page_df = skew_join(tagged_df, multi_page_groups, group_cols, "left_semi")
    numbered_df = add_row_numbers(
        multi_page_df, "number", *group_cols, *order_by, "origin"
    )
    group_bounds = numbered_df.groupBy(*group_cols).agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    page_cols = {
        name: F.expr(f"({row_number_col} - low) div {page_size} + 1")
        for name, row_number_col in (("page_no", "number"), ("page_count", "high"))
    }
    return (
        single_page_df.withColumns(dict.fromkeys(page_cols, one)).select(
            *df.columns, *page_cols
        ),
        skew_join(numbered_df, group_bounds, group_cols)
        .withColumns(page_cols)
        .select(*df.columns, *page_cols),
    )


def running_total(
    df: DataFrame, output_col: str, value: Column, key_col: str, dtype: str
) -> DataFrame:
    """Add a global running total of ``value``, ordered by the unique numeric column ``key_col``.

    Quantiles of the key split the table into one range per shuffle partition. Each range is
    summed independently and offset by the total of the preceding ranges.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    boundaries = df.approxQuantile(
        key_col,
        [i / num_partitions for i in range(num_partitions)],
        0.25 / num_partitions,
    )
    partitioned_df = df.withColumn(
        "part", _range_partition_id(key_col, sorted(set(boundaries)))
    )
    totals = dict(partitioned_df.groupBy("part").agg(F.sum(value)).collect())
    local_total = F.sum(value).over(
        cumulative_frame(Window.partitionBy("part").orderBy(key_col))
    )
    running_total = (_partition_offset("part", totals, dtype) + local_total).cast(dtype)
    return partitioned_df.withColumn(output_col, running_total).drop("part")


def compute_lower_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group (the lower for an even count).

    A quantile sketch first brackets the median. Values below and above the bracket are then
    aggregated into one count each, so only the few distinct values inside it need sorting.
    """
    margin = 3 / _SKETCH_ACCURACY
    approx_value = F.col(value_col).cast("double")
    bracket = F.percentile_approx(
        approx_value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    brackets = materialize(df.groupBy(group_col).agg(bracket.alias("bracket")))
    side = (
        F.when(approx_value < F.col("bracket")[0], -1)
        .when(approx_value > F.col("bracket")[1], 1)
        .otherwise(0)
    )
    counts = (
        skew_join(df.select(group_col, value_col), brackets, [group_col])
        .groupBy(
            group_col,
            side.alias("side"),
            F.when(side == 0, F.col(value_col)).alias("candidate"),
        )
        .count()
    )
    group_window = Window.partitionBy(group_col)
    cumulative_count = F.sum("count").over(
        cumulative_frame(group_window.orderBy("side", "candidate"))
    )
    return (
        counts.withColumn(
            "past_middle", cumulative_count * 2 >= F.sum("count").over(group_window)
        )
        .filter("past_middle")
        .groupBy(group_col)
        .agg(F.min("candidate").alias("median"))
    )

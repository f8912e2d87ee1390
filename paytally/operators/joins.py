"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled solely for
the join. It skips the split when one side was just aggregated by the join key, or when the next
step groups by it. These helpers also join on a hash of the key, which gives the join a partitioning
that no adjacent step shares. A side that is small enough is still broadcast instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that hot keys in ``left`` can be split across tasks. Null keys never match."""
    hash_col, key_hash = "key_hash", F.xxhash64(*on)
    while hash_col in (column.lower() for column in left.columns):
        hash_col += "_"
    left, right = left.withColumn(hash_col, key_hash), right.withColumn(
        hash_col, key_hash
    )
    return left.join(right, [hash_col, *on], how).drop(hash_col)


def filter_by_key(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` :func:`skew_join`."""
    join_key = F.struct(*on).alias("whole_key")
    filtered = skew_join(
        left.select("*", join_key), right.select(join_key), ["whole_key"], how
    )
    return filtered.drop("whole_key")


def flag_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in ``right``, without duplicating or dropping rows."""
    keys = right.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(left, keys, on, "left").withColumn(flag_col, F.isnotnull(flag_col))


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for DataFrames that grow with the number of partners.

    Spark estimates table size from file size. Calendars and codes take only a few bytes per row on
    disk, so they could be broadcast even with millions of rows. Broadcasts are also not reused
    across writes: a job would collect the same table again for every stage, period and rule set.
    """
    return df.hint("merge")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for narrow ``keys`` if ``row_count`` is small, else a shuffle join."""
    return (
        F.broadcast(keys)
        if row_count <= MAX_BROADCAST_KEYS
        else force_shuffle_join(keys)
    )

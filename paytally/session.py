"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # An amount that overflows its column must fail the run rather than become null.
    "spark.sql.ansi.enabled": "true",
    # Data is heavily skewed toward the largest partners, so split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Period totals are small but compute-heavy, so spread even a small run across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A backfill reuses hundreds of generated classes for every period, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`SETTINGS` and any config ``overrides``.

    If ``master`` is omitted, the one passed to spark-submit is used.
    """
    builder = SparkSession.builder.appName("paytally").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

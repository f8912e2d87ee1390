"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from paytally.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a unique trial-run path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/trial-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files in the checkpoint directory and read it back.

    This truncates lineage like a checkpoint. It also gives Spark accurate size statistics, so a
    downstream join broadcasts the data if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    path = f"{HadoopFileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

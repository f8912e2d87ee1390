"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns whose names collide with a
stage's internal ones. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.batches import unused_name
from paytally.llm.boilerplate import remove_boilerplate
from paytally.llm.decontamination import decontaminate
from paytally.llm.jaccard import drop_near_duplicates
from paytally.llm.pieces import encode, load_model
from paytally.llm.quality import fit_quality, filter_by_quality
from paytally.llm.queries import read_table
from paytally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Null, empty and blank texts are dropped; nulls in other columns are ignored. The score
    threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate.

    Duplicate documents are counted once so that the next stage can keep one copy intact. Rows with
    a null source are treated as one source, and null or blank texts are kept. ``n_chars`` is
    updated to the new length.
    """
    removed_count_col = unused_name(docs, "n_removed")
    cleaned_df = remove_boilerplate(
        docs, count_copies_once=True, count_column=removed_count_col
    )
    filtered_df = cleaned_df.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).drop(
        removed_count_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles.

    Each group keeps a single row with the smallest id, even if that row is duplicated. Rows with a
    null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Shorter items must match in full. Null and empty texts on either side never match, and
    duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether it round-trips exactly.

    No rows are dropped. Null text yields null ids, and empty text yields an empty array.
    """
    return encode(docs, load_model(), verify=True).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", remove_benchmark),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage, so losing an executor only recomputes that executor's tasks for one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator on a full table in a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import (
    boilerplate,
    chat,
    decontamination,
    jaccard,
    language,
    pieces,
    quality,
    search,
    toxicity,
)
from paytally.sources.inputs import resolve_table_path
from paytally.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag documents in the fold that is held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's ten-word overlaps with the benchmark, with their spans and item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids",
        "spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding").alias("embedding")
    )
    return search.top_k(search.build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _is_holdout(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    scored = materialize(toxicity.score_toxicity(docs, model).drop("text"))
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id", held_out, "score", predicted, "threshold", "flagged"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good and whether it meets the threshold."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_holdout(5, 0)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= quality.MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by three-word shingle Jaccard similarity >= 0.9."""
    return jaccard.JaccardJoin(
        _read_documents(spark, data_dir), n=3, threshold=0.9
    ).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _is_holdout(3, 1)
    profiles = language.learn_profiles(docs.filter(~held_out))
    predictions = language.identify_language(docs.drop("lang"), profiles)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per speaker as assistant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the exact text."""
    model = pieces.load_model(model_path)
    return pieces.encode(_read_documents(spark, data_dir), model, verify=True).drop(
        "text"
    )


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_contamination,
        nearest_neighbours,
        toxicity_scores,
        quality_scores,
        near_duplicate_groups,
        document_languages,
        chat_perspectives,
        documents_without_boilerplate,
        document_tokens,
    )
}

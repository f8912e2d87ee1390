"""Toxicity detection using a convolutional classifier and per-language thresholds.

The score depends only on the text. However, the network is less confident on languages with fewer
training examples, so a single global threshold would treat languages unequally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import annotate, unused_name
from paytally.llm.convolution import NetworkConfig, Network, train
from paytally.llm.training import (
    SampleLimit,
    select_binary_labels,
    sample_labelled_texts,
)
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

SAMPLE_LIMIT = SampleLimit(texts=3000, total_bytes=12 * 2**20)
DEFAULT_THRESHOLD = 0.7
# Threshold grid resolution: candidate thresholds are multiples of 1 / _TRAINING_STEPS.
_TRAINING_STEPS = 200


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
    config: NetworkConfig = NetworkConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Network:
    """Train on a sample of documents labelled toxic (1) or clean (0), up to ``sample_limit``.

    Null ids, texts and labels are ignored, and texts are deduplicated. Training is deterministic.
    If either class has no examples, all texts that contain words get the same score.
    """
    clean_texts, toxic_texts = sample_labelled_texts(
        docs, labels, label_column, sample_limit, id_column, text_column
    )
    return train(clean_texts, toxic_texts, config)


def score_toxicity(
    docs: DataFrame, network: Network, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1. Null texts and texts without words score 0.

    Texts are never truncated, and identical texts get identical scores. This does not trigger a
    shuffle.
    """
    return annotate(docs, [text_column], network, "score double")


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    min_examples: int = 20,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    language_column: str = "lang",
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 for each ``language``, using all labelled rows.

    Ties are broken by distance to the default threshold, then by the lower value. Null languages
    and those with fewer than ``min_examples`` rows of either class are omitted. Scores are
    pre-aggregated into a histogram, so a dominant language does not cause skew.
    """
    binary_labels = select_binary_labels(labels, id_column, label_column)
    score_bin = F.least(
        F.floor(F.col("score") * _TRAINING_STEPS), F.lit(_TRAINING_STEPS - 1)
    ).alias("step")
    histogram = (
        scored_df.select(id_column, language_column, "score")
        .toDF("id", "language", "score")
        .dropna()
        .join(binary_labels.distinct(), "id")
        .groupBy("language", score_bin)
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    candidate = F.explode(F.sequence(F.lit(1), F.lit(_TRAINING_STEPS - 1))).alias(
        "candidate"
    )
    is_flagged = (F.col("step") >= F.col("candidate")).cast("int")
    toxic_count = F.sum("toxic")
    row_count = F.sum("rows")
    f1 = F.try_divide(
        2 * F.sum(is_flagged * F.col("toxic")),
        F.sum(is_flagged * F.col("rows")) + toxic_count,
    )
    threshold = F.col("candidate") / _TRAINING_STEPS
    sort_key = F.struct(-F.col("f1"), F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return materialize(
        histogram.select("*", candidate)
        .groupBy("language", "candidate")
        .agg(
            f1.alias("f1"),
            F.least(toxic_count, row_count - toxic_count).alias("examples"),
        )
        .filter(F.col("examples") >= max(min_examples, 1))
        .groupBy("language")
        .agg(F.min_by(threshold, sort_key).alias("threshold"))
    )


def flag_toxic(
    scored_df: DataFrame, thresholds: DataFrame, language_column: str = "lang"
) -> DataFrame:
    """Add each row's language-specific ``threshold`` and set ``flagged`` if the score meets it.

    Null or uncalibrated languages use the default threshold. Null scores are not flagged.
    """
    temp_column = unused_name(scored_df, "own_threshold")
    language_thresholds = thresholds.select("language", "threshold").toDF(
        language_column, temp_column
    )
    threshold = F.coalesce(temp_column, F.lit(DEFAULT_THRESHOLD))
    is_flagged = F.coalesce(F.col("score") >= threshold, F.lit(False))
    joined_df = skew_join(scored_df, language_thresholds, [language_column], "left")
    return joined_df.withColumns({"threshold": threshold, "flagged": is_flagged}).drop(
        temp_column
    )

"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.ordering import collect_first_rows
from paytally.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the number of training texts and their total size in bytes."""

    texts: int
    total_bytes: int


def select_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return ``id`` and ``label`` for rows labelled 0 or 1."""
    selected_df = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    return selected_df.filter("label IN (0, 1)")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    sample_limit: SampleLimit,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[list[bytes], list[bytes]]:
    """Return samples of untruncated texts for the negative (0) and positive (1) classes.

    Texts are deduplicated and sampled in hash order, so the result is independent of ids and
    partitioning. A text that exceeds the remaining byte budget is skipped. Null or empty texts,
    null ids and other labels are ignored. Only hashes and sizes are shuffled to select the sample.
    """
    text = F.col(text_column).cast("string").cast("binary")
    texts = docs.select(id_column, text, F.xxhash64(text)).toDF("id", "text", "lot")
    sizes = texts.select("id", "lot", F.length("text").alias("size")).filter("size > 0")
    binary_labels = select_binary_labels(labels, id_column, label_column)
    labelled_df = sizes.join(binary_labels, "id").select("label", "lot", "size")
    labelled_df = materialize(labelled_df.distinct())

    def sample_hashes(label: int) -> list[int]:
        hashes = []
        remaining_bytes = sample_limit.total_bytes
        for row in collect_first_rows(
            labelled_df.filter(F.col("label") == label), sample_limit.texts, "lot"
        ):
            if row.size <= remaining_bytes:
                hashes.append(row.lot)
                remaining_bytes -= row.size
        return hashes

    negative_hashes = sample_hashes(0)
    positive_hashes = sample_hashes(1)
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": np.array(negative_hashes + positive_hashes, "i8")})
    )
    sampled_df = (
        texts.join(F.broadcast(hashes_df), "lot", "left_semi")
        .select("lot", "text")
        .distinct()
    )
    text_by_hash = {row.lot: bytes(row.text) for row in sampled_df.collect()}
    return [text_by_hash[h] for h in negative_hashes], [
        text_by_hash[h] for h in positive_hashes
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)

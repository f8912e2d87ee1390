"""Compression-based quality scoring: classify a text by which dictionary compresses it better.

One Zstandard dictionary is trained on good texts and one on bad texts. Logistic regression maps the
difference between a text's two compressed sizes, normalised by their sum, to a probability. It is
fitted on texts held out from dictionary training. The overall compression ratio is a second
feature, since repetitive text compresses about equally well with either dictionary.

Texts are compressed in short blocks. Otherwise the compressor would soon match against earlier text
instead of the dictionary, and the signal would weaken as texts get longer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import annotate, unused_name
from paytally.llm.training import SampleLimit, sample_labelled_texts, sigmoid

SAMPLE_LIMIT = SampleLimit(texts=4000, total_bytes=16 * 2**20)
DICTIONARY_BYTES = 64 * 2**10
COMPRESSION_LEVEL = 3
BLOCK_BYTES = 256
MIN_QUALITY = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A compression dictionary per class, and the logistic weights that calibrate the score."""

    bad_dictionary: bytes
    good_dictionary: bytes
    level: int = COMPRESSION_LEVEL
    # Log-odds weights for the size difference and log compression ratio, then the intercept.
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        bad: list[bytes],
        good: list[bytes],
        good_prior: float = 0.5,
        dictionary_bytes: int = DICTIONARY_BYTES,
        level: int = COMPRESSION_LEVEL,
    ) -> QualityModel:
        """Train the dictionaries on every other text, and calibrate on the rest.

        ``good_prior`` is the fraction of good texts in the corpus, which the sample may not match.
        """
        dictionaries = [
            _train_dictionary(texts[::2], dictionary_bytes) for texts in (bad, good)
        ]
        uncalibrated = cls(*dictionaries, level)
        weights = _fit_platt_scaling(
            *(uncalibrated.measure(texts[1::2] or texts) for texts in (bad, good))
        )
        weights[-1] += math.log(good_prior / (1 - good_prior))
        return cls(*dictionaries, level, tuple(weights.tolist()))

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                self.level,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            )
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        ]

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Return per-text features: normalised size difference, log compression ratio and bias."""
        features = np.ones((len(texts), 3))
        compressors = self._compressors()
        for row, text in zip(features, texts):
            size = max(len(text), 1)
            blocks = [
                text[start : start + BLOCK_BYTES]
                for start in range(0, size, BLOCK_BYTES)
            ]
            bad_size, good_size = (
                sum(map(len, map(c.compress, blocks))) for c in compressors
            )
            row[:2] = (bad_size - good_size) / (bad_size + good_size), math.log(
                (bad_size + good_size) / (2 * size)
            )
        return features

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the score column for a batch of texts."""
        contents = texts.cast(pa.binary()).fill_null(b"").tolist()
        scores = sigmoid((self.measure(contents) * self.curve).sum(axis=1))
        return [np.where([bool(content.strip()) for content in contents], scores, 0.0)]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SAMPLE_LIMIT,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on a sample of the documents labelled good (1) or bad (0), capped by ``limit``.

    Null ids, texts and labels are ignored, and texts are deduplicated. If either class has no
    examples, every text scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    bad, good = sample_labelled_texts(
        docs, labels, label_column, limit, id_column, text_column
    )
    label = F.col(label_column).cast("int")
    n_bad, n_good = labels.agg(F.count_if(label == 0), F.count_if(label == 1)).first()
    return QualityModel.fit(bad, good, (n_good + 1) / (n_bad + n_good + 2))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the probability that each text is good. Null, empty and blank texts score 0.

    Texts are never truncated, and identical texts get identical scores. No shuffle is required.
    """
    return annotate(docs, [text_column], model, f"`{score_column}` double")


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_QUALITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    score_column = unused_name(docs, "score")
    scored = score_quality(docs, model, text_column, score_column)
    return scored.filter(F.col(score_column) >= min_score).drop(score_column)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=256, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use the texts as a raw-content dictionary.
        return b"\n".join(texts)[-size:]


def _fit_platt_scaling(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Fit log-odds weights for the features, with the intercept adjusted to equal class priors.

    Platt scaling smooths the targets away from 0 and 1, so the weights stay finite even when the
    classes are perfectly separable.
    """
    features, weights = np.concatenate([bad, good]), np.zeros(3)
    if not (len(bad) and len(good)):
        return weights
    targets = np.repeat(
        [1 / (len(bad) + 2), 1 - 1 / (len(good) + 2)], [len(bad), len(good)]
    )

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(3)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min(
            (weights + step * scale for scale in (0, 1, 0.5, 0.1, 0.01)), key=log_loss
        )
    return weights - [0, 0, math.log(len(good) / len(bad))]

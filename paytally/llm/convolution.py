"""A small convolutional text classifier in NumPy (after Kim, 2014).

Each word vector is the sum of the hashed embeddings of the word and its stems. The vectors pass
through convolution filters of several widths, global max pooling and a logistic output unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

from paytally.llm.arrays import mix64, to_strings
from paytally.llm.batches import iter_slices
from paytally.llm.training import sigmoid
from paytally.llm.words import ALPHANUMERIC, TokenizedTexts

# Prefix lengths to hash, in bytes (None is the whole word). Stems generalise to unseen word forms.
_STEM_LENGTHS = (None, 4, 6)
_WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    hash_bits: int = 22
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.1
    seed: int = 0


@dataclass
class Network:
    """Model weights and forward pass.

    Only buckets seen in at least two training texts have an embedding; row 0 stays zero.
    """

    design: NetworkConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    # Shape: (filter, word, dimension). Narrow filters are zero-padded to the maximum width.
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def row_table(self) -> np.ndarray:
        """Map each bucket to its embedding row. Built per task, as the table is mostly zeros."""
        rows = np.zeros(2**self.design.hash_bits, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    _rows = cached_property(row_table)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Predict the positive-class probability of each text. Texts without words score 0."""
        hashed = _hash_words(texts, self.design)
        pooled = np.array(
            [self.pool(self._rows[buckets])[0] for buckets in hashed], float
        )
        hidden = np.maximum(pooled + self.filter_biases, 0)
        scores = sigmoid((hidden * self.weights).sum(axis=1) + self.bias)
        return [np.where([buckets.size > 0 for buckets in hashed], scores, 0.0)]

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max activation on a text and the embedding rows that produced it."""
        n_filters, width, _ = self.filters.shape
        padded = np.concatenate(
            [rows, np.zeros((len(rows), width), rows.dtype)], axis=1
        )
        flat_filters = self.filters.reshape(n_filters, -1)
        filter_idx = np.arange(n_filters)
        pooled = np.full(n_filters, -np.inf, np.float32)
        positions = np.zeros(n_filters, int)
        for start in range(0, rows.shape[1] + 1, _WORDS_AT_ONCE):
            chunk = padded[:, start : start + _WORDS_AT_ONCE + width - 1]
            vectors = self.embeddings.take(chunk, axis=0).sum(axis=0)
            size = len(vectors) - width + 1
            activations = (
                flat_filters
                @ np.hstack([vectors[i : i + size] for i in range(width)]).T
            )
            best = activations.argmax(axis=1)
            positions = np.where(
                activations[filter_idx, best] > pooled, start + best, positions
            )
            pooled = np.maximum(pooled, activations[filter_idx, best])
        return pooled, padded[:, positions[:, None] + np.arange(width)]


def train(
    negative: Sequence[bytes], positive: Sequence[bytes], config: NetworkConfig
) -> Network:
    """Train a network with AdaGrad on class-balanced mini-batches."""
    rng = np.random.default_rng(config.seed)
    classes = []
    for texts in (pa.array(negative, pa.binary()), pa.array(positive, pa.binary())):
        classes.append(
            [
                text
                for chunk in iter_slices(texts)
                for text in _hash_words(texts[chunk], config)
            ]
        )
    network = _init_network(*classes, config, rng)
    if not all(classes):
        network.weights[:] = 0
        network.bias[:] = np.log((len(positive) + 1) / (len(negative) + 1))
        return network

    bucket_to_row = network.row_table()
    for buckets in chain(*classes):
        buckets[:] = bucket_to_row[buckets]
    n_per_class = config.batch_size // 2
    targets = np.repeat(np.float32([0, 1]), n_per_class)
    filter_mask = network.filters != 0
    dense_params = (
        network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
    )
    accumulators = [
        np.full_like(param, 1e-3) for param in (*dense_params, network.embeddings)
    ]
    for _ in range(config.steps):
        batch = [
            texts[i]
            for texts in classes
            for i in rng.integers(len(texts), size=n_per_class)
        ]
        pooled, rows = map(np.array, zip(*map(network.pool, batch)))
        hidden = np.maximum(pooled + network.filter_biases, 0)
        errors = (sigmoid(hidden @ network.weights + network.bias) - targets) / len(
            batch
        )

        # Max pooling backpropagates only to the words in each filter's argmax window.
        grad_pooled = errors[:, None] * network.weights * (hidden > 0)
        vectors = network.embeddings[rows].sum(axis=1)
        grad_filters = np.einsum("tf,tfwd->fwd", grad_pooled, vectors) * filter_mask
        active_rows, inverse = np.unique(rows, return_inverse=True)
        grad_embeddings = np.zeros((len(active_rows), config.dimensions), np.float32)
        np.add.at(
            grad_embeddings,
            inverse,
            grad_pooled[:, None, :, None, None] * network.filters,
        )
        grad_embeddings[active_rows == 0] = 0

        gradients = (
            grad_filters,
            grad_pooled.sum(axis=0),
            errors @ hidden,
            errors.sum(),
            grad_embeddings,
        )
        indices = [slice(None)] * len(dense_params) + [active_rows]
        params = (*dense_params, network.embeddings)
        for param, accumulator, idx, gradient in zip(
            params, accumulators, indices, gradients
        ):
            accumulator[idx] += gradient**2
            param[idx] -= config.learning_rate * gradient / np.sqrt(accumulator[idx])
    return network


def _hash_words(texts: pa.Array, config: NetworkConfig) -> list[np.ndarray]:
    """Return the hash buckets of each text's words, with one row per stem length."""
    lowered = pa.array([text.lower() for text in to_strings(texts)], pa.string())
    words = TokenizedTexts.split(lowered, ALPHANUMERIC)
    hashes = np.array(
        [
            mix64(words.hashes(length) + salt)
            for salt, length in enumerate(_STEM_LENGTHS)
        ]
    )
    buckets = (hashes >> (64 - config.hash_bits)).astype(np.int32)
    return np.split(buckets, words.bounds[1:-1], axis=1)


def _init_network(
    negative: list[np.ndarray],
    positive: list[np.ndarray],
    config: NetworkConfig,
    rng: np.random.Generator,
) -> Network:
    """Initialise random weights, with each bucket's positive-class evidence in dimension 0.

    Max pooling only trains the words it selects. Without this initialisation, it would rarely
    select the few discriminative words in a long text.
    """
    counts = np.zeros((2, 2**config.hash_bits), np.int32)
    for class_counts, texts in zip(counts, (negative, positive)):
        for buckets in texts:
            class_counts[buckets] += 1
    buckets = np.flatnonzero(counts[0] + counts[1] >= 2)
    neg_counts, pos_counts = counts[:, buckets] + 0.5
    log_ratio = np.log(
        pos_counts / neg_counts * (neg_counts.sum() + 1) / (pos_counts.sum() + 1)
    )
    evidence = np.maximum(log_ratio - np.sqrt(1 / neg_counts + 1 / pos_counts), 0)

    widths = np.repeat(config.widths, config.filters_per_width)
    embeddings = rng.normal(0, 0.02, (len(buckets) + 1, config.dimensions))
    embeddings[0], embeddings[1:, 0] = 0, evidence / len(_STEM_LENGTHS)
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), config.dimensions))
    filters[:, :, 0] += 0.5 / widths[:, None]
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    weights = rng.normal(0.1, 0.1, len(widths))
    params = (embeddings, filters, np.zeros(len(widths)), weights, np.zeros(1))
    return Network(config, buckets, *(param.astype(np.float32) for param in params))

"""Benchmark decontamination: find and remove test data that has leaked into a corpus.

The word n-grams of the benchmark items are broadcast as a hash set. Each task looks up a sliding
window over its own documents and verifies each hit word by word, so the result is exact and the
corpus is not shuffled. Words are runs of digits, letters and non-ASCII characters, with A to Z
lowercased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    coverage_mask,
    group_into_lists,
    concat_ranges,
    to_strings,
)
from paytally.llm.batches import annotate, sql_type, unused_name
from paytally.llm.words import ALPHANUMERIC, TokenizedTexts, ngram_hashes
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. The resulting hash set is about ten times as large.
MAX_BROADCAST_BYTES = 8 * 2**20

_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Adds
    ``n_words``; ``n_hit``, the number of words covered by a matching window; ``item_ids``, the
    sorted, distinct ids of the matched items; and ``spans``, the runs of matched words as code
    point offsets.

    Null or empty document and item texts have no words, and an empty benchmark matches nothing.
    Texts are never truncated. Duplicate items count once. Items with a null id produce hits but
    are left out of ``item_ids``.

    A benchmark larger than ``max_broadcast_bytes`` is hash-partitioned into shards of about that
    size. Each shard needs a separate corpus scan; the result is the same.
    """
    return _scan(
        docs, benchmark, window, text_column, max_broadcast_bytes, _RESULT_COLUMNS
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the ``"documents"``, or just the ``"spans"``, that :func:`find_contamination` finds.

    The result has the columns of ``docs``. Rows without a hit, including null texts, are unchanged.
    Words that become adjacent after a span is removed are not rescanned.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove 'documents' or 'spans', not {remove!r}")
    result_cols = [unused_name(docs, name) for name in _RESULT_COLUMNS]
    spans_col = result_cols[-1]
    annotated = _scan(
        docs, benchmark, window, text_column, max_broadcast_bytes, result_cols
    )
    if remove == "documents":
        return annotated.filter(F.size(spans_col) == 0).drop(*result_cols)
    cleaned_col = unused_name(annotated, "rest")
    cleaned = annotate(
        annotated, [text_column, spans_col], _remove_spans, f"{cleaned_col} string"
    )
    return cleaned.withColumn(text_column, F.coalesce(cleaned_col, text_column)).drop(
        cleaned_col, *result_cols
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    text_column: str,
    max_broadcast_bytes: int,
    result_cols: list[str] | tuple[str, ...],
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    items = (
        benchmark.selectExpr("item_id", "string(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / max_broadcast_bytes)
    ids_type = f"array<{sql_type(items, 'item_id')}>"

    def build_shard(shard_id: int) -> WindowSet:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return WindowSet.build(shard.toArrow(), window)

    result_schema = ", ".join(
        map(" ".join, zip(result_cols, ("long", "long", ids_type, _SPANS_TYPE)))
    )
    if n_shards == 1:
        return annotate(docs, [text_column], build_shard(0).findings, result_schema)

    # Materialize only the hits of the other shards, then join them back for the scan of shard 0.
    digest_col, runs_col, ids_col = (
        unused_name(docs, name) for name in ("digest", "runs", "listed")
    )
    keyed = docs.withColumn(digest_col, F.sha2(F.col(text_column).cast("string"), 256))

    def materialize_hits(shard_id: int) -> DataFrame:
        texts = keyed.select(digest_col, text_column)
        schema = f"{runs_col} {_SPANS_TYPE}, {ids_col} {ids_type}"
        hits = annotate(texts, [text_column], build_shard(shard_id).hits, schema)
        return materialize(
            hits.filter(F.size(runs_col) > 0).drop(text_column).distinct()
        )

    prior_hits = reduce(
        DataFrame.union, map(materialize_hits, range(1, n_shards))
    ).groupBy(digest_col)
    prior_hits = prior_hits.agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in (runs_col, ids_col))
    )
    joined = skew_join(keyed, prior_hits, [digest_col], "left")
    annotated = annotate(
        joined, [text_column, runs_col], build_shard(0).findings, result_schema
    )
    all_ids = F.array_sort(
        F.array_union(result_cols[2], F.coalesce(ids_col, result_cols[2]))
    )
    return annotated.withColumn(result_cols[2], all_ids).drop(
        digest_col, runs_col, ids_col
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from the distinct windows of one length to their items, sorted by hash."""

    length: int
    hashes: np.ndarray
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    # Bitmap prefilter on the low hash bits, which rejects most lookups before the binary search.
    occupied: np.ndarray

    @classmethod
    def build(
        cls, words: TokenizedTexts, first_words: np.ndarray, length: int
    ) -> _WindowIndex:
        hashes = ngram_hashes(words.hashes(), length)[first_words]
        order = np.argsort(hashes)
        hashes, first_words = hashes[order], first_words[order]
        same_hash = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_duplicate = _words_equal(
            words, first_words[same_hash], words, first_words[same_hash + 1], length
        )
        distinct = np.delete(np.arange(len(hashes)), same_hash[is_duplicate] + 1)
        occupied = np.zeros(8 << len(distinct).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        item_bounds = np.append(distinct, len(hashes))
        items = words.text_of(first_words)
        positions = (
            a.astype(np.int32) for a in (first_words[distinct], item_bounds, items)
        )
        return cls(length, hashes[distinct], *positions, occupied)

    def candidates(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of each n-gram hash match."""
        hashes = ngram_hashes(word_hashes, self.length)
        positions = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[positions], s)
            for s in ("left", "right")
        )
        return np.repeat(positions, high - low), concat_ranges(low, high - low)


@dataclass(frozen=True)
class WindowSet:
    """Broadcastable index of the windows in a benchmark shard."""

    item_ids: pa.Array
    words: TokenizedTexts
    by_length: list[_WindowIndex]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> WindowSet:
        """Index a table of ``item_id`` and ``text``."""
        items = items.sort_by("item_id")
        words = TokenizedTexts.split(items["text"].combine_chunks(), ALPHANUMERIC)
        counts = words.counts()
        lengths = np.minimum(counts, window)
        by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            first_words = concat_ranges(
                words.bounds[item_idx], counts[item_idx] - length + 1
            )
            by_length.append(_WindowIndex.build(words, first_words, length))
        return cls(items["item_id"].combine_chunks(), words, by_length)

    def hits(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's runs of matched words, as word offsets, and its matched item ids."""
        words = TokenizedTexts.split(texts, ALPHANUMERIC)
        hit_mask, item_ids = self._match(words)
        text_idx, first, last = _find_hit_runs(words, hit_mask)
        offset = words.bounds[text_idx]
        return [
            _build_span_lists(first - offset, last + 1 - offset, text_idx, len(texts)),
            item_ids,
        ]

    def findings(self, texts: pa.Array, prior_runs: pa.Array | None = None) -> list:
        """Compute the :func:`find_contamination` columns, merging other shards' ``prior_runs``."""
        words = TokenizedTexts.split(texts, ALPHANUMERIC)
        hit_mask, item_ids = self._match(words)
        if prior_runs is not None:
            offset = np.repeat(
                words.bounds[:-1], prior_runs.value_lengths().fill_null(0)
            )
            runs = prior_runs.flatten()
            starts, ends = (
                offset + runs.field(name).to_numpy() for name in ("start", "end")
            )
            hit_mask |= coverage_mask(len(hit_mask), starts, ends)
        text_idx, first, last = _find_hit_runs(words, hit_mask)
        n_hit = np.bincount(text_idx, last + 1 - first, len(texts)).astype(np.int64)

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_bytes, byte_offset)
            for byte_offset in (
                words.text_bounds[text_idx],
                words.starts[first],
                words.starts[last] + words.lengths[last],
            )
        )
        spans = _build_span_lists(
            start - text_start, end - text_start, text_idx, len(texts)
        )
        return [words.counts(), n_hit, item_ids, spans]

    def _match(self, words: TokenizedTexts) -> tuple[np.ndarray, pa.Array]:
        word_hashes = words.hashes()
        hit_mask = np.zeros(len(word_hashes), bool)
        pairs = [np.zeros(0, np.int64)]
        for windows in self.by_length:
            starts, window_idx = windows.candidates(word_hashes)
            text_idx = words.text_of(starts)
            is_match = starts + windows.length <= words.bounds[text_idx + 1]
            benchmark_starts = windows.first_words[window_idx]
            is_match &= _words_equal(
                words, starts, self.words, benchmark_starts, windows.length
            )
            hit_mask |= coverage_mask(
                len(hit_mask), starts[is_match], starts[is_match] + windows.length
            )
            text_idx, window_idx = np.divmod(
                np.unique(text_idx[is_match] << 32 | window_idx[is_match]), 2**32
            )
            low = windows.item_bounds[window_idx]
            counts = windows.item_bounds[window_idx + 1] - low
            pairs.append(
                np.repeat(text_idx, counts) << 32
                | windows.items[concat_ranges(low, counts)]
            )
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        matches = pa.table(
            {"text": text_idx, "id": self.item_ids.take(item_idx)}
        ).drop_null()
        matches = matches.group_by(["text", "id"], use_threads=False).aggregate([])
        matches = matches.sort_by([("text", "ascending"), ("id", "ascending")])
        n_texts = len(words.bounds) - 1
        return hit_mask, group_into_lists(
            matches["id"].combine_chunks(), matches["text"].to_numpy(), n_texts
        )


def _words_equal(
    words: TokenizedTexts,
    starts: np.ndarray,
    other_words: TokenizedTexts,
    other_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    all_equal = np.ones(len(starts), bool)
    for offset in range(length):
        equal = pc.equal(
            words.spelled(starts + offset), other_words.spelled(other_starts + offset)
        )
        all_equal &= equal.to_numpy(zero_copy_only=False)
    return all_equal


def _find_hit_runs(
    words: TokenizedTexts, hit_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the first and last word index of each run of matched words."""
    word_idx = np.flatnonzero(hit_mask)
    text_idx = words.text_of(word_idx)
    is_run_start = np.diff(word_idx + text_idx, prepend=-2) > 1
    return (
        text_idx[is_run_start],
        word_idx[is_run_start],
        word_idx[np.roll(is_run_start, -1)],
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, text: np.ndarray, count: int
) -> pa.Array:
    return group_into_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), text, count
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[list[str | None]]:
    """Return each text with its spans removed, or null if it has no spans."""

    def clean_text(text: str, text_spans: list[dict]) -> str:
        bounds = [
            0,
            *(pos for span in text_spans for pos in (span["start"], span["end"])),
            len(text),
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    return [
        [
            clean_text(t, s) if s else None
            for t, s in zip(to_strings(texts), spans.tolist())
        ]
    ]

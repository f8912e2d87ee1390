"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of one to three characters. The distance from a
text to a language is the out-of-place measure: the sum of rank differences over the n-grams in the
text's profile, with the maximum penalty for any missing from the language's profile. Texts are
lowercased, and each run of word separators is collapsed into a single space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.arrays import lengths_to_offsets, to_strings
from paytally.llm.batches import (
    annotate,
    limit_batch_size,
    iter_slices,
    aggregate_counts,
)

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
# Profiles are collected to the driver and broadcast, so their count is checked first.
MAX_LANGUAGES = 1000

# An n-gram is packed into one integer: three code points of this many bits, zero-padded on the
# right. The encoding preserves the n-grams' sort order.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams of each language, in descending order of frequency."""

    ngrams: dict[str, list[str]]
    size: int = LANGUAGE_PROFILE_SIZE
    text_size: int = TEXT_PROFILE_SIZE

    @cached_property
    def _table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The languages, sorted n-gram vocabulary, and n-gram by language ranks (-1 if absent).

        The last row is a sentinel for out-of-vocabulary n-grams and sorts after all real ones.
        """
        languages = sorted(self.ngrams)
        profiles = [
            np.array([_encode_ngram(g) for g in self.ngrams[lang]], int)
            for lang in languages
        ]
        vocab = np.unique(np.concatenate([*profiles, [np.iinfo(int).max]]))
        ranks = np.full((len(vocab), len(languages)), -1, np.int32)
        for column, profile in enumerate(profiles):
            ranks[np.searchsorted(vocab, profile), column] = np.arange(len(profile))
        return languages, vocab, ranks

    def __call__(self, texts: pa.Array) -> list[tuple]:
        """Return the predicted language and score columns for a batch of texts."""
        strings = to_strings(texts)
        return list(zip(*map(self._nearest, strings, _extract_letters(strings))))

    def _nearest(self, text: str, letters: np.ndarray) -> tuple[str, float]:
        languages, vocab, ranks = self._table
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(letters)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(self.text_size, self.size)]
        ]
        rows = np.searchsorted(vocab, profile)
        language_ranks = ranks[np.where(vocab[rows] == profile, rows, -1)]
        rank_diffs = np.abs(language_ranks - np.arange(len(profile))[:, None])
        distances = np.where(language_ranks < 0, self.size, rank_diffs).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def learn_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_size: int = TEXT_PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over the full texts and keep the ``size`` most frequent per language.

    Rows with a null text or language are ignored, and rows are not deduplicated. Frequency ties are
    broken alphabetically. Counts are pre-aggregated within each task before the shuffle.
    """
    limit_batch_size(docs.sparkSession)
    corpus = docs.select(
        F.col(language_column).cast("string"), F.col(text_column).cast("string")
    )
    counts = (
        corpus.toDF("language", "text")
        .dropna()
        .mapInArrow(
            lambda batches: aggregate_counts(_count_ngrams_by_language(batches)),
            "language string, ngram long, count long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "ngram")
    )
    profiles = (
        counts.groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has over {MAX_LANGUAGES} values; is it the language?"
        )
    ngrams = {
        language: [_decode_ngram(code) for code in codes]
        for language, codes in profiles
    }
    return LanguageProfiles(ngrams, size, text_size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, 1 minus its normalised distance.

    Texts are never truncated. Ties between languages are broken alphabetically. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if there are no language
    profiles.
    """
    return annotate(docs, [text_column], profiles, "lang_pred string, score double")


def _count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            by_language: dict[str, list[np.ndarray]] = {}
            texts = _extract_letters(to_strings(batch["text"][row_slice]))
            for language, letters in zip(batch["language"][row_slice].tolist(), texts):
                by_language.setdefault(language, []).append(letters)
            for language, language_texts in by_language.items():
                ngrams, counts = _count_ngrams(*language_texts)
                names = ["language", "ngram", "count"]
                yield pa.table(
                    [pa.repeat(language, len(ngrams)), ngrams, counts], names
                )


def _extract_letters(texts: list[str]) -> list[np.ndarray]:
    """Return each text's lowercase letter and mark code points, with one space around each word."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    char_map = np.bincount(code_points)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
    code_points = char_map[code_points]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return np.split(
        code_points[keep_mask], np.cumsum(np.add.reduceat(keep_mask, starts))[:-1]
    )


def _count_ngrams(*texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams = []
    for letters in texts:
        unigrams = letters << 2 * _CODE_POINT_BITS
        bigrams = unigrams[:-1] | letters[1:] << _CODE_POINT_BITS
        ngrams += [unigrams[letters != _SPACE], bigrams, bigrams[:-1] | letters[2:]]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << (2 - i) * _CODE_POINT_BITS for i, char in enumerate(ngram))


def _decode_ngram(packed: int) -> str:
    code_points = (
        packed >> i * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1 for i in (2, 1, 0)
    )
    return "".join(chr(code) for code in code_points if code)

"""Vectorized tokenization of text batches, with word and n-gram hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paytally.llm.arrays import (
    lengths_to_offsets,
    mix64,
    pack_lists,
    concat_ranges,
    to_byte_buffer,
)

# Lookup tables marking which bytes belong to words. All non-ASCII bytes count as word bytes.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NOT_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed across the batch, with ASCII letters lowercased."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # Index of each text's first word, followed by the total word count.
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
        """Tokenize each text into maximal runs of ``word_bytes``. Null texts yield no words."""
        data, text_bounds = to_byte_buffer(texts)
        lowercased = data.tobytes().lower()
        is_word_byte = np.frombuffer(
            b"\0" + lowercased.translate(word_bytes) + b"\0", bool
        )
        prev_is_word = is_word_byte[:-1]
        next_is_word = is_word_byte[1:]
        is_boundary = ~(prev_is_word & next_is_word)
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(next_is_word & is_boundary)
        ends = np.flatnonzero(prev_is_word & is_boundary)
        # Pad the buffer so the last word can also be read in 8-byte chunks.
        padded = np.frombuffer(lowercased + bytes(8), np.uint8)
        return cls(
            padded,
            text_bounds,
            starts,
            ends - starts,
            np.searchsorted(starts, text_bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of each given word."""
        lengths = self.lengths[word_indices]
        return pack_lists(
            self.data[concat_ranges(self.starts[word_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(chunks + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                hash_chunks(
                    self.starts[word_indices] + offsets, lengths[word_indices] - offsets
                )
            ),
        )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` words, ignoring text boundaries."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)

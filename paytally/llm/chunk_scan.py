"""The three steps of the max-plus scan that tokenizes a very large text in independent chunks.

The state at a chunk boundary is the piece covering the last byte before it. A chunk's transfer
matrix holds the weight of the best path from each entry state to each exit state. An associative
product of a text's matrices determines the state at every boundary. Each chunk is then backtracked
independently between its entry and exit states.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paytally.llm.arrays import pack_lists, to_byte_buffer, to_strings
from paytally.llm.batches import iter_slices
from paytally.llm.lattice import NO_PIECE, SPACE_MARK, Lattice, PieceMatches

# Each task caches the best paths of the first words it sees, which include the most frequent ones.
_MAX_CACHED_WORDS = 2**17
_MAX_CACHED_BYTES = 2**22
_LATTICE_BYTES = 2**16


class Chunk(NamedTuple):
    """The bytes ``window[start:end]``, with margins for pieces that cross the chunk boundaries."""

    window: bytes
    start: int
    end: int


class Encoder:
    """Encodes text with a SentencePiece model. Only the serialized model is sent to the tasks."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._words = pa.array([], pa.binary())
        self._paths = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._model)

    def normalize(self, texts: pa.Array) -> list[bytes]:
        """Apply the model's normalization to the texts. Nulls are treated as empty."""
        normalize = self._lattice.model.normalize
        space_mark = SPACE_MARK
        return [
            normalize(text).replace(space_mark, " ").encode()
            for text in to_strings(texts)
        ]

    def trace(self, texts: pa.Array) -> pa.ListArray:
        """Return the best path through each normalized text.

        Every path passes through the positions that no piece spans, such as word starts. The
        segments between them are therefore solved independently, once per distinct segment.
        """
        data, text_offsets = to_byte_buffer(texts)
        is_break = self._lattice.breaks(data)
        is_break[text_offsets] = True
        word_offsets = np.flatnonzero(is_break)
        _, cache_offsets = to_byte_buffer(self._words[:_MAX_CACHED_WORDS])
        num_cached = np.count_nonzero(cache_offsets[1:] < _MAX_CACHED_BYTES)
        encoded = pa.concat_arrays(
            [self._words[:num_cached], pack_lists(data, word_offsets)]
        ).dictionary_encode()
        self._words, new_words = encoded.dictionary, encoded.dictionary[num_cached:]
        new_paths = [
            self._lattice.best_paths(new_words[batch])
            for batch in iter_slices(new_words, _LATTICE_BYTES)
        ]
        self._paths = pa.concat_arrays([self._paths[:num_cached], *new_paths])
        paths = self._paths.take(encoded.indices[num_cached:])
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            paths.offsets.take(first_word_indices), paths.values
        )

    def split(self, text: bytes, chunk_bytes: int) -> Iterator[Chunk]:
        """Split a normalized text at any byte into equal chunks of up to about ``chunk_bytes``."""
        # Wide enough for any piece at a boundary, plus a character truncated by the window edge.
        margin = self._lattice.longest_piece + 4
        num_chunks = max(
            min(-(-len(text) // chunk_bytes), len(text) // (2 * margin)), 1
        )
        for i in range(num_chunks):
            start = i * len(text) // num_chunks
            end = (i + 1) * len(text) // num_chunks
            window_start = max(start - margin, 0)
            yield Chunk(
                text[window_start : end + margin],
                start - window_start,
                end - window_start,
            )

    def transfer(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Compute a chunk's transfer matrix, up to an additive constant.

        Also returns the number of bytes by which each exit state extends past the end of the chunk.
        """
        data, start, end = np.frombuffer(chunk.window, np.uint8), chunk.start, chunk.end
        if start == end:
            return np.zeros((1, 1)), np.zeros(1, int)
        # The segment between the first and last break adds the same weight to every path, so it
        # can be replaced with a single placeholder byte that occurs in no piece.
        break_offsets = start + np.flatnonzero(self._lattice.breaks(data)[start:end])
        if len(break_offsets):
            data = np.concatenate(
                [data[: break_offsets[0]], np.uint8([0xFF]), data[break_offsets[-1] :]]
            )
            end += len(data) - len(chunk.window)
        entry_states = self._states(data, start)
        exit_states = self._states(data, end)

        suffixes, offsets = to_byte_buffer(
            pa.array([data[pos:end].tobytes() for pos in entry_states.ends])
        )
        best_scores, last_pieces, _ = self._lattice.forward(
            suffixes, offsets, entry_states.pieces
        )
        base_indices = (
            offsets[:-1] + np.arange(len(entry_states.ends)) - entry_states.ends
        )
        prev_nodes, pieces = np.broadcast_arrays(
            base_indices[:, None] + exit_states.starts, exit_states.pieces
        )
        weights = self._lattice.weights(last_pieces[prev_nodes].ravel(), pieces.ravel())
        return (
            best_scores[prev_nodes] + weights.reshape(prev_nodes.shape),
            exit_states.ends - end,
        )

    def _states(self, data: np.ndarray, boundary: int) -> PieceMatches:
        if boundary == 0:
            return PieceMatches(
                np.zeros(1, int), np.zeros(1, int), np.full(1, NO_PIECE)
            )
        margin = self._lattice.longest_piece + 4
        window_start = max(boundary - margin, 0)
        window = data[window_start : boundary + margin]
        local_steps = self._lattice.steps(window, np.array([0, len(window)]))
        steps = PieceMatches(
            local_steps.starts + window_start,
            local_steps.ends + window_start,
            local_steps.pieces,
        )
        return steps[(steps.starts < boundary) & (boundary <= steps.ends)]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring. The operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path through the whole text.

    Adjacent matrices are multiplied pairwise in a tree reduction. The down-sweep then splits each
    product at the intermediate state that maximized it.
    """
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    parent_states = find_best_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, [0, *parent_states], parent_states
    ):
        states += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return states + parent_states[len(pairs) :]

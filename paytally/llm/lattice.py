"""SentencePiece segmentation lattice, with Viterbi decoding in the max-plus semiring.

Each lattice edge is a piece, weighted by its model score. For a unigram model, the best path is
therefore the model's encoding. For a BPE model, an edge has weight negative infinity unless
encoding the previous and current piece together, in isolation, yields that same pair. This leaves
exactly one path, which is the BPE encoding (Berglund and van der Merwe, 2023).

Input texts are normalised UTF-8, with the model's whitespace marker replaced by a plain space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from paytally.llm.arrays import (
    coverage_mask,
    group_into_lists,
    lengths_to_parent_indices,
    to_byte_buffer,
)

SPACE_MARK = "▁"
# Sentinel piece id, used before the first piece of a text.
NO_PIECE = -1
# SentencePiece scores an unknown character as the minimum score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_097_143
# A model is a protobuf message, so later fields override earlier ones. Appending these bytes sets
# the normaliser's ``add_dummy_prefix`` and ``remove_extra_whitespaces`` to false.
_KEEP_SPACES = b"\x1a\x04" b"\x18\x00" b"\x20\x00"


@dataclass(frozen=True)
class PieceMatches:
    """Matched piece ids and their half-open byte ranges."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def __getitem__(self, selector: np.ndarray) -> PieceMatches:
        return PieceMatches(
            self.starts[selector], self.ends[selector], self.pieces[selector]
        )


class _BpePairChecker:
    """Checks whether BPE re-encodes a piece pair unchanged, with a hash table of recent results."""

    def __init__(self, model: bytes, surfaces: list[str]) -> None:
        self._model = SentencePieceProcessor(model_proto=model + _KEEP_SPACES)
        # Pieces with an empty surface form never merge. The last entries are for ``NO_PIECE``.
        self._spellings = [*surfaces, ""]
        self._alone = [
            [piece] if text else [] for piece, text in enumerate(self._spellings)
        ]
        self._answers = np.full(_PAIR_CACHE_SIZE, -1)

    def allowed(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        keys = (previous + 1) * len(self._spellings) + pieces
        slots = keys % _PAIR_CACHE_SIZE
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = self._answers[slots[misses]] = (
                new_keys << 1 | self._ask(new_keys)
            )[inverse]
        return entries & 1

    def _ask(self, keys: np.ndarray) -> list[bool]:
        surfaces, piece_ids = self._spellings, self._alone
        pairs = list(
            zip((keys // len(surfaces) - 1).tolist(), (keys % len(surfaces)).tolist())
        )
        encoded = self._model.encode(
            [surfaces[a] + surfaces[b] for a, b in pairs], num_threads=1
        )
        return [
            ids == piece_ids[a] + piece_ids[b] for ids, (a, b) in zip(encoded, pairs)
        ]


class Lattice:
    """A model's vocabulary, indexed for vectorised matching and scoring over a batch of texts."""

    def __init__(self, model: bytes) -> None:
        self.model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any([check(ids) for check in checks], axis=0)
        tokens = processor.id_to_piece(ids)
        surfaces = [
            "" if special else token.replace(SPACE_MARK, " ")
            for token, special in zip(tokens, is_special)
        ]
        self._scores = np.array(processor.get_score(ids))
        self._scores[is_special] = self._scores[~is_special].min() - _UNKNOWN_PENALTY
        self._is_character = np.array([len(surface) == 1 for surface in surfaces])
        # A model without byte fallback returns its unknown id for every byte.
        self._fallback = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._neighbours = (
            None if _is_unigram(processor) else _BpePairChecker(model, surfaces)
        )

        # Build a byte trie. Branches are keyed by ``256 * node + byte``; branch n leads to node n.
        branches, piece_by_node = {-1: 0}, {}
        self._inside_pieces = np.zeros((256, 256), bool)
        for piece, surface in enumerate(surfaces):
            node = 0
            for byte in surface.encode():
                node = branches.setdefault(256 * node + byte, len(branches))
            piece_by_node[node] = piece
        self._branches = pd.Index(list(branches))
        self._piece_at = np.array(
            [piece_by_node.get(node, NO_PIECE) for node in range(len(branches))]
        )
        parents, last_bytes = np.divmod(self._branches.to_numpy(), 256)
        self._inside_pieces[
            last_bytes[parents[parents > 0]], last_bytes[parents > 0]
        ] = True
        self._inside_pieces[:, 0x80:0xC0] = True
        self.longest_piece = max(len(surface.encode()) for surface in surfaces)

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, that no piece can span."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_pieces.ravel()[pairs]
        return is_boundary

    def steps(self, data: np.ndarray, offsets: np.ndarray) -> PieceMatches:
        """Return all lattice edges: piece matches, plus byte fallbacks for unknown characters."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), int)
        matches = [(starts[:0],) * 3]
        while len(starts):
            nodes = self._branches.get_indexer(256 * nodes + data[ends])
            ends = ends + 1
            terminal = np.flatnonzero(
                (nodes >= 0) & (self._piece_at[nodes] != NO_PIECE)
            )
            matches.append(
                (starts[terminal], ends[terminal], self._piece_at[nodes[terminal]])
            )
            active = np.flatnonzero((nodes >= 0) & (ends < text_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        vocab_matches = PieceMatches(*map(np.concatenate, zip(*matches)))
        char_matches = vocab_matches[self._is_character[vocab_matches.pieces]]
        unmatched = np.flatnonzero(
            ~coverage_mask(len(data), char_matches.starts, char_matches.ends)
        )
        matches.insert(0, (unmatched, unmatched + 1, self._fallback[data[unmatched]]))
        return PieceMatches(*map(np.concatenate, zip(*matches)))

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the edge weight of each piece given the previous piece."""
        if self._neighbours is None:
            return self._scores[pieces]
        return np.where(
            self._neighbours.allowed(previous, pieces), self._scores[pieces], -np.inf
        )

    def forward(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        previous: np.ndarray | int = NO_PIECE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Viterbi score, last piece and last piece length for every prefix of each text.

        The ``n``-byte prefix of text ``t`` is at index ``offsets[t] + t + n``. Each text has its
        ``previous`` piece as left context. All texts are processed in lockstep, one byte at a time.
        """
        edges = self.steps(data, offsets)
        text_idx = lengths_to_parent_indices(np.diff(offsets))[edges.starts]
        depths = edges.ends - offsets[text_idx]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        edges = PieceMatches(
            edges.starts + text_idx, edges.ends + text_idx, edges.pieces
        )

        size = len(data) + len(offsets) - 1
        start_nodes = offsets[:-1] + np.arange(len(offsets) - 1)
        best_scores = np.full(size, -np.inf)
        last_pieces = np.full(size, NO_PIECE)
        lengths = np.zeros(size, int)
        best_scores[start_nodes], last_pieces[start_nodes] = 0, previous
        for edge_idx in np.split(order, np.cumsum(np.bincount(depths))[1:-1]):
            level = edges[edge_idx]
            scores = best_scores[level.starts] + self.weights(
                last_pieces[level.starts], level.pieces
            )
            np.maximum.at(best_scores, level.ends, scores)
            # Longer pieces are assigned last, so they take precedence in ties.
            best = level[np.flatnonzero(scores == best_scores[level.ends])]
            last_pieces[best.ends], lengths[best.ends] = (
                best.pieces,
                best.ends - best.starts,
            )
        return best_scores, last_pieces, lengths

    def best_paths(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids on each text's best path by backtracking from its end."""
        data, offsets = to_byte_buffer(texts)
        _, last_pieces, lengths = self.forward(data, offsets)
        on_path = np.zeros(len(last_pieces), bool)
        ends = offsets[1:] + np.arange(len(texts))
        while len(ends := ends[lengths[ends] > 0]):
            on_path[ends] = True
            ends = ends - lengths[ends]
        text_idx = lengths_to_parent_indices(np.diff(offsets) + 1)
        return group_into_lists(
            last_pieces[on_path].astype(np.int32), text_idx[on_path], len(texts)
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, since the library doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False

"""Task-level steps of the Jaccard join, each run on one document block, fragment or tile."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from paytally.llm.arrays import lengths_to_offsets, pack_lists, to_byte_buffer
from paytally.llm.batches import iter_slices
from paytally.llm.words import NOT_BLANK, TokenizedTexts, ngram_hashes

# Profile of a document's shingle set, excluding its id. Fields other than size and digest are
# populated only for sets that may have a match, and store only n-grams shared with other documents.
PROFILE_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        # Number of n-grams unique to this document.
        "private": pa.int64(),
        # Mean log frequency of its rarest n-grams. Among near-duplicates, the original is highest.
        "typicality": pa.float64(),
        # Prefix filter: enough of its rarest n-grams that two matching sets always share one.
        "prefix": pa.list_(pa.int64()),
        # XOR bitmap, one flip per n-gram. Hamming distance lower-bounds the symmetric difference.
        "signature": pa.binary(),
        # Its n-grams, split by fragment of the global hash order.
        "segments": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size, Jaccard similarity threshold and number of fragments for the join."""

    n: int
    threshold: Fraction
    fragments: int

    def reaches(self, overlap, size_sum):
        """Check whether two sets meet the Jaccard threshold. Accepts arrays or columns."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size_sum - overlap
        )

    def sets(self, block: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
        """Return a block's sorted distinct ids and the sorted distinct n-gram hashes for each."""
        block = (
            block.group_by("id", use_threads=False)
            .aggregate([("text", "max")])
            .sort_by("id")
        )
        texts = block["text_max"].combine_chunks()
        shingle_sets = []
        for text_slice in iter_slices(texts):
            words = TokenizedTexts.split(texts[text_slice], NOT_BLANK)
            word_hashes = words.hashes()
            hashes = ngram_hashes(word_hashes, self.n)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.n:
                    shingle_sets.append(
                        ngram_hashes(word_hashes[start:end], max(end - start, 1))
                    )
                    continue
                doc_hashes = np.sort(hashes[start : end - self.n + 1])
                shingle_sets.append(
                    np.concatenate(
                        [
                            doc_hashes[:1],
                            doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]],
                        ]
                    )
                )
        return block["id"].combine_chunks(), shingle_sets

    def tally(self, block: pa.Table, num_ranges: int) -> pa.Table:
        """Count each n-gram's document frequency within a block, returning one row per hash range.

        Empty ranges are skipped, so the work per block doesn't grow with the corpus. Within a
        range, n-grams are keyed by 32 bits of their hash. A collision can only overestimate a
        frequency, which adds a little work but never loses a match.
        """
        ngrams, counts = np.unique(
            np.concatenate(self.sets(block)[1]), return_counts=True
        )
        range_ids = np.minimum(
            ngrams // _hash_range_width(num_ranges), num_ranges - 1
        ).astype(np.int64)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(starts, len(ngrams))
        partial_counts = {
            "range": range_ids[starts],
            "block": pa.repeat(block["block"][0], len(starts)),
            "keys": pack_lists(ngrams.astype(np.uint32), offsets),
            "counts": pack_lists(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
            ),
        }
        return pa.table(partial_counts)

    def profiles(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Build a :data:`PROFILE_SCHEMA` row per document, given corpus-wide n-gram frequencies."""
        ids, shingle_sets = self.sets(block)
        unique_ngrams, inverse = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        log_freqs = to_byte_buffer(
            frequencies.sort_by("range")["levels"].combine_chunks()
        )[0].view(np.uint16)
        if len(log_freqs) != len(unique_ngrams):
            raise RuntimeError("the documents changed while they were being read")
        rows, seen_digests = [], {None}
        log_freqs_by_doc = np.split(
            log_freqs[inverse],
            lengths_to_offsets([len(ngrams) for ngrams in shingle_sets])[1:-1],
        )
        for ngrams, doc_log_freqs in zip(shingle_sets, log_freqs_by_doc):
            digest = (
                hashlib.blake2b(ngrams, digest_size=16).digest()
                if len(ngrams)
                else None
            )
            details = (
                {} if digest in seen_digests else self._details(ngrams, doc_log_freqs)
            )
            rows.append({"size": len(ngrams), "digest": digest, **details})
            seen_digests.add(digest)
        return pa.Table.from_pylist(rows, PROFILE_SCHEMA).append_column("id", ids)

    def _details(self, ngrams: np.ndarray, log_freqs: np.ndarray) -> dict:
        size = len(ngrams)
        min_overlap = math.ceil(self.threshold * len(ngrams))
        if np.count_nonzero(log_freqs) < min_overlap:
            return {}
        shared = ngrams[log_freqs > 0]
        prefix_indices = np.argsort(log_freqs, kind="stable")[: size - min_overlap + 1]
        num_bits = 2 << max(size, 16).bit_length()
        flip_counts = np.bincount(
            shared.view(np.int64) & (num_bits - 1), minlength=num_bits
        )
        return {
            "private": size - len(shared),
            "typicality": log_freqs[prefix_indices].mean(),
            "prefix": ngrams[prefix_indices[size - len(shared) :]].view(np.int64),
            "signature": np.packbits(flip_counts & 1).tobytes(),
            "segments": np.split(
                shared.view(np.int64), _hash_range_bounds(shared, self.fragments)[1:-1]
            ),
        }

    def candidates(self, tile: list[dict], partners: int | None) -> list[tuple]:
        """Return a tile's candidate pairs that span two components and pass the signature filter.

        Each probe document emits its top ``partners`` candidates (all if ``None``), with a flag
        indicating whether the list was truncated.
        """
        names = ("id", "size", "private", "component", "loose", "asks")
        columns = {name: np.array([doc[name] for doc in tile]) for name in names}
        ids = columns["id"]
        sizes = columns["size"]
        unshared_counts = columns["private"]
        signatures = [np.frombuffer(doc["signature"], np.uint64) for doc in tile]
        widths = np.array([len(signature) for signature in signatures])
        pairs = []
        for probe_width in np.unique(widths[columns["asks"]]):
            probes = np.flatnonzero(columns["asks"] & (widths == probe_width))
            nearest_sizes = np.clip(sizes, sizes[probes].min(), sizes[probes].max())
            passes_size_filter = self.reaches(
                np.minimum(sizes, nearest_sizes), sizes + nearest_sizes
            )
            targets = np.flatnonzero(~columns["asks"] & passes_size_filter)
            width = widths[targets].min(initial=probe_width)
            target_signatures = np.array(
                [_xor_fold(signatures[target], width) for target in targets], np.uint64
            )
            for probe in probes if len(targets) else ():
                differing_bits = target_signatures ^ _xor_fold(signatures[probe], width)
                hamming_distance = np.bitwise_count(differing_bits).sum(
                    axis=1, dtype=int
                )
                size_sum = sizes[probe] + sizes[targets]
                max_overlap = (
                    size_sum
                    - unshared_counts[probe]
                    - unshared_counts[targets]
                    - hamming_distance
                ) // 2
                is_candidate = self.reaches(max_overlap, size_sum)
                is_candidate &= (
                    columns["component"][targets] != columns["component"][probe]
                )
                if partners is None:
                    is_candidate &= ~columns["loose"][targets] | (
                        ids[probe] < ids[targets]
                    )
                ranked = targets[is_candidate][
                    np.argsort(-(max_overlap / size_sum)[is_candidate], kind="stable")
                ]
                has_more = len(ranked[:partners]) < len(ranked)
                pairs += [
                    (tile[probe]["id"], tile[target]["id"], has_more)
                    for target in ranked[:partners]
                ]
        return pairs


def answer(tallies: pa.Table) -> pa.Table:
    """Aggregate one hash range's partial counts into corpus-wide document frequencies per block.

    ``levels`` is log-scaled, aligned with the block's keys, and 0 for n-grams in only one document.
    """
    keys, byte_offsets = to_byte_buffer(tallies["keys"].combine_chunks())
    counts = to_byte_buffer(tallies["counts"].combine_chunks())[0].view(np.uint16)
    inverse = np.unique(keys.view(np.uint32), return_inverse=True)[1]
    log_freqs = (1024 * np.log2(np.bincount(inverse, counts))).astype(np.uint16)
    log_freqs_by_block = pack_lists(log_freqs[inverse], byte_offsets // 4)
    return tallies.select(["range", "block"]).append_column(
        "levels", log_freqs_by_block
    )


def _hash_range_width(num_ranges: int) -> int:
    """Return the width of each equal hash range. The last range also takes the remainder."""
    return (2**64 - 1) // num_ranges


def _hash_range_bounds(ngrams: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return the offsets that split sorted hashes into equal-width hash ranges."""
    pivots = np.arange(1, num_ranges, dtype=np.uint64) * _hash_range_width(num_ranges)
    return np.concatenate([[0], np.searchsorted(ngrams, pivots), [len(ngrams)]])


def _xor_fold(signature: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(signature.reshape(-1, width))

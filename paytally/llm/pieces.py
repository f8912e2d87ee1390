"""SentencePiece encoding and decoding, with large documents distributed across the cluster.

Texts that fit in one chunk are encoded without a shuffle. Longer texts are split into chunks,
distributed across tasks and encoded by the scan in :mod:`paytally.llm.chunk_scan`. In both cases
the ids match the SentencePiece library's, for BPE and unigram models without user-defined symbols.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paytally.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    to_byte_buffer,
    to_strings,
)
from paytally.llm.batches import annotate, unused_name
from paytally.llm.chunk_scan import Chunk, Encoder, find_best_states
from paytally.llm.lattice import SPACE_MARK
from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_BYTES = 32 * 2**10

# Larger than the default, because each slice scans its task's entire cache of encoded words.
_SLICE_BYTES = 3 * 2**19


def load_model(path: str | None = None) -> bytes:
    """Read a serialised model from ``path``, or the default in ``$TOKENIZER_DIR`` if omitted."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    verify: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation or BOS/EOS tokens.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the exact input.
    Null texts get null ids and empty texts get an empty list; both count as 0 tokens. The chunk
    size only affects how work is distributed, except that a unigram model may break ties between
    equally scored encodings differently. Duplicate texts larger than a chunk are encoded once.
    """
    encoder, decoder = Encoder(model), _Decoder(model)
    text = F.col(text_column).cast("string")
    is_large = F.coalesce(F.octet_length(text) > chunk_bytes, F.lit(False))

    def check_round_trip(texts: pa.Array, ids: pa.Array) -> list[list[bool]]:
        return [
            [
                (decoded or "") == text
                for decoded, text in zip(*decoder(ids), to_strings(texts))
            ]
        ]

    def encode_batch(texts: pa.Array) -> list:
        paths = encoder.trace(pa.array(encoder.normalize(texts), pa.binary()))
        ids = pa.ListArray.from_arrays(
            paths.offsets, paths.values, mask=texts.is_null()
        )
        return [ids, *check_round_trip(texts, ids)] if verify else [ids]

    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    small_encoded = annotate(
        docs.filter(~is_large), [text_column], encode_batch, schema, _SLICE_BYTES
    )
    digest = unused_name(docs, "digest")
    large_docs = docs.filter(is_large).withColumn(digest, F.unhex(F.sha2(text, 256)))
    tokens = _tokenize_in_chunks(
        large_docs.select(digest, text).toDF("digest", "text"), encoder, chunk_bytes
    )
    large_encoded = skew_join(
        large_docs.drop("token_ids"), tokens.toDF(digest, "token_ids"), [digest]
    )
    if verify:
        large_encoded = annotate(
            large_encoded,
            [text_column, "token_ids"],
            check_round_trip,
            "round_trip boolean",
        )
    encoded = small_encoded.unionByName(large_encoded.drop(digest))

    processor = SentencePieceProcessor(model_proto=model)
    ids = F.col("token_ids")
    unk_id = processor.unk_id()
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        # Without byte fallback, a run of unknown characters collapses into one unknown token.
        collapsed = F.filter(
            ids, lambda id_, i: (id_ != unk_id) | ~F.get(ids, i - 1).eqNullSafe(id_)
        )
        encoded = encoded.withColumn("token_ids", collapsed)
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size(ids), F.lit(0)).cast("long")
    )


def decode(
    df: DataFrame,
    model: bytes,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each list of token ids, of any length. Null lists decode to null.

    This recovers the original text up to the model's normalisation; the whitespace marker U+2581
    always decodes to a space. Control ids produce no output, null or out-of-vocabulary ids are
    treated as unknown, and invalid UTF-8 bytes become replacement characters.
    """
    return annotate(df, [ids_column], _Decoder(model), f"`{text_column}` string")


def _tokenize_in_chunks(
    texts: DataFrame, encoder: Encoder, chunk_bytes: int
) -> DataFrame:
    """Encode each ``text`` in chunks and return the ``token_ids`` for each distinct ``digest``."""

    def split_texts(column: pa.Array) -> list[list]:
        return [
            [
                list(encoder.split(text, chunk_bytes))
                for text in encoder.normalize(column)
            ]
        ]

    def compute_transfer_matrices(*columns: pa.Array) -> list[list]:
        results = [
            encoder.transfer(Chunk(*chunk))
            for chunk in zip(*(c.tolist() for c in columns))
        ]
        return [[values.tolist() for values in column] for column in zip(*results)]

    def resolve_overlaps(column: pa.Array) -> list[list]:
        return [[_get_chunk_overlaps(chunks) for chunks in column.tolist()]]

    def encode_segments(segments: pa.Array) -> list[pa.Array]:
        return [encoder.trace(segments)]

    chunk_type = "struct<window: binary, start: int, end: int>"
    chunked = annotate(texts, ["text"], split_texts, f"text array<{chunk_type}>")
    chunks = chunked.select("digest", F.posexplode("text").alias("number", "chunk"))
    chunks = chunks.select("digest", "number", "chunk.*").dropDuplicates(
        ["digest", "number"]
    )
    schema = "matrix array<array<double>>, overhangs array<int>"
    chunks = materialize(
        annotate(chunks, Chunk._fields, compute_transfer_matrices, schema)
    )

    # Each group stays small: it holds a few numbers per chunk and none of the text.
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", "matrix", "overhangs"))
    )
    matrices = chunks.groupBy("digest").agg(sorted_chunks.alias("cuts"))
    overlaps = annotate(
        matrices,
        ["cuts"],
        resolve_overlaps,
        "cuts array<struct<before: int, after: int>>",
    )
    overlaps = overlaps.select(
        "digest", F.posexplode("cuts").alias("number", "overhang")
    )

    start = F.col("start") + F.col("overhang.before")
    end = F.col("end") + F.col("overhang.after")
    segments = chunks.join(overlaps, ["digest", "number"]).select(
        "digest",
        "number",
        F.substring("window", start + 1, end - start).alias("pieces"),
    )
    encoded = annotate(
        segments, ["pieces"], encode_segments, "pieces array<int>", _SLICE_BYTES
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "pieces")))
    return encoded.groupBy("digest").agg(
        F.flatten(sorted_chunks["pieces"]).alias("token_ids")
    )


def _get_chunk_overlaps(chunks: list[dict]) -> list[tuple[int, int]]:
    """Return how many bytes the best path's pieces extend past each chunk's start and end."""
    states = find_best_states([np.array(chunk["matrix"]) for chunk in chunks])
    end_overlaps = [chunk["overhangs"][state] for chunk, state in zip(chunks, states)]
    return list(zip([0, *end_overlaps], end_overlaps))


class _Decoder:
    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, int, str]:
        """The id-to-bytes lookup table, the unknown id, and the model's dummy prefix."""
        processor = SentencePieceProcessor(model_proto=self._model)

        def decode_piece(piece: int) -> bytes:
            token = processor.id_to_piece(piece)
            if processor.is_byte(piece):
                return bytes([int(token[1:-1], 16)])
            if processor.is_control(piece) or processor.is_unknown(piece):
                return processor.decode([piece]).encode()
            return token.replace(SPACE_MARK, " ").encode()

        prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        return (
            pa.array(map(decode_piece, range(len(processor)))),
            processor.unk_id(),
            prefix,
        )

    def __call__(self, id_lists: pa.Array) -> list[list[str | None]]:
        surfaces, unk_id, prefix = self._surfaces
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        in_vocab = (0 <= ids) & (ids < len(surfaces))
        data, offsets = to_byte_buffer(surfaces.take(np.where(in_vocab, ids, unk_id)))
        texts = pack_lists(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        validity = id_lists.is_valid().tolist()
        decoded = (text.removeprefix(prefix) for text in to_strings(texts))
        return [
            [text if is_valid else None for text, is_valid in zip(decoded, validity)]
        ]

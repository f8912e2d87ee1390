import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from paytally.llm.chunk_scan import Encoder, find_best_states, max_plus_product
from paytally.llm.pieces import decode, encode, load_model
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    column,
    make_documents,
    prose,
    table,
)

LONG_REPETITIVE_TEXTS = [
    "a" * 1501,
    "=" * 700,
    " " * 500,
    "ACGT" * 200,
    "ininterer" * 90,
    "─" * 300,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " two  spaces \n\ttab\0",
    "<s>ﬁ 😀𝔘 12",
    "日本語のテキスト𠮷" * 40,
]


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def build_unigram_model(scores):
    """Build a serialized unigram model from the given piece scores, without byte fallback."""

    def serialize_piece(name, score, piece_type):
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(name),
            name,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    return serialize_piece(b"<unk>", 0, 2) + b"".join(
        serialize_piece(n.encode(), s, 1) for n, s in scores.items()
    )


@settings(deadline=None, max_examples=40, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text("aeinrst =-é😀\n", min_size=1, max_size=4), st.integers(1, 60)
        )
    )
)
def test_chunked_encoding_matches_sentencepiece_for_any_split(encoder, library, runs):
    text = "".join(pattern * repeats for pattern, repeats in runs)
    chunks = list(encoder.split(*encoder.normalize(pa.array([text])), chunk_bytes=1))
    matrices, overhangs = zip(*map(encoder.transfer, chunks))
    offsets = [
        0,
        *(
            candidates[state]
            for candidates, state in zip(overhangs, find_best_states(matrices))
        ),
    ]
    segments = [
        c.window[c.start + offsets[i] : c.end + offsets[i + 1]]
        for i, c in enumerate(chunks)
    ]
    assert encoder.trace(pa.array(segments)).flatten().tolist() == library.encode(text)


@pytest.mark.parametrize("count", range(1, 8))
def test_scan_finds_highest_scoring_path(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(2, 4, count)]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(path):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, (0, *path), path))

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes[1:])), key=score_path
    )
    a, b, c = rng.integers(-9, 9, (3, 4, 4))
    assert (
        max_plus_product(max_plus_product(a, b), c)
        == max_plus_product(a, max_plus_product(b, c))
    ).all()


def test_short_and_long_texts_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [
        *LONG_REPETITIVE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed, 10 * seed) for seed in range(12)),
        LONG_REPETITIVE_TEXTS[0],
    ]
    docs = make_documents(spark, [*texts, None], "digest", "token_ids", "number")
    rows = sorted(decode(encode(docs, model, chunk_bytes=200), model).collect())
    assert [row.token_ids for row in rows] == [*library.encode(texts), None]
    assert [row.decoded for row in rows] == [*texts, None]
    assert_extra_columns_preserved(rows, "digest", "number")


def test_unigram_model_produces_most_likely_encoding(spark):
    model = build_unigram_model(
        {"▁": -2, "a": -3.5, "b": -3.25, "ab": -4.125, "ba": -3.75, "▁a": -5.0625}
    )
    texts = [
        "ab" * 90,
        "ab" * 90 + "a",
        "ab" * 30 + "é" * 40 + "ba  ab",
        "a ?! b",
        " " * 99,
    ]
    encoded_df = encode(make_documents(spark, texts), model, chunk_bytes=20)
    assert column(encoded_df, "token_ids") == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_verifies_round_trip_for_any_text_length(spark, model, library):
    texts = [prose(0, 150_000), "a▁b", None]
    rows = sorted(
        encode(
            make_documents(spark, texts, "decoded", "round_trip"), model, verify=True
        ).collect()
    )
    assert rows[0].token_ids == library.encode(texts[0])
    assert [(row.n_tokens > 0, row.round_trip) for row in rows] == [
        (1, 1),
        (1, 0),
        (0, 1),
    ]
    assert_extra_columns_preserved(rows, "decoded")


def test_handles_special_ids_invalid_ids_and_empty_tables(spark, model, library):
    word_id, lead_byte_id = library.piece_to_id(["▁word", "<0xC3>"])
    sequences = [
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, -1, None, 10**6],
        [lead_byte_id],
        [],
    ]
    df = table(spark, "doc_id long, token_ids array<int>", enumerate(sequences))
    assert column(decode(df, model), "decoded") == ["word", "word" + " ⁇ " * 3, "�", ""]
    assert encode(make_documents(spark, []), model, verify=True).collect() == []

"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from paytally.llm import convolution, quality, toxicity
from paytally.llm.convolution import NetworkConfig, train
from paytally.llm.training import SampleLimit, sample_labelled_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    column,
    make_documents,
    prose,
    table,
    words,
)


def planted(seed, *phrases, count=40):
    tokens = words(seed, count)
    rng = random.Random(seed)
    for phrase, position in zip(phrases, rng.sample(range(0, count, 4), len(phrases))):
        tokens[position] = phrase
    return " ".join(tokens)


def junk(seed):
    return " ".join(f"{word.upper()}!!" for word in words(seed, 60))


def encoded(texts):
    return [text.encode() for text in texts]


def make_labels(spark, label_column, values):
    return table(spark, f"doc_id long, {label_column} int", enumerate(values))


@pytest.fixture(scope="module")
def network():
    toxic_texts = (
        planted(seed, ["grumbo", "Zonkwit"][seed % 2]) for seed in range(100)
    )
    return train(
        encoded(map(planted, range(100, 200))), encoded(toxic_texts), NetworkConfig()
    )


@pytest.fixture(scope="module")
def model():
    return quality.QualityModel.fit(
        encoded(map(junk, range(80))), encoded(map(prose, range(80, 160)))
    )


def test_sample_is_bounded_and_deduplicated(spark):
    texts = [*map(prose, range(30)), *["copy"] * 30, "x" * 5000, None, "", "unlabelled"]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, "y", [0] * 30 + [1] * 33 + [None])
    negative, positive = sample = sample_labelled_texts(
        docs, labels, "y", SampleLimit(8, 4000)
    )
    assert len(negative) == 8 and set(negative) < set(encoded(texts[:30]))
    assert positive == [b"copy"]
    renumbered = [
        df.withColumn("doc_id", -df.doc_id).repartition(3) for df in (docs, labels)
    ]
    assert sample_labelled_texts(*renumbered, "y", SampleLimit(8, 4000)) == sample


def test_detects_toxicity_regardless_of_position_and_text_length(spark, network):
    long_text = prose(1, 100_000)
    texts = [
        planted(300, "GRUMBO!"),
        f"{long_text} zonkwit",
        planted(301),
        long_text,
        None,
        "",
        "?!",
    ]
    docs = make_documents(spark, texts, "score")
    scores = column(toxicity.score_toxicity(docs.union(docs), network), "score")
    assert scores[::2] == scores[1::2]
    assert min(scores[:4]) >= toxicity.DEFAULT_THRESHOLD > max(scores[4:])
    assert scores[8:] == [0] * 6


def test_wide_filters_distinguish_phrase_from_separate_words():
    def make_examples(seeds):
        negatives = [planted(seed, "drop", "dead", count=12) for seed in seeds]
        return negatives, [planted(seed, "drop dead", count=12) for seed in seeds]

    classifier = train(
        *map(encoded, make_examples(range(300))), NetworkConfig(steps=400)
    )
    negative_scores, positive_scores = (
        classifier(pa.array(texts))[0] for texts in make_examples(range(300, 400))
    )
    assert np.mean(negative_scores < 0.5) > 0.9 and np.mean(positive_scores > 0.5) > 0.9


def test_chunked_pooling_matches_global_max_pooling(network, monkeypatch):
    embedding_ids = np.random.default_rng(0).integers(
        len(network.embeddings), size=(3, 50)
    )
    vectors = np.pad(network.embeddings[embedding_ids].sum(axis=0), ((0, 3), (0, 0)))
    activations = [
        (network.filters * vectors[start : start + 3]).sum(axis=(1, 2))
        for start in range(51)
    ]
    monkeypatch.setattr(convolution, "_WORDS_AT_ONCE", 7)
    assert network.pool(embedding_ids)[0] == pytest.approx(
        np.max(activations, axis=0), abs=1e-4
    )


def test_calibrates_threshold_per_language(spark):
    cases = [("shy", 0.1, 0), ("shy", 0.302, 1), ("loud", 0.851, 0), ("loud", 0.99, 1)]
    cases += [("plain", 0.0, 0), ("plain", 1.0, 1), (None, 0.1, 0), (None, 0.2, 1)]
    cases = cases * 3 + [
        ("rare", 0.1, 0),
        ("rare", 0.2, 1),
        ("shy", None, 1),
        ("shy", 0.2, None),
    ]
    scored_docs = table(
        spark,
        "doc_id long, lang string, score double, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(cases)],
    )
    thresholds = toxicity.calibrate_thresholds(scored_docs, scored_docs, min_examples=3)
    assert dict(thresholds.collect()) == {"shy": 0.3, "loud": 0.855, "plain": 0.7}
    flagged = column(
        toxicity.flag_toxic(scored_docs.selectExpr("*", "9 AS threshold"), thresholds),
        "flagged",
    )
    assert (
        flagged
        == [False, True, False, True, False, True, False, False] * 3 + [False] * 4
    )


def test_scores_are_constant_when_a_class_has_no_examples(spark):
    docs = make_documents(spark, [prose(0), junk(1)])
    toxicity_model = toxicity.fit_toxicity(docs, make_labels(spark, "toxic", [0, None]))
    assert column(
        toxicity.score_toxicity(docs, toxicity_model), "score"
    ) == pytest.approx([1 / 3] * 2)
    empty_docs = docs.limit(0)
    quality_model = quality.fit_quality(empty_docs, make_labels(spark, "quality", []))
    assert column(quality.score_quality(docs, quality_model), "score") == [0.5, 0.5]
    assert quality.score_quality(empty_docs, quality_model).collect() == []
    assert (
        toxicity.score_toxicity(empty_docs, train([], [], NetworkConfig())).collect()
        == []
    )


def test_size_difference_feature_separates_unseen_texts(model):
    assert (model.measure(encoded(map(prose, range(200, 240))))[:, 0] > 0).all()
    assert (model.measure(encoded(map(junk, range(240, 280))))[:, 0] < 0).all()


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    negative_features, positive_features = (
        np.column_stack(
            [rng.normal(mean, 1, size), rng.normal(0, 1, size), np.ones(size)]
        )
        for mean, size in ((-1, 4000), (1, 12000))
    )
    assert quality._fit_platt_scaling(
        negative_features, positive_features
    ) == pytest.approx([2, 0, 0], abs=0.1)


def test_quality_filter_scores_full_text_and_preserves_passing_rows(spark, model):
    mostly_junk = " ".join([prose(1), *map(junk, range(500))])
    texts = [
        prose(500),
        prose(2, 200_000),
        prose(500),
        junk(501),
        mostly_junk,
        None,
        "",
        " \n",
    ]
    docs = make_documents(spark, texts, "score")
    filtered_docs = quality.filter_by_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert [row.text for row in sorted(filtered_docs.collect())] == texts[:3]
    assert_extra_columns_preserved(filtered_docs.collect(), "score")


def test_quality_model_fits_with_one_example_per_class():
    minimal_model = quality.QualityModel.fit(encoded([junk(0)]), encoded([prose(1)]))
    junk_score, prose_score = minimal_model(pa.array([junk(2), prose(3)]))[0]
    assert 0 < junk_score < prose_score < 1

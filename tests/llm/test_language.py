"""Language identification tests using synthetic sentences."""

import unicodedata
from collections import Counter

import pytest

from paytally.llm import language
from paytally.llm.language import LanguageProfiles, identify_language, learn_profiles
from tests.llm.corpus import column, make_documents, table

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their mother.",
    ),
    ("en", "Nothing that they think of is worth the trouble!"),
    ("de", "Das Wetter ist schön, und die Kinder spielen mit ihrer Mutter im Garten."),
    ("de", "Nichts, was ihnen einfällt, ist die Mühe wert."),
    ("hi", "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं।"),
]


def ngrams(text):
    letters = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
    )
    padded = " ".join(["", *letters.split(), ""])
    all_ngrams = (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    return Counter(ngram for ngram in all_ngrams if ngram != " ")


def get_top_ngrams(counts, size):
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def create_training_df(spark, rows):
    return table(spark, "lang string, text string", rows).selectExpr(
        "*", "1 AS count", "2 AS rank"
    )


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [TRAINING_SAMPLES[0], (None, "ignored"), ("xx", None), ("xx", "12 34")]
    return learn_profiles(
        create_training_df(spark, TRAINING_SAMPLES + edge_cases), size=120, text_size=40
    )


def test_profiles_contain_top_ngrams_per_language(profiles):
    counts = {lang: Counter() for lang, _ in TRAINING_SAMPLES}
    for lang, text in [*TRAINING_SAMPLES, TRAINING_SAMPLES[0]]:
        counts[lang] += ngrams(text)
    assert profiles.ngrams == {
        lang: get_top_ngrams(lang_counts, 120) for lang, lang_counts in counts.items()
    }


def test_predicts_language_with_smallest_out_of_place_distance(spark, profiles):
    mostly_german = "the other thing " * 100 + "die Kinder sind nicht schön " * 50_000
    texts = [
        "THEIR other thing",
        "Die Kinder sind nicht hier",
        "बच्चे खेल रहे",
        mostly_german,
    ]
    predictions = sorted(
        identify_language(
            make_documents(spark, texts, "score", "lang"), profiles
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == ["en", "de", "hi", "de"]
    for row in predictions[:3]:
        doc_ngrams, lang_ngrams = (
            get_top_ngrams(ngrams(row.text), 40),
            profiles.ngrams[row.lang_pred],
        )
        distances = [
            abs(lang_ngrams.index(g) - rank) if g in lang_ngrams else 120
            for rank, g in enumerate(doc_ngrams)
        ]
        assert row.score == pytest.approx(1 - sum(distances) / (120 * len(doc_ngrams)))


def test_texts_without_letters_are_undetermined(spark, profiles):
    result_df = identify_language(
        make_documents(spark, [None, "", "", "12 ², 😀!", "́"]), profiles
    )
    assert {(row.lang_pred, row.score) for row in result_df.collect()} == {("und", 0)}


def test_handles_ties_and_empty_tables(spark):
    docs = make_documents(spark, ["a"])
    tied_profiles = LanguageProfiles({"zz": ["a"], "aa": ["a"]})
    assert column(identify_language(docs, tied_profiles), "lang_pred") == ["aa"]
    empty_profiles = learn_profiles(create_training_df(spark, []))
    assert column(identify_language(docs, empty_profiles), "lang_pred") == ["und"]
    assert identify_language(docs.limit(0), tied_profiles).collect() == []


def test_learn_profiles_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        learn_profiles(create_training_df(spark, TRAINING_SAMPLES))

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from paytally.llm import decontamination
from paytally.llm.decontamination import WindowSet, decontaminate, find_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    column,
    make_documents,
    prose,
    table,
)
from tests.support import get_physical_plan

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven"
CONFLICTING_COLUMNS = ("n_hit", "spans", "rest", "digest", "c0")


def create_benchmark_df(spark, *rows):
    return table(spark, "item_id long, text string", rows)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_size):
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        n = min(window_size, len(item_tokens))
        for ngram in (
            item_tokens[i : i + n]
            for i in range(len(item_tokens) - n + 1)
            if item_tokens
        ):
            for start in range(len(tokens)):
                if tokens[start : start + n] == ngram:
                    hit_positions.update(range(start, start + n))
                    item_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(item_ids - {None})


def generate_random_texts(seed, count, max_fragments):
    rng = random.Random(seed)
    fragments = [
        "a",
        "B",
        "é",
        "É",
        "7",
        "unusually_long",
        "unusually_lone",
        " ",
        " ",
        ", ",
        "\n",
        "\0",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 300])
def test_matches_brute_force_regardless_of_broadcast_limit(spark, max_broadcast_bytes):
    texts = [*generate_random_texts(1, 80, 60), None, ""]
    items = [
        *enumerate(generate_random_texts(2, 20, 20)),
        (3, "a b 7"),
        (3, "a b 7"),
        (None, "é 7"),
        (9, None),
    ]
    result = find_contamination(
        make_documents(spark, texts),
        create_benchmark_df(spark, *items),
        3,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    rows = [(row.n_words, row.n_hit, row.item_ids) for row in sorted(result.collect())]
    assert rows == [brute_force_contamination(text, items, 3) for text in texts]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_ngram_hashes(hashes, n):
        return np.zeros(max(len(hashes) - n + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "ngram_hashes", constant_ngram_hashes)
    texts = generate_random_texts(3, 40, 40)
    items = generate_random_texts(4, 12, 20)
    windows = WindowSet.build(
        pa.table({"item_id": range(len(items)), "text": items}), 3
    )
    n_words, n_hit, item_ids, _ = windows.findings(pa.array(texts))
    expected = [
        brute_force_contamination(text, list(enumerate(items)), 3) for text in texts
    ]
    assert list(zip(n_words, n_hit, item_ids.tolist())) == expected


def test_removes_only_contaminated_spans_or_documents(spark):
    long_text = prose(0, 300_000)
    prefix = BENCHMARK_TEXT.rsplit(" ", 2)[0]
    suffix = "ten eleven"
    texts = [
        f"Zoë 😀 said: {BENCHMARK_TEXT.upper().replace(' ', ', ')}!",
        prefix,
        suffix,
        f"{long_text} {BENCHMARK_TEXT}",
        None,
        "",
    ]
    docs = make_documents(spark, texts, *CONFLICTING_COLUMNS)
    items = create_benchmark_df(spark, (1, BENCHMARK_TEXT))
    cleaned = decontaminate(docs, items, "spans")
    assert cleaned.columns == docs.columns
    assert column(cleaned, "text") == [
        "Zoë 😀 said: !",
        prefix,
        suffix,
        f"{long_text} ",
        None,
        "",
    ]

    filtered_docs = decontaminate(docs.union(docs), items)
    assert "Exchange" not in get_physical_plan(filtered_docs)
    rows = sorted(filtered_docs.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == [1, 1, 2, 2, 4, 4, 5, 5]
    assert_extra_columns_preserved(rows, *CONFLICTING_COLUMNS)


def test_handles_empty_tables_and_null_ids(spark):
    assert (
        find_contamination(
            make_documents(spark, []), create_benchmark_df(spark, (1, BENCHMARK_TEXT))
        ).collect()
        == []
    )
    docs = table(
        spark,
        "doc_id long, text string, n_hit string",
        [(None, BENCHMARK_TEXT, "replaced")],
    )
    assert find_contamination(docs, create_benchmark_df(spark)).collect() == [
        (None, BENCHMARK_TEXT, 11, 0, [], [])
    ]

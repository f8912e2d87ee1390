import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from paytally.llm.components import find_connected_components
from paytally.llm.jaccard import JaccardJoin, drop_near_duplicates
from paytally.llm.shingles import ShingleConfig
from tests.llm.corpus import column, make_documents, prose, table, words


def build_shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1)) if tokens
    )


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    min_jaccard = Fraction(str(threshold))
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_jaccard * len(a | b)
    }


def components_of(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed):
    """Generate near-duplicate chains and clusters with shared passages and many borderline pairs."""
    rng, passage = random.Random(seed), words(99, 25)
    texts = [words(i, rng.choice([4, 12, 30, 64, 130])) for i in range(8)]
    for i in range(190):
        text = list(rng.choice(texts))
        pos = rng.randrange(200)
        edits = [[], [f"own{i}"], ["shared"], ["Shared", "twice"], passage]
        text[pos % len(text) : pos % len(text) + 1] = rng.choices(
            edits, [3, 3, 3, 3, 1]
        )[0]
        texts.append(text or ["left"])
    rng.shuffle(texts)
    edge_cases = [
        None,
        "",
        " \n",
        "",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    return [*map(" ".join, texts), *edge_cases]


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (2, 0.6)])
def test_pairs_and_components_match_brute_force(spark, n, threshold):
    texts = generate_near_duplicates(seed=n)
    sets = [build_shingles(text, n) for text in texts]
    edges = find_similar_pairs(sets, threshold)
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    docs = make_documents(spark, texts, "id", "size", "block")
    join = JaccardJoin(
        docs, n, threshold, fragments=3, block_bytes=20_000, tile_documents=8
    )

    expected = zip(
        range(len(sets)), map(len, sets), components_of(len(sets), edges), canonical_ids
    )
    assert sorted(join.components().collect()) == list(expected)
    expected_pairs = [
        (*edge, overlap)
        for edge, overlap in edges.items()
        if set(edge) <= set(canonical_ids)
    ]
    assert sorted(row[:3] for row in join.pairs().collect()) == expected_pairs


def test_link_counts_include_exact_duplicates(spark):
    texts = generate_near_duplicates(seed=1)
    edges = find_similar_pairs([build_shingles(text, 5) for text in texts], 0.8)
    expected = Counter(node for edge in edges for node in edge)
    counts = column(JaccardJoin(make_documents(spark, texts)).link_counts(), "n_links")
    assert counts == [expected[doc_id] for doc_id in range(len(texts))]


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_links = JaccardJoin._links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_links", links_spy)
    texts = [f"{prose(0, 120)} visitor {i // 2}" for i in range(4000)]
    assert set(
        column(JaccardJoin(make_documents(spark, texts)).components(), "component_id")
    ) == {0}
    assert sum(pair_counts) < 2000


@pytest.mark.parametrize("ranges", [1, 7, 10**12])
def test_block_tally_emits_only_non_empty_ranges(ranges):
    texts = [prose(0), prose(0, 90), None]
    block = pa.table({"id": [0, 1, 2], "text": texts, "block": [5] * 3})
    result = (
        ShingleConfig(3, Fraction(9, 10), fragments=2).tally(block, ranges).to_pydict()
    )
    assert (
        result["range"] == sorted(set(result["range"])) and result["range"][-1] < ranges
    )
    assert all(result["keys"]) and set(result["block"]) == {5}
    assert sum(map(len, result["keys"])) == 4 * len(build_shingles(texts[1], 3))


@pytest.mark.parametrize("max_task_links", [60, 1000])
def test_components_are_independent_of_max_task_links(spark, max_task_links):
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(500), 2)) for _ in range(400)]
    actual = find_connected_components(
        table(spark, "left_id long, right_id long", edges), max_task_links
    ).collect()
    expected = components_of(500, edges)
    assert sorted(node for node, _ in actual) == sorted(
        {endpoint for edge in edges for endpoint in edge}
    )
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        {expected[node] for node, _ in actual}
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(1, 100_000)
    tokens = [f"w{i}" for i in range(14)]
    rows = [
        ("b", long_text),
        ("a", f"{long_text} more"),
        ("c", f"{long_text[:100_000]} {prose(2, 80_000)}"),
    ]
    # A Jaccard similarity of 8/10 exactly meets the threshold; 7/9 falls below it.
    rows += [("d", " ".join(tokens)), ("e", " ".join(tokens[:12]))]
    rows += [("f", " ".join(tokens[:0:-1])), ("g", " ".join(tokens[:2:-1]))]
    rows += [
        ("h", "twice"),
        ("h", "twice"),
        ("i", None),
        ("j", None),
        ("k", ""),
        (None, "twice"),
    ]
    docs = table(spark, "doc_id string, text string", rows).selectExpr(
        "7 AS component_id", "*"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or "?" for row in deduped_df.collect()) == list(
        "?acdfghijk"
    )


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [(1, None, "a"), (1, "alpha", "b"), (1, "omega", "c"), (1, "omega", "d")]
    rows += [(2, "alpha", "e"), (3, "omega", "f")]

    def deduplicate(rows):
        docs = table(spark, "doc_id long, text string, lot string", rows)
        wide_df = docs.selectExpr("*", "map(1, 2) AS rank", "3 AS `a.b`")
        return sorted(drop_near_duplicates(wide_df).collect())

    result = deduplicate(rows)
    assert [row[:2] for row in result] == [(1, "omega"), (2, "alpha")]
    assert all(row[:3] in rows and row[3:] == ({1: 2}, 3) for row in result)
    assert deduplicate(rows[::-1]) == result


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_tables_and_empty_texts(spark, texts):
    expected = [(doc_id, 0, doc_id, doc_id) for doc_id in range(len(texts))]
    assert (
        sorted(JaccardJoin(make_documents(spark, texts)).components().collect())
        == expected
    )

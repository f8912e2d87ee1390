import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from paytally.llm.metric_tree import LEAF, MetricTree, bulk_load
from paytally.llm.search import build_index, quantize, top_k
from tests.llm.corpus import table
from tests.support import get_physical_plan


def build_metric_tree(vectors, page_size):
    entries = bulk_load(vectors, page_size)
    row_ids = entries["row"].to_numpy()
    assert np.bincount(entries["page"]).max() <= page_size
    assert sorted(row_ids[entries["child"].to_numpy() == LEAF]) == list(
        range(len(vectors))
    )
    return MetricTree(entries, vectors[row_ids], row_ids), row_ids


def brute_force_knn(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), id_)
            for id_, v in rows
            if id_ != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, id_, -score) for rank, (score, id_) in ranked]
    return sorted(results)


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 80), st.integers(1, 3)),
        elements=st.integers(-4, 4),
    ),
    st.integers(2, 6),
    st.integers(1, 8),
)
def test_tree_search_matches_brute_force_with_ties(vectors, page_size, k):
    tree, row_ids = build_metric_tree(vectors, page_size)
    for query_id in range(0, len(vectors), 9):
        order = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        assert (
            row_ids[tree.search(vectors[query_id], k, query_id)[0]].tolist()
            == order[order != query_id][:k].tolist()
        )


def test_distance_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + rng.normal(
        0, 0.02, (4000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree, row_ids = build_metric_tree(vectors, 16)
    for query in vectors[::100]:
        assert set(row_ids[tree.search(query, 10)[0]]) == set(
            np.argsort(-(vectors @ query))[:10]
        )
    assert tree.products_computed < 0.25 * 40 * len(vectors)


def test_top_k_is_exact_across_multiple_trees_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (id_, rng.integers(-9, 9, 4).tolist() if id_ % 3 else [5] * 4)
        for id_ in range(300)
    ]
    rows += [(300, []), (301, [9, 9]), (302, [1] * 7)]
    edge_cases = [rows[5], (None, [99] * 4), (400, None), (401, [99, None, 99, 99])]
    vectors = table(spark, "vec_id long, embedding array<int>", rows + edge_cases)
    vectors = vectors.selectExpr("*", "1 AS tree", "2 AS score", "3 AS id")
    index = build_index(vectors, tree_rows=70, page_size=4)
    assert max(index.groupBy("tree").count().toPandas()["count"]) < 140

    result_df = top_k(
        index, vectors.filter("vec_id % 5 = 0 OR vec_id > 300"), 7, block_rows=30
    )
    assert "Join" not in get_physical_plan(result_df)
    queries = [row for row in rows if row[0] % 5 == 0 or row[0] > 300]
    assert sorted(result_df.collect()) == brute_force_knn(rows, queries, 7)


def test_handles_fewer_than_k_candidates_and_empty_tables(spark):
    rows = [
        ("a", [0.5, 1.0]),
        ("b", [-2.0, 0.25]),
        ("c", [math.nan, 1.0]),
        ("d", [-math.inf, 1.0]),
    ]
    vectors = table(spark, "vec_id string, embedding array<float>", rows)
    index = build_index(vectors)
    empty_df = vectors.limit(0)
    assert sorted(top_k(index, vectors).collect()) == [
        ("a", 1, "b", -0.75),
        ("b", 1, "a", -0.75),
    ]
    assert (
        top_k(index, empty_df).collect()
        == top_k(build_index(empty_df), vectors).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([math.nan],),
        ([1.0, None],),
        ([math.inf],),
        (None,),
        ([],),
    ]
    quantized_df = table(spark, "embedding array<float>", rows).select(
        quantize("embedding")
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_score_overflow_raises(spark):
    vectors = table(
        spark, "vec_id long, embedding array<long>", [(1, [2**40]), (2, [2**40])]
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k(build_index(vectors), vectors).collect()

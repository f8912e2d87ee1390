"""Test distributed row numbers, running totals, medians and connected components against Python."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from paytally.functions.money import MONEY
from paytally.operators.graph import connected_components
from paytally.operators.ordering import (
    compute_lower_median,
    add_row_numbers,
    running_total,
)
from paytally.session import settings
from tests.support import create_df, values

EDGE_SCHEMA = {"node": "string", "neighbour": "string"}


@pytest.fixture
def many_tasks(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.mark.parametrize("size", [0, 2, 500])
def test_rows_are_numbered_in_code_point_order(spark, many_tasks, size):
    rng = random.Random(size)
    codes = [rng.choice("aB 😀Ｚ") + str(i) for i in range(size)]
    df = create_df(spark, {"code": "string"}, *zip(codes))
    actual = values(add_row_numbers(df, "number", "code"), "number", "code")
    assert actual == list(enumerate(sorted(codes), start=1))


@pytest.mark.parametrize(
    "ids",
    [[], [-(2**63), *range(-50, 300), *range(2**63 - 200, 2**63)]],
    ids=["none", "clustered"],
)
def test_running_totals_are_exact(spark, many_tasks, ids):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**17), 10**17)) / 100 for _ in ids]
    df = create_df(
        spark, {"id": "bigint", "amount": MONEY}, *zip(ids, amounts)
    ).repartition(3)
    result_df = running_total(df, "total", F.col("amount"), "id", "decimal(28,2)")
    assert values(result_df, "id", "total") == list(zip(ids, accumulate(amounts)))


def test_running_total_avoids_partition_skew_with_clustered_ids(spark, many_tasks):
    ids_df = spark.range(13_000).union(spark.range(10**15, 10**15 + 1))
    result_df = running_total(ids_df, "total", F.lit(1), "id", "bigint")
    counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("total").alias("rows")
    )
    assert max(values(counts_df, "rows")) < 5_000


def test_medians_are_exact(spark, many_tasks):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "ties": [7] * 500 + [9] * 500,
        "beyond the sketch": [rng.randrange(10**9) for _ in range(120_000)],
        "beyond doubles": [10**16 - Decimal(cents) / 100 for cents in range(1, 9)],
    }
    rows = ((name, amount) for name, amounts in groups.items() for amount in amounts)
    df = create_df(spark, {"name": "string", "amount": MONEY}, *rows).repartition(6)
    assert dict(values(compute_lower_median(df, "name", "amount"))) == {
        name: statistics.median_low(amounts) for name, amounts in groups.items()
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [f"chain {i:04}" for i in range(1500)]
    leaves = [f"ray {i}" for i in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "sun") for leaf in leaves),
        *[("a", "b"), ("b", "c"), ("c", "a"), ("b", "a")],
        *[("alone", "alone"), ("dangling", None)],
    ]
    components = {}
    for node, component in connected_components(
        create_df(spark, EDGE_SCHEMA, *edges)
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        ["a", "b", "c"],
        chain,
        sorted([*leaves, "sun"]),
    ]


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, EDGE_SCHEMA)).collect() == []

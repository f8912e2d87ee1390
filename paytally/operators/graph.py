"""Connected components, by random contraction.

In every pass each node merges into a nearby node of low hash, which removes a constant share of the
nodes on average, whatever the shape of the graph. A chain of any length is thus done after
logarithmically many passes over ever fewer edges (after Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.joins import skew_join
from paytally.sources.scratch import materialize


def connected_components(
    edges: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    finish_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` that has an edge with a ``component``, which is one of its nodes.

    ``edges`` has the columns ``node`` and ``neighbour``. Direction doesn't matter, and edges from a
    node to itself are ignored. Once no more than ``finish_edges`` are left, ``finish`` labels their
    nodes in place of the last passes, which cost several jobs each however small they are.
    """
    edges = _deduplicate_edges(edges)
    merges: list[DataFrame] = []
    while edges.count() > finish_edges:
        merge = _choose_merges(edges, seed=len(merges))
        merges.append(merge)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "node", merge), "neighbour", merge)
        )

    # Going backwards, each join is only as large as the pass it belongs to.
    labels = (finish(edges) if finish else edges).toDF("source", "target")
    for merge in reversed(merges):
        labels = _relabel_nodes(merge, "target", labels)
    return labels.selectExpr("source AS node", "target AS component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ends = ("least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour")
    return materialize(edges.filter("node <> neighbour").selectExpr(*ends).distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Each ``source`` node's ``target``: its lowest neighbour by hash, or that one's, if lower.

    Looking two steps ahead makes a hub and all its leaves agree in a single pass.
    """
    ends = ("node", "neighbour")
    both_ways = F.array(
        *(
            F.struct(F.col(a).alias("source"), F.col(b).alias("via"))
            for a, b in (ends, ends[::-1])
        )
    )
    offer = F.struct(F.xxhash64(F.lit(seed), "via").alias("lot"), "via")
    lowest = (
        edges.select(F.inline(both_ways))
        .groupBy("source")
        .agg(F.min(offer).alias("near"))
    )
    onward = lowest.selectExpr("source AS via", "near AS far")
    reach = skew_join(lowest.select("source", "near", "near.via"), onward, ["via"])
    return materialize(
        reach.select("source", F.least("near", "far")["via"].alias("target"))
    )


def _relabel_nodes(rows: DataFrame, column: str, merge: DataFrame) -> DataFrame:
    """Replace the nodes in a column by those they were merged into."""
    moves = merge.selectExpr(f"source AS {column}", "target AS merged")
    moved = skew_join(rows, moves, [column], "left")
    return moved.withColumn(column, F.coalesce("merged", column)).drop("merged")

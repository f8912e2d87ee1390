"""Exact top-k inner product search over a forest of M-trees.

Rows are hash-partitioned into trees of bounded size, so the load stays balanced even if one vector
accounts for a third of the table. Queries are sent to the trees in bounded blocks. Nothing is
broadcast or collected, and each tree emits at most ``k`` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paytally.llm.arrays import lengths_to_parent_indices
from paytally.llm.batches import sql_type
from paytally.llm.metric_tree import MetricTree, bulk_load
from paytally.sources.scratch import materialize

TREE_ROWS = 8192
PAGE_SIZE = 32
QUERY_BLOCK_ROWS = 8192


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)`` so scores are exact on any hardware.

    Returns null for a vector with a null or non-finite component.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite(vector), scaled)


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_rows: int = TREE_ROWS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build the M-trees and return their page entries as a table to save and search later.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Duplicate
    rows are indexed once. Integer vectors are cast to longs and all others to doubles.
    """
    if page_size < 2:
        raise ValueError("a page holds at least two entries")
    valid_df = _filter_valid_vectors(df, id_column, vector_column)

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        entries = bulk_load(_to_matrix(block["vector"]), page_size)
        source_rows = block.take(entries["row"])
        entries = entries.drop_columns("row")
        names = source_rows.column_names + entries.column_names
        return pa.table(source_rows.columns + entries.columns, names)

    bucketed_df = (
        valid_df.withColumn("tree", _assign_buckets(valid_df, tree_rows)[0])
        .repartition("tree")
        .distinct()
    )
    schema = f"{bucketed_df.schema.toDDL()}, page long, child long, radius double, parent_distance double"
    return materialize(bucketed_df.groupBy("tree").applyInArrow(build_tree, schema))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, id and ``score``.

    Ties are broken by ascending id, and ``exclude_self`` skips matches with the query's own id. A
    query returns fewer than ``k`` rows only if the index has too few, so an empty index returns
    none. Invalid queries are dropped by the same rules as index rows, and queries with the same id
    share one ranking. The shorter of two vectors is zero-padded. The search fails if integer
    vectors are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column).distinct()
    )
    block_id, num_blocks = _assign_buckets(valid_queries, block_rows)
    max_tree_id = index.agg(F.max("tree")).first()[0] or 0

    def explode_ids(max_id: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_id).cast("long")))

    def search(entries: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tree(entries.sort_by("page"), batch, k, exclude_self)

    is_integral = (
        sql_type(index, "vector")
        == sql_type(valid_queries, "vector")
        == "array<bigint>"
    )
    schema = f"query_id {sql_type(valid_queries, 'id')}, id {sql_type(index, 'id')}"
    trees = index.withColumn("block", explode_ids(num_blocks - 1)).groupBy(
        "tree", "block"
    )
    batches = valid_queries.withColumns(
        {"block": block_id, "tree": explode_ids(max_tree_id)}
    ).groupBy("tree", "block")
    schema += ", score long" if is_integral else ", score double"
    candidates = trees.cogroup(batches).applyInArrow(search, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
    return ranked.withColumnRenamed("id", id_column)


def _search_tree(
    entries: pa.Table, batch: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not (entries.num_rows and batch.num_rows):
        return pa.table({})
    vectors = _to_matrix(entries["vector"])
    queries = _to_matrix(batch["vector"], vectors.shape[1])[:, : vectors.shape[1]]
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in (vectors, queries)
    )
    if np.result_type(vectors, queries) == np.int64 and score_bound >= 2**63:
        raise OverflowError("inner products of these vectors may not fit into 64 bits")

    ids = entries["id"].unique().sort()
    tree = MetricTree(entries, vectors, pc.index_in(entries["id"], ids).to_numpy())
    excluded_ranks = np.full(len(queries), -1)
    if exclude_self:
        excluded_ranks = pc.index_in(batch["id"], ids).fill_null(-1).to_numpy()
    top_indices, scores = zip(
        *(tree.search(query, k, rank) for query, rank in zip(queries, excluded_ranks))
    )
    return pa.table(
        {
            "query_id": batch["id"].take(
                lengths_to_parent_indices([len(indices) for indices in top_indices])
            ),
            "id": entries["id"].take(np.concatenate(top_indices)),
            "score": np.concatenate(scores),
        }
    )


def _is_finite(vector: Column | str) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    vector = F.col("vector").cast("array<long>" if is_integral else "array<double>")
    return vectors_df.filter(F.isnotnull("id") & _is_finite("vector")).withColumn(
        "vector", vector
    )


def _assign_buckets(df: DataFrame, bucket_size: int) -> tuple[Column, int]:
    """Return a hash bucket id column and the bucket count, for about ``bucket_size`` rows each."""
    num_buckets = max(math.ceil(df.count() / bucket_size), 1)
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_buckets)), num_buckets


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix

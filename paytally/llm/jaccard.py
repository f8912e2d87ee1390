"""Jaccard similarity join of word n-gram sets by vertical partitioning (after Rong et al., 2017).

N-grams are globally ordered by their 64-bit hashes. The hash space is partitioned into fragments,
and every set into one segment per fragment. A pair's overlap is counted in each fragment
separately, and the partial overlaps are summed. Nothing is sampled or estimated.

Lossless filters prune the candidate pairs, and no step processes a whole duplicate group at once:

1. Identical sets are deduplicated, with the smallest id as their *representative*.
2. N-gram frequencies are counted per hash range. A set with too many n-grams unique to it cannot
   have a link and is pruned, which removes most sets.
3. Prefix filtering: linked sets share one of their rarest n-grams. The most typical set containing
   that n-gram is their *leader*, and the others are its *followers*.
4. Each set is first compared only with its leaders. This resolves a group of near-duplicates in
   linear time, regardless of its size.
5. Sets still outside a leader's component are compared with its other followers in tiles of bounded
   size, where signatures prune nearly all unlinked pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paytally.llm.batches import annotate, sql_type, unused_name
from paytally.llm.components import find_connected_components
from paytally.llm.shingles import PROFILE_SCHEMA, ShingleConfig, answer
from paytally.operators.joins import skew_join
from paytally.session import settings, get_shuffle_partitions
from paytally.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
FRAGMENTS = 8
BLOCK_BYTES = 8 * 2**20
# Cap on tasks, unless the session sets more shuffle partitions. Above it, tasks get several blocks.
MAX_TASKS = 100_000
TILE_DOCUMENTS = 1024
# Top candidates to verify first per set and tile. The rest are tried only if still unconnected.
INITIAL_CANDIDATES = 4


class JaccardJoin:
    """Self-join that finds links: document pairs with a Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's set contains the
    distinct ``n``-word shingles of its full text, or a single shingle if it has fewer words. A null
    or blank text has an empty set, which matches nothing, not even another empty set.

    Rows with a null id are ignored. Rows with the same id count as one document, using the greatest
    text. Other columns are ignored, and empty input gives empty results. The constructor eagerly
    reads the documents and materializes their profiles in the shared scratch directory.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        id_column: str = "doc_id",
        text_column: str = "text",
        fragments: int = FRAGMENTS,
        block_bytes: int = BLOCK_BYTES,
        tile_documents: int = TILE_DOCUMENTS,
    ) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._shingling = ShingleConfig(
            n, Fraction(threshold).limit_denominator(), fragments
        )
        self._id_column = id_column
        self._tile_documents = tile_documents
        texts = docs.select(id_column, F.col(text_column).cast("string")).toDF(
            "id", "text"
        )
        self._profiles = _compute_ngram_frequencies(
            texts.dropna(subset="id"), self._shingling, block_bytes
        )
        self._linkable = self._profiles.filter(F.isnotnull("private"))
        self._members = _members(self._profiles)
        self._followers = self._find_followers()

    def members(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and the ``representative_id`` of its set."""
        return self._members.toDF(self._id_column, "n_shingles", "representative_id")

    def pairs(self) -> DataFrame:
        """Return linked representatives: ``left_id`` < ``right_id``, ``overlap``, ``similarity``.

        Near-duplicates have quadratically many links. :meth:`components` skips most of them.
        """
        empty_components = self._members.selectExpr(
            "id AS node", "id AS component"
        ).limit(0)
        pairs = self._leader_pairs().union(
            self._open_pairs(empty_components, None).drop("more")
        )
        return self._links(pairs.distinct())

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with ``n_links``, the number of other documents linked to each.

        Exact duplicates are counted by weighting the :meth:`pairs` of their representative.
        """
        group_sizes = materialize(self._members.groupBy("representative").count())
        symmetric_expr = (
            "stack(2, left_id, right_id, right_id, left_id) AS (own, representative)"
        )
        neighbours = skew_join(
            self.pairs().selectExpr(symmetric_expr), group_sizes, ["representative"]
        )
        weights = group_sizes.union(neighbours.select("own", "count"))
        totals = weights.groupBy("representative").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        with_counts = skew_join(self._members, totals, ["representative"])
        result = with_counts.select("id", "size", "n_links", "representative")
        return result.toDF(
            self._id_column, "n_shingles", "n_links", "representative_id"
        )

    def components(self) -> DataFrame:
        """Return :meth:`members` with ``component_id``, the smallest id in each component.

        A document without links gets its own id.
        """
        components = find_connected_components(self._links(self._leader_pairs()))
        # Pass one connects near-duplicates that do not match their leader, so pass two skips them.
        for partners in (INITIAL_CANDIDATES, None):
            pairs = self._open_pairs(components, partners)
            if not pairs.isEmpty() and not (links := self._links(pairs)).isEmpty():
                components = find_connected_components(
                    links.select("left_id", "right_id").union(components)
                )
            if pairs.filter("more").isEmpty():
                break

        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = skew_join(components, min_ids, ["component"]).select(
            "node", "smallest"
        )
        labels = labels.withColumnRenamed("node", "representative")
        labelled = skew_join(self._members, labels, ["representative"], "left")
        component = F.coalesce("smallest", "representative")
        result = labelled.select("id", "size", component, "representative")
        return result.toDF(
            self._id_column, "n_shingles", "component_id", "representative_id"
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        endpoints = pairs.selectExpr(
            "left_id", "right_id", "explode(array(left_id, right_id)) AS id"
        )
        segments = skew_join(
            endpoints, self._linkable.select("id", "size", "segments"), ["id"]
        ).select(
            "left_id",
            "right_id",
            "size",
            F.posexplode("segments").alias("fragment", "segment"),
        )
        segment_pair = F.collect_list("segment")
        partial_overlaps = segments.groupBy("fragment", "left_id", "right_id").agg(
            F.size(F.array_intersect(segment_pair[0], segment_pair[1])).alias(
                "overlap"
            ),
            F.sum("size").alias("sizes"),
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        return materialize(
            partial_overlaps.groupBy("left_id", "right_id", "sizes")
            .agg(F.sum("overlap").alias("overlap"))
            .filter(self._shingling.reaches(overlap, size_sum))
            .withColumn("similarity", overlap / (size_sum - overlap))
            .drop("sizes")
        )

    def _find_followers(self) -> DataFrame:
        """Find each set's leaders. For any linked pair, one leads the other or they share one."""
        representative = F.min(F.struct("id", "size", "typicality", "prefix")).alias(
            "first"
        )
        sets = self._linkable.groupBy("digest").agg(representative).select("first.*")
        postings = sets.select(
            "id", "size", "typicality", F.explode("prefix").alias("ngram")
        )
        leaders = (
            postings.groupBy("ngram")
            .agg(
                F.max(F.struct("typicality", "id", "size")).alias("top"),
                F.count("*").alias("sets"),
            )
            .filter("sets > 1")
            .selectExpr("ngram", "top.id AS leader", "top.size AS leader_size")
        )
        with_leaders = skew_join(postings.drop("typicality"), leaders, ["ngram"])
        followers = with_leaders.filter("id <> leader")
        return materialize(followers.drop("ngram").distinct())

    def _leader_pairs(self) -> DataFrame:
        max_overlap = F.least("size", "leader_size")
        size_sum = F.expr("size + leader_size")
        length_filter = self._shingling.reaches(max_overlap, size_sum)
        return self._followers.filter(length_filter).select(
            *_order_pair("leader", "id")
        )

    def _open_pairs(self, components: DataFrame, partners: int | None) -> DataFrame:
        """Return candidate pairs that share a leader but belong to different components.

        At least one set in such a pair is ``loose``, meaning outside the leader's component. Each
        tile therefore has a block of loose followers as its probe side and a block of all followers
        as its build side. ``more`` flags sets with candidates beyond the ``partners`` limit.
        """
        followers = _assign_component(
            self._followers.drop("leader_size"), "id", components, "component"
        )
        followers = _assign_component(followers, "leader", components, "home")
        followers = materialize(
            followers.withColumn("loose", F.expr("component <> home")).drop("home")
        )

        def count_blocks(n_docs: Column) -> Column:
            return F.ceil(n_docs / self._tile_documents)

        grids = (
            followers.groupBy("leader")
            .agg(F.count("*").alias("all"), F.count_if("loose").alias("asking"))
            .filter("all > 1 AND asking > 0")
            .select(
                "leader",
                count_blocks(F.col("asking")).alias("rows"),
                count_blocks(F.col("all")).alias("columns"),
            )
        )

        def assign_tiles(
            hashed_axis: str, replicated_axis: str, is_probe: bool
        ) -> Column:
            def make_tile_struct(index: Column) -> Column:
                coords = {
                    hashed_axis: F.pmod(F.xxhash64("id"), F.col(hashed_axis)),
                    replicated_axis: index,
                }
                return F.struct(
                    coords["rows"].alias("row"),
                    coords["columns"].alias("column"),
                    F.lit(is_probe).alias("asks"),
                )

            return F.transform(
                F.sequence(F.lit(0).cast("long"), F.col(replicated_axis) - 1),
                make_tile_struct,
            )

        build_tiles = assign_tiles("columns", "rows", False)
        probe_tiles = assign_tiles("rows", "columns", True)
        assignments = F.when(
            F.col("loose"), F.concat(build_tiles, probe_tiles)
        ).otherwise(build_tiles)
        member = F.struct(
            "id", "size", "private", "signature", "component", "loose", "asks"
        )
        signatures = self._linkable.select("id", "private", "signature")
        tiles = (
            skew_join(skew_join(followers, grids, ["leader"]), signatures, ["id"])
            .select("*", F.inline(assignments))
            .groupBy("leader", "row", "column")
            .agg(F.sort_array(F.collect_list(member)).alias("tile"))
            .select("tile")
        )
        config = self._shingling
        id_type = sql_type(followers, "id")

        def find_candidates(column: pa.Array) -> list[list]:
            return [[config.candidates(tile.as_py(), partners) for tile in column]]

        pair_type = f"struct<one: {id_type}, other: {id_type}, more: boolean>"
        candidates = annotate(
            tiles, ["tile"], find_candidates, f"tile array<{pair_type}>"
        ).select(F.inline("tile"))
        return materialize(
            candidates.groupBy(*_order_pair("one", "other")).agg(
                F.max("more").alias("more")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, unchanged.

    Documents without words and rows with a null id are all kept. Rows sharing an id are
    deduplicated to the one with the greatest text, which is the text used in the join. Ties are
    broken by a hash of the whole row, so the result is deterministic across task retries.
    """
    join = JaccardJoin(
        docs.select(id_column, text_column).toDF("doc_id", "text"), n, threshold
    )
    duplicates = join.components().filter("doc_id <> component_id")
    duplicate_ids = duplicates.select(F.col("doc_id").alias(id_column))
    retained = docs.filter(F.isnotnull(id_column)).join(
        materialize(duplicate_ids), id_column, "left_anti"
    )
    hash_col = unused_name(docs, "lot")
    rank_col = unused_name(docs, "rank")
    window = Window.partitionBy(id_column).orderBy(
        F.col(text_column).cast("string").desc(), hash_col
    )
    hashed = retained.withColumn(hash_col, F.xxhash64(F.struct("*").cast("string")))
    deduplicated = hashed.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return docs.filter(F.isnull(id_column)).unionByName(
        deduplicated.drop(hash_col, rank_col)
    )


def _compute_ngram_frequencies(
    texts: DataFrame, config: ShingleConfig, block_bytes: int
) -> DataFrame:
    """Aggregate n-gram frequencies by hash range and use them to build the document profiles.

    Documents are hash-partitioned into blocks by id, and each block pre-aggregates its counts. This
    avoids skew: duplicates spread evenly, and even the most common n-gram sends only one entry per
    block to its range.
    """
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text")) + F.count("*")).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    n_partitions = min(
        n_blocks, max(MAX_TASKS, get_shuffle_partitions(texts.sparkSession))
    )
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    partitioned = texts.withColumn("block", block_id).repartition(n_partitions, "block")
    partial_counts = partitioned.groupBy("block").applyInArrow(
        lambda block: config.tally(block, n_blocks),
        "range long, block long, keys binary, counts binary",
    )
    by_range = partial_counts.repartition(n_partitions, "range").groupBy("range")
    frequency_levels = by_range.applyInArrow(
        answer, "range long, block long, levels binary"
    )
    profiles = (
        partitioned.groupBy("block")
        .cogroup(frequency_levels.groupBy("block"))
        .applyInArrow(
            lambda block, block_levels: config.profiles(block, block_levels),
            from_arrow_schema(PROFILE_SCHEMA).add("id", texts.schema["id"].dataType),
        )
    )
    # Clean up these shuffle files: they are by far the join's largest and are never read again.
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with settings(texts.sparkSession, cleanup_conf):
        return materialize(profiles)


def _members(profiles: DataFrame) -> DataFrame:
    sets = profiles.select("id", "size", "digest")
    representatives = sets.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    members = skew_join(sets, representatives.filter("copies > 1"), ["digest"], "left")
    return members.select(
        "id", "size", F.coalesce("first", "id").alias("representative")
    )


def _order_pair(*id_cols: str) -> tuple[Column, Column]:
    return F.least(*id_cols).alias("left_id"), F.greatest(*id_cols).alias("right_id")


def _assign_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's component as ``output_col``, defaulting to the node itself if unlinked."""
    joined = skew_join(df, components.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))

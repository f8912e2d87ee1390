"""Connected components of the document similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytally.operators.graph import connected_components
from paytally.sources.scratch import materialize

# Distributed graph contraction runs until the remaining edges fit in a single task.
MAX_TASK_LINKS = 250_000


def find_connected_components(
    links: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return the ``component`` of each ``node`` that appears as a ``left_id`` or ``right_id``."""

    def label_in_single_task(edges: DataFrame) -> DataFrame:
        return edges.coalesce(1).mapInArrow(_label_components, edges.schema)

    edges = links.selectExpr("left_id AS node", "right_id AS neighbour")
    return materialize(
        connected_components(edges, label_in_single_task, max_task_links)
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components with a vectorised union-find.

    Attach each root to its lowest neighbour and compress paths until no edge connects two trees.
    """
    if not (edge_batches := list(batches)):
        return
    encoded = pa.concat_arrays(
        [batch[side] for side in (0, 1) for batch in edge_batches]
    ).dictionary_encode()
    edges = encoded.indices.to_numpy().reshape(2, -1)
    roots = np.arange(len(encoded.dictionary))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        [encoded.dictionary, encoded.dictionary.take(roots)],
        edge_batches[0].schema.names,
    )

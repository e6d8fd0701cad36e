"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

An edge is a pair of node ids with `high` > `low`. Both steps preserve connectivity while redirecting edges to
lower ids, and neither increases the edge count. A path of n nodes takes about log n iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.lookup import lookup_join
from postings_mart.sources.scratch import materialize

BATCHES_PER_CHUNK = 100


def _compress_links_in_chunks(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum id reachable within its bounded chunk of edges, to reduce iterations."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)):
            node_ids, endpoints = np.unique(
                np.concatenate([chunk["high"], chunk["low"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, len(chunk))
            root = np.arange(len(node_ids))
            while not np.array_equal(*root[endpoints]):
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            is_non_root = node_ids != node_ids[root]
            yield pa.record_batch(
                {"high": node_ids[is_non_root], "low": node_ids[root][is_non_root]}
            )

    return edges.mapInArrow(compress_partition, "high bigint, low bigint")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], spread_by=["high"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], spread_by=["low"])
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the minimum id in its component."""
    edges = materialize(
        _compress_links_in_chunks(
            edges.select("high", "low").filter("high != low").distinct()
        )
    )
    while not _has_converged(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges).distinct())
    return edges

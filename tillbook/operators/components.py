"""Connected components of a graph with 64-bit node ids, computed by repeated contraction.

Each task finds the local components of its edge partition. These become the nodes of a smaller graph, which is
contracted recursively until no edges remain. Each group is represented by its lowest-hash member, and the hash is
reseeded at every level, so the expected depth is logarithmic even for a path graph (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in the ``(source, target)`` edges, ignoring self-loops.

    The component id is the id of one of its nodes, not necessarily the smallest.
    """
    return _contract_graph(edges, edges_per_task, level=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    edges = materialize(edges.filter("source != target").select(*endpoints).distinct())
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    if num_partitions == 1:
        # Roots are only final once a single task has seen all edges. Coalescing achieves that without a shuffle.
        return materialize(_find_local_components(edges.coalesce(1), level)).toDF(
            "node", "component"
        )

    # Range partitioning on both endpoints splits up a high-degree node's edges, unlike hash partitioning on one.
    roots = materialize(
        _find_local_components(
            edges.repartitionByRange(num_partitions, "source", "target"), level
        )
    )
    groups = materialize(
        roots.groupBy("node").agg(
            min_by("root", _priority("root", level)).alias("group")
        )
    )
    contracted_edges = lookup_join(roots, groups.toDF("node", "source"), "node")
    contracted_edges = lookup_join(
        contracted_edges, groups.toDF("root", "target"), "root", keys_from=roots
    )
    components = _contract_graph(contracted_edges, edges_per_task, level + 1).toDF(
        "group", "component"
    )
    return materialize(
        lookup_join(groups, components, "group").select(
            "node", coalesce("component", "group").alias("component")
        )
    )


def _priority(node_col: str, level: int) -> Column:
    return xxhash64(lit(level), node_col)


def _find_local_components(edges: DataFrame, level: int) -> DataFrame:
    """Return ``(node, root)`` per partition, where the root is the lowest-hash node reachable in that partition."""

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        src, dst, *priorities = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_seen, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate(priorities)[first_seen], kind="stable"
        )
        nodes = nodes[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while not np.array_equal(parent[endpoints[0]], parent[endpoints[1]]):
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    edges_with_priority = edges.select(
        "source", "target", _priority("source", level), _priority("target", level)
    )
    return edges_with_priority.mapInArrow(find_roots, "node bigint, root bigint")

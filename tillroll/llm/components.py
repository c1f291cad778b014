"""Distributed connected components using per-partition union-find and graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from tillroll.llm.hashing import mix64
from tillroll.operators.joins import lookup_join
from tillroll.sources.workspace import Materializer

EDGES_PER_TASK = 500_000


def union_find(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(a[i], b[i])``.

    Nodes are numbered ``0 .. num_nodes - 1``.
    """
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an edge list with endpoint columns ``a`` and ``b``.

    Returns ``node`` and ``component_id``, the smallest node in its component.

    Edges are partitioned evenly regardless of their endpoints, so high-degree nodes cause no skew.
    Each task reduces its partition to a spanning forest, and every node is merged into the first of
    its roots under a random ordering. This shrinks the graph by a constant factor in expectation
    (Bögeholz, Brand and Todor, 2020) and repeats until the remaining edges fit in one task.
    """
    labels = _contract_graph(
        materialize(edges.select("a", "b")), materialize, edges_per_task, seed=0
    )
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    return materialize(
        lookup_join(labels, component_ids, ["root"], "inner").select(
            "node", "component_id"
        )
    )


def _contract_graph(
    edges: DataFrame, materialize: Materializer, edges_per_task: int, seed: int
) -> DataFrame:
    """Recursively contract the graph, labelling each node with its component's ``root``."""
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.repartition(num_partitions)
    forests = materialize(
        partitioned.mapInArrow(
            partial(_build_spanning_forest, seed), "node long, root long, rank long"
        )
    )
    if num_partitions == 1:
        return forests.drop("rank")

    leaders = materialize(
        forests.groupBy("node").agg(min_by("root", "rank").alias("leader"))
    )
    contracted_edges = (
        forests.join(leaders.toDF("node", "a"), "node")
        .join(leaders.toDF("root", "b"), "root")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    leader_roots = _contract_graph(
        materialize(contracted_edges), materialize, edges_per_task, seed + 1
    ).toDF("leader", "root")
    root = coalesce("root", "leader").alias("root")
    return materialize(
        leaders.join(leader_roots, "leader", "left").select("node", root)
    )


def _build_spanning_forest(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        hashes = mix64(endpoints, seed).view(np.int64)
        ranks, first_index, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        roots = union_find(len(ranks), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )

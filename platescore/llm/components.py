"""Connected components of an edge list, for graphs of any size and diameter."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from platescore.llm.skew import salted_join
from platescore.llm.tasks import Batches, map_partitions
from platescore.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest id in its component. Root nodes are omitted.

    ``edge_list`` has two id columns and should be materialized. Each iteration contracts the edges within each
    partition, then hooks and shortcuts across partitions with joins, until the graph is a star forest.
    """
    edges = _orient_edges(edge_list)
    while True:
        num_partitions = math.ceil(edges.count() / edges_per_task) or 1
        edges = materialize(
            map_partitions(
                edges.repartition(num_partitions),
                _contract_partition,
                "node bigint, parent bigint",
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = materialize(_hook_and_shortcut(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where(col("one") != col("other"))
    return pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )


def _contract_partition(batches: Batches) -> Batches:
    """Replace a partition's edges with one edge from each non-root node to the smallest id in its local component."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    ids, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(ids))
    yield pa.record_batch({"node": ids[has_parent], "parent": ids[root[has_parent]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents and every parent is a root."""
    endpoints = edges.select("node", lit(1), lit(0)).union(
        edges.select("parent", lit(0), lit(1))
    )
    counts = (
        endpoints.toDF("id", "parents", "is_parent")
        .groupBy("id")
        .agg(F.sum("parents") + F.max("is_parent"))
    )
    return counts.where(counts[1] > 1).isEmpty()


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Shortcut each edge to its parent's minimum parent, and hook a node's other parents to its minimum parent."""
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )
    with_min_parent = materialize(salted_join(edges, min_parents, "node", "parent"))
    with_grandparent = salted_join(
        with_min_parent,
        min_parents.toDF("parent", "grandparent"),
        "parent",
        "node",
        "left",
    )
    source = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("smallest")
    )
    return _orient_edges(
        with_grandparent.select(source, coalesce("grandparent", "parent"))
    ).distinct()

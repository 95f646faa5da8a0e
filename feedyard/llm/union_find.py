"""Connected components using distributed union-find.

Edges are hash-partitioned into groups of bounded size, and a single task runs union-find on each group.
When a node has different roots in different groups, edges are added between those roots. These edges form a smaller
graph, which is processed the same way until no conflicting roots remain.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.frames import CheckpointFn
from feedyard.operators.lookup import lookup_join
from feedyard.session import ship_package

LINKS_PER_TASK = 250_000

_EDGE_COLUMNS = ("node", "neighbour")


def union_find(
    links: DataFrame, checkpoint: CheckpointFn, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each node in ``links`` (non-null ``node`` and ``neighbour`` columns) with its ``component``.

    The label is one of the component's nodes. The result depends on the tables written by ``checkpoint``.
    """
    ship_package(links.sparkSession)
    node_type = links.schema["node"].dataType.simpleString()
    levels: list[DataFrame] = []
    while True:
        links = checkpoint(links.select(*_EDGE_COLUMNS).distinct())
        num_groups = max(math.ceil(links.count() / links_per_task), 1)
        # Choosing roots in hash order shrinks a long chain by a constant fraction at each level.
        ranked = links.select(
            "*",
            *[
                F.xxhash64(endpoint).alias(f"{endpoint}_rank")
                for endpoint in _EDGE_COLUMNS
            ],
        )
        bucketed = ranked.withColumn(
            "group", F.pmod(F.xxhash64(*_EDGE_COLUMNS), F.lit(num_groups))
        )
        roots = checkpoint(
            bucketed.groupBy("group").applyInArrow(
                _label_local_components, f"node {node_type}, component {node_type}"
            )
        )
        if num_groups == 1:
            return reduce(_propagate_labels, reversed(levels), roots)
        parents = checkpoint(
            roots.groupBy("node").agg(
                F.min_by("component", F.xxhash64("component")).alias("component")
            )
        )
        levels.append(parents)
        conflicts = lookup_join(roots, parents.toDF("node", "head"), ["node"]).where(
            F.col("component") != F.col("head")
        )
        links = conflicts.select("component", "head").toDF(*_EDGE_COLUMNS)


def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node, using root hooking and path compression."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _label_local_components(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([*links["node"].chunks, *links["neighbour"].chunks])
    order = np.argsort(np.concatenate([links["node_rank"], links["neighbour_rank"]]))
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[order] = encoded.indices
    roots = find_roots(*np.split(node_indices, 2), len(encoded.dictionary))
    return pa.table(
        {"node": encoded.dictionary, "component": encoded.dictionary.take(roots)}
    )


def _propagate_labels(later: DataFrame, heads: DataFrame) -> DataFrame:
    joined = lookup_join(heads, later.toDF("component", "final"), ["component"])
    return joined.select("node", F.coalesce("final", "component").alias("component"))

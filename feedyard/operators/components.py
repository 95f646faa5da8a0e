"""Connected components using randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is merged into its lowest-ranked neighbour and the graph is contracted to the
edges between the chosen nodes. Re-ranking with a new hash each iteration removes a constant fraction of the
nodes in any graph, so even a long chain needs only O(log n) iterations, each smaller than the last.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import lookup_join
from feedyard.session import materialize, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected ``edges`` (``node``, ``neighbour``) with its ``component``.

    The label is one of the component's nodes. Nodes that have only self-loops are excluded.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialize(_canonicalize_edges(edges), temp_dir)
        parent_maps: list[DataFrame] = []
        while not parent_maps or not edges.isEmpty():
            parent_maps.append(
                materialize(_choose_parents(edges, len(parent_maps)), temp_dir)
            )
            edges = materialize(
                _canonicalize_edges(_contract_edges(edges, parent_maps[-1])), temp_dir
            )
        return materialize(reduce(_propagate_labels, reversed(parent_maps)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loops = edges.where(F.col("node") != F.col("neighbour"))
    return non_loops.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    ).distinct()


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by node ID instead of by hash, which collapses star graphs immediately.
    """

    def rank_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("head"))

    min_endpoint = F.least(rank_key("node"), rank_key("neighbour")).alias("first_end")
    candidates = edges.select(
        min_endpoint, F.explode(F.array("node", "neighbour")).alias("member")
    )
    return candidates.groupBy(F.col("member").alias("node")).agg(
        F.min("first_end")["head"].alias("component")
    )


def _contract_edges(edges: DataFrame, heads: DataFrame) -> DataFrame:
    for column in ("node", "neighbour"):
        edges = (
            lookup_join(edges, heads.toDF(column, "_head"), [column], "inner")
            .drop(column)
            .withColumnRenamed("_head", column)
        )
    return edges


def _propagate_labels(later: DataFrame, heads: DataFrame) -> DataFrame:
    """Propagate the labels from ``later`` iterations to the nodes in ``heads``, one iteration's parent mapping."""
    joined = lookup_join(heads, later.toDF("component", "_final"), ["component"])
    return joined.select("node", F.coalesce("_final", "component").alias("component"))

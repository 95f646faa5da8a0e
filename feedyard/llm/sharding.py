"""Split rows into size-balanced shards that colocate similar rows, using a k-d tree over their metadata.

The tree is built level by level, and each leaf is a shard. A node is split along its widest dimension at the
byte-weighted median, or at the corresponding quantile if it has an odd number of leaves. All splits of a level are
computed together by iterative histogram refinement, which avoids sorting the rows and collects only one row per node.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from feedyard.llm.frames import (
    CheckpointFn,
    nest_columns,
    saved,
    saved_steps,
    unnest_columns,
    with_hash_rank,
)

HISTOGRAM_BINS = 2048

# A split may deviate from its target by this fraction of a leaf's weight, or by half a row if that is larger.
TOLERANCE = 0.001

# Each level's splits are broadcast. This limit keeps the broadcast below 32 MB.
MAX_SHARDS = 1 << 20

_MAX_COORDINATE = 1e300
_TIE_BITS, _COPY_BITS = 62, 20


@dataclass(frozen=True)
class ShardingSpec:
    """The columns that define each row's coordinates and weight in the k-d tree.

    The width of a numeric dimension is normalised by its range over the whole table, with null and NaN treated as 0.
    Other dimensions are hashed, so equal values are colocated and null is treated like any other value.
    Ties between rows at the same point are broken by a hash of ``identity``. A null or sub-1 ``size`` is treated as 1.
    """

    size: Column
    dimensions: Sequence[Column | str]
    identity: Sequence[Column | str]

    def locate(self, df: DataFrame) -> DataFrame:
        data_types = [field.dataType for field in df.select(*self.dimensions).schema]
        # Salt the low bits so that even duplicate rows can be split at any position.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << _COPY_BITS)
        )
        tiebreaker = F.shiftrightunsigned(
            F.xxhash64(*self.identity), 64 - _TIE_BITS
        ).bitwiseXOR(salt)
        point = F.array(*map(_to_coordinate, self.dimensions, data_types))
        return nest_columns(
            df,
            weight=F.greatest(self.size.cast("long"), F.lit(1)),
            point=point,
            tie=tiebreaker,
            shard=F.lit(0),
        )


def assign_shards(
    df: DataFrame,
    spec: ShardingSpec,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based position in the shuffled shard.

    Specify exactly one of ``shards`` (the shard count) and ``target_bytes`` (the size per shard).

    - Tied and duplicate rows are distributed across shards when needed for balance.
    - A row is never split, so shards may be empty if rows are few or very large. Empty input returns empty output.
    - Existing ``shard`` and ``slot`` columns are overwritten. All other columns are preserved.
    """
    points = saved(spec.locate(df))
    with saved_steps(df.sparkSession, "sharding") as checkpoint:
        assigned_df = reduce(
            _apply_splits,
            _build_kd_tree(points.drop("row"), shards, target_bytes, checkpoint),
            points,
        )
    hashed_df = assigned_df.select(
        "row", "shard", F.xxhash64(F.shiftright("tie", _COPY_BITS)).alias("draw"), "tie"
    )
    return unnest_columns(
        with_hash_rank(hashed_df, "slot", "shard", "draw", ["tie"]), "shard", "slot"
    )


def write_shards(
    df: DataFrame, spec: ShardingSpec, folder: str, target_bytes: int
) -> None:
    """Write ``df`` to a new folder as one Parquet file per shard. Full rows are shuffled once and not checkpointed."""
    points = spec.locate(df)
    with saved_steps(df.sparkSession, "sharding") as checkpoint:
        levels = _build_kd_tree(
            checkpoint(points.drop("row")), None, target_bytes, checkpoint
        )
    unnest_columns(reduce(_apply_splits, levels, points), "shard").repartition(
        "shard"
    ).write.partitionBy("shard").parquet(folder)


def _to_coordinate(dimension: Column | str, kind: DataType) -> Column:
    if not isinstance(kind, NumericType):
        return F.shiftright(F.xxhash64(dimension), 12).cast("double")
    value = F.nanvl(F.coalesce(dimension, F.lit(0)).cast("double"), F.lit(0.0))
    return F.greatest(F.least(value, F.lit(_MAX_COORDINATE)), F.lit(-_MAX_COORDINATE))


def _build_kd_tree(
    points: DataFrame,
    shards: int | None,
    target_bytes: int | None,
    checkpoint: CheckpointFn,
) -> list[list[dict]]:
    """Return the splits for each tree level. A node is identified by the index of its first leaf.

    Node assignments are checkpointed after each level, so later passes do not recompute earlier levels.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    nodes = _compute_node_extents(points)
    if not nodes:
        return []
    root = nodes[0]
    shards = math.ceil(root.weight / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")

    levels, leaf_counts = [], {0: shards}
    while nodes := [node for node in nodes if leaf_counts[node.shard] > 1]:
        searches = []
        for node in nodes:
            num_leaves = leaf_counts[node.shard]
            num_left = leaf_counts[node.shard] // 2
            leaf_counts |= {
                node.shard: num_left,
                node.shard + num_left: num_leaves - num_left,
            }
            widest_axis = max(
                node.axes,
                key=lambda extent: _extent_width(extent)
                / (_extent_width(root.axes[extent.axis]) or 1),
            )
            target = {
                "shard": node.shard,
                "right": node.shard + num_left,
                "wanted": node.weight * num_left / num_leaves,
            }
            searches.append(
                target
                | widest_axis.asDict()
                | {"first_tie": 0, "last_tie": 1 << _TIE_BITS}
            )
        levels.append(
            _find_weighted_medians(
                points, searches, 2 * TOLERANCE * root.weight / shards
            )
        )
        if max(leaf_counts.values()) == 1:
            break
        points = checkpoint(_apply_splits(points, levels[-1]))
        nodes = _compute_node_extents(points)
    return levels


def _compute_node_extents(points: DataFrame) -> list[Row]:
    """Return each non-empty node's total ``weight`` and the ``low`` and ``high`` bounds of its ``axes``."""
    coordinates_df = points.select(
        "shard", "weight", F.posexplode("point").alias("axis", "value")
    )
    extents_df = coordinates_df.groupBy("shard", "axis").agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    axes = F.array_sort(F.collect_list(F.struct("axis", "low", "high")))
    return extents_df.groupBy("shard", "weight").agg(axes.alias("axes")).collect()


def _extent_width(extent: Row) -> float:
    return extent.high - extent.low


def _find_weighted_medians(
    points: DataFrame, searches: list[dict], max_bin_weight: float
) -> list[dict]:
    """Find the split that puts the ``wanted`` weight in each node's left child.

    A split is the left child's inclusive upper bound on coordinate and tiebreaker. Each pass narrows the search range
    to the bin where the cumulative weight reaches the target: first by coordinate, then by tiebreaker once a single
    coordinate remains. The split is placed at the nearer edge of the final bin.
    """
    cuts = []
    while searches:
        narrowed = _narrow_search_ranges(points, searches)
        searches = []
        for search in narrowed:
            weight = search.pop("weight")
            if weight > max_bin_weight and (search["low"], search["first_tie"]) != (
                search["high"],
                search["last_tie"],
            ):
                searches.append(search)
                continue
            assign_left = search["wanted"] >= weight / 2
            value, tiebreaker = (
                (search["high"], search["last_tie"])
                if assign_left
                else (search["low"], search["first_tie"] - 1)
            )
            cuts.append(
                {name: search[name] for name in ("shard", "axis", "right")}
                | {"cut": value, "cut_tie": tiebreaker}
            )
    return cuts


def _narrow_search_ranges(points: DataFrame, searches: list[dict]) -> list[dict]:
    value = F.get("point", F.col("axis").cast("int"))
    tie = F.col("tie")
    low, high, first_tie, last_tie = map(
        F.col, ("low", "high", "first_tie", "last_tie")
    )
    fraction = F.when(low < high, (value - low) / (high - low)).otherwise(
        (tie - first_tie) / (last_tie - first_tie + 1)
    )
    in_range_df = _broadcast_join_nodes(points, searches, "inner").where(
        value.between(low, high) & tie.between(first_tie, last_tie)
    )
    histogram_df = in_range_df.groupBy(
        "shard",
        "axis",
        "right",
        "wanted",
        F.floor(fraction * HISTOGRAM_BINS).alias("bin"),
    ).agg(
        F.sum("weight").alias("weight"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.min(tie).alias("first_tie"),
        F.max(tie).alias("last_tie"),
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("weight")
    residual_df = histogram_df.withColumn(
        "wanted", F.col("wanted") - preceding_weight
    ).drop("bin")
    return [
        row.asDict()
        for row in residual_df.where(
            (F.col("wanted") > 0) & (F.col("wanted") <= F.col("weight"))
        ).collect()
    ]


def _apply_splits(points: DataFrame, cuts: list[dict]) -> DataFrame:
    value = F.get("point", F.col("axis").cast("int"))
    is_right_child = (value > F.col("cut")) | (
        (value == F.col("cut")) & (F.col("tie") > F.col("cut_tie"))
    )
    shard = F.when(is_right_child, F.col("right")).otherwise(F.col("shard")).cast("int")
    return (
        _broadcast_join_nodes(points, cuts, "left")
        .withColumn("shard", shard)
        .select(*points.columns)
    )


def _broadcast_join_nodes(
    points: DataFrame, node_records: list[dict], how: str
) -> DataFrame:
    return points.join(
        F.broadcast(
            points.sparkSession.createDataFrame(pa.Table.from_pylist(node_records))
        ),
        "shard",
        how,
    )

"""Run pairwise comparisons within arbitrarily large groups in bounded-size tasks, without materialising the pairs.

Each group is partitioned into blocks. A *tile* is either one block compared with itself or two blocks compared with
each other. Each row carries its tile key (``group`` and the ``low`` and ``high`` block IDs) and its own
``block``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, sizes_to_offsets, iter_chunk_bounds
from feedyard.llm.frames import map_batches
from feedyard.operators.lookup import lookup_join

# Target total weight per block. A typical member has weight 1; larger members have higher weights.
BLOCK_WEIGHT = 512

_TILE_KEY = ("group", "low", "high")


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. ``members`` holds each tile's row indices, with its low block first."""

    rows: pa.RecordBatch
    members: Ragged

    def first_partners(self) -> np.ndarray:
        """Return the start index of each row's comparison range, which extends to the end of its tile."""
        low, high, block = (
            self.rows[name].to_numpy() for name in ("low", "high", "block")
        )
        members = self.members
        high_starts = members.offsets[:-1] + members.total(block == low)
        cross_block_starts = np.where(
            block == low,
            members.spread(high_starts),
            members.spread(members.offsets[1:]),
        )
        return np.where(low == high, members.values + 1, cross_block_starts)


def assign_block(num_blocks: Column) -> Column:
    """Hash each member to a block. The hash includes the group, so overlapping groups link each other's blocks."""
    return F.pmod(F.xxhash64("group", "node"), num_blocks)


def assign_cross_label_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign ``members`` (``group``, ``node``, ``label``, ``weight``) to tiles.

    Any two members of a group with different labels are paired in exactly one tile. In a large group, the label with
    the highest total weight gets dedicated blocks that are never compared with each other, which avoids quadratic work
    on large sets of known duplicates.
    """
    label_weights_df = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    dominant_label = F.max(F.struct("weight", "label")).alias("core")
    group_weights_df = label_weights_df.groupBy("group").agg(
        F.sum("weight").alias("total"), dominant_label
    )
    isolated_weight = F.when(
        F.col("total") > block_weight, F.col("core.weight")
    ).otherwise(0)
    layouts_df = group_weights_df.where(F.col("total") > F.col("core.weight")).select(
        "group",
        F.col("core.label").alias("core_label"),
        F.ceil(isolated_weight / block_weight).alias("core_blocks"),
        F.ceil((F.col("total") - isolated_weight) / block_weight).alias("mixed_blocks"),
    )

    mixed_blocks = F.col("mixed_blocks")
    core_blocks = F.col("core_blocks")
    in_core = (core_blocks > 0) & (F.col("label") == F.col("core_label"))
    block = F.when(in_core, mixed_blocks + assign_block(core_blocks)).otherwise(
        assign_block(mixed_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, mixed_blocks).otherwise(mixed_blocks + core_blocks) - 1,
    )
    assigned_df = lookup_join(members, layouts_df, ["group"], "inner").select(
        *members.columns,
        block.alias("block"),
        F.explode(partner_blocks).alias("partner")
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return assigned_df.withColumns(tile_columns).drop("partner")


def map_tiles(
    rows: DataFrame, function: Callable[[TileBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition ``rows`` by tile and apply ``function`` to batches of one large tile or many small ones."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(function, _iter_complete_tiles(batches))

    return map_batches(
        rows.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block", "node"),
        process_partition,
        schema,
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1]))
                for name in _TILE_KEY
            ],
            axis=0,
        )
        tile_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        yield from _split_tile_batches(rows, tile_starts)
        pending_rows = rows[tile_starts[-1] :]
    if pending_rows is not None:
        yield from _split_tile_batches(pending_rows, np.array([0, len(pending_rows)]))


def _split_tile_batches(
    rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[TileBatch]:
    for start, stop in iter_chunk_bounds(
        sizes_to_offsets(rows["weight"].to_numpy())[tile_offsets], BLOCK_WEIGHT
    ):
        row_start = tile_offsets[start]
        row_stop = tile_offsets[stop]
        yield TileBatch(
            rows[row_start:row_stop],
            Ragged(
                np.arange(row_stop - row_start),
                tile_offsets[start : stop + 1] - row_start,
            ),
        )

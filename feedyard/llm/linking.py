"""Cluster texts into connected components by verifying candidate pairs from MinHash LSH buckets.

1. Drop singleton buckets, which are the vast majority.
2. Merge buckets with the same minimum member, their *leader*, into a group, so that each text is shuffled a few
   times instead of once per band.
3. Compare each block of a group, plus the leader, within one task. Emit only edges that merge two components.
4. Split oversized groups of dissimilar texts by their members' rarest shingles (prefix filtering).
5. Where a multi-block group still spans several components, compare all pairs across those components.

Any two texts that share a bucket are therefore compared, already connected, or proven dissimilar. Bucket size is not capped.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import (
    Ragged,
    binary_to_matrix,
    factorize,
    hash_integers,
    ragged_ranges,
    group_equal_runs,
)
from feedyard.llm.frames import (
    FINGERPRINT_BYTES,
    fingerprint_to_long,
    map_batches,
    build_bitmap_filter,
    saved,
    saved_steps,
    get_shuffle_partitions,
    iter_text_slices,
)
from feedyard.llm.prefixes import Shingler, split_oversized_groups
from feedyard.llm.shingles import to_sorted_sets
from feedyard.llm.tiles import (
    BLOCK_WEIGHT,
    TileBatch,
    map_tiles,
    assign_block,
    assign_cross_label_tiles,
)
from feedyard.llm.union_find import union_find
from feedyard.operators.lookup import lookup_join

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
BandingFn = Callable[[pa.Array], pa.Array]

ENTRIES_PER_SHARD = 250_000
BYTES_PER_WEIGHT = 2048

_BITMAP_BITS = 1024
_ENTRY_DTYPE = np.dtype(
    [("bucket", "<i8"), ("node", f"V{FINGERPRINT_BYTES}"), ("weight", "<i4")]
)


@dataclass(frozen=True)
class JaccardMatcher:
    """Emit edges between rows of a tile whose ``text`` shingle sets have a Jaccard similarity of at least ``percent``.

    ``screen`` builds a cheap prefilter from the rows, which prunes pairs of row indices before the exact comparison.
    """

    shingle: Shingler
    percent: int
    screen: Callable[[pa.RecordBatch], PairFilter] | None = None

    def __call__(self, tiles: TileBatch) -> pa.RecordBatch:
        """Return the verified edges. Step ``k`` compares row ``k`` of every tile with its candidates in other components."""
        members = tiles.members
        first_partners = tiles.first_partners()
        tile_salts = members.spread(hash_integers(np.arange(len(members))))
        shingle_sets = to_sorted_sets(self.shingle(tiles.rows["text"]))
        salted_sets = Ragged(
            shingle_sets.values + shingle_sets.spread(tile_salts), shingle_sets.offsets
        )
        component = factorize(
            factorize(tiles.rows["label"]).astype(np.uint64) + tile_salts
        )
        prefilter = (
            self.screen(tiles.rows)
            if self.screen
            else _build_bitmap_prefilter(shingle_sets, self.percent)
        )
        edges = [np.zeros((2, 0), np.int64)]

        for step in range(members.sizes.max() - 1):
            is_active = members.sizes > step + 1
            pivots = members.offsets[:-1][is_active] + step
            candidates = ragged_ranges(
                first_partners[pivots],
                members.offsets[1:][is_active] - first_partners[pivots],
            )
            pairs = np.stack([candidates.spread(pivots), candidates.values])
            sizes = salted_sets.sizes[pairs]
            is_disconnected = component[pairs[0]] != component[pairs[1]]
            pairs = pairs[
                :,
                is_disconnected
                & (100 * sizes.min(axis=0) >= self.percent * sizes.max(axis=0)),
            ]
            if pairs.size:
                pairs = pairs[:, prefilter(*pairs)]
            if not pairs.size:
                continue

            pivot_sets = salted_sets.take(np.unique(pairs[0]))
            candidate_sets = salted_sets.take(pairs[1])
            overlap = candidate_sets.total(
                pd.Index(candidate_sets.values, copy=False).isin(pivot_sets.values)
            )
            pairs = pairs[
                :,
                100 * overlap
                >= self.percent * (salted_sets.sizes[pairs].sum(axis=0) - overlap),
            ]

            component_map = np.arange(len(component))
            component_map[component[pairs[1]]] = component[pairs[0]]
            edges.append(pairs[:, np.unique(component[pairs[1]], return_index=True)[1]])
            component = component_map[component]

        left, right = np.concatenate(edges, axis=1)
        return pa.record_batch(
            {
                "node": tiles.rows["label"].take(left),
                "neighbour": tiles.rows["label"].take(right),
            }
        )


def cluster_similar_texts(
    sketches_df: DataFrame,
    entries: int,
    texts: DataFrame,
    matcher: JaccardMatcher,
    block_weight: int = BLOCK_WEIGHT,
    banding_fn: BandingFn | None = None,
) -> DataFrame:
    """Assign a ``component`` to each ``node`` that is similar to at least one other node.

    ``sketches_df`` has the text fingerprint as ``node``, its ``size`` in bytes, and either ``buckets`` as packed 64-bit
    integers or the ``text`` from which ``banding_fn`` computes them. It also needs a ``signature`` if the matcher's
    prefilter uses one. ``entries`` is the approximate total bucket count across its rows. ``texts`` maps each ``node``
    to its ``text``. Both DataFrames may contain duplicate rows.
    """
    with saved_steps(sketches_df.sparkSession, "linking") as save:
        weight = (
            F.least(F.floor(F.col("size") / BYTES_PER_WEIGHT) + 1, F.lit(block_weight))
            .cast("int")
            .alias("weight")
        )
        collisions_df = save(
            _find_colliding_buckets(
                sketches_df.select("node", "text" if banding_fn else "buckets", weight),
                entries,
                banding_fn,
            )
        )
        leaders_df = collisions_df.groupBy("bucket").agg(
            F.min(fingerprint_to_long("node")).alias("group")
        )
        members_df = save(
            lookup_join(collisions_df, leaders_df, ["bucket"])
            .select("group", "node", "weight")
            .distinct()
        )
        signature_dfs = (
            [sketches_df.select("node", "signature")] if matcher.screen else []
        )
        contents_df = save(
            _lookup_nodes(members_df, [texts.select("node", "text"), *signature_dfs])
        )
        num_blocks = F.ceil(F.sum("weight") / block_weight).alias("blocks")
        large_groups_df = save(
            members_df.groupBy("group").agg(num_blocks).where(F.col("blocks") > 1)
        )

        def find_verified_edges(tiles_df: DataFrame) -> DataFrame:
            return map_tiles(
                tiles_df.join(contents_df, "node"),
                matcher,
                "node binary, neighbour binary",
            )

        components_df = union_find(
            find_verified_edges(_build_leader_blocks(members_df, large_groups_df)), save
        )
        if not large_groups_df.isEmpty():
            labelled_df = members_df.join(large_groups_df, "group", "left_semi").join(
                components_df, "node", "left"
            )
            labelled_df = save(
                labelled_df.select(
                    *members_df.columns, F.coalesce("component", "node").alias("label")
                )
            )
            unresolved_df = split_oversized_groups(
                labelled_df,
                contents_df,
                matcher.shingle,
                matcher.percent,
                block_weight,
                save,
            )
            cross_edges_df = find_verified_edges(
                assign_cross_label_tiles(unresolved_df, block_weight)
            )
            components_df = union_find(
                cross_edges_df.union(components_df.select("node", "component")), save
            )
        return saved(components_df)


def _build_bitmap_prefilter(sets: Ragged, percent: int) -> PairFilter:
    """Build a pair filter that hashes each set to a bitmap. Each differing bit implies a shingle in only one of the sets."""
    bits = np.zeros(len(sets) * _BITMAP_BITS, bool)
    bits[
        sets.spread(np.arange(len(sets)) * _BITMAP_BITS)
        + (sets.values.view(np.int64) & (_BITMAP_BITS - 1))
    ] = True
    bitmaps = np.packbits(bits).view(np.uint64).reshape(len(sets), -1)

    def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        return (100 + percent) * hamming_distance <= (100 - percent) * (
            sets.sizes[left] + sets.sizes[right]
        )

    return may_match


def _lookup_nodes(members_df: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Return each distinct ``node`` in ``members_df`` with the columns of one matching row from each of ``tables``.

    A bitmap filter drops nearly all other rows before the shuffle. Its few false positives are dropped by later joins.
    """
    member_filter = build_bitmap_filter(members_df, "node")
    filtered_dfs = [df.where(member_filter).dropDuplicates(["node"]) for df in tables]
    return reduce(lambda left, right: left.join(right, "node"), filtered_dfs)


def _build_leader_blocks(
    members_df: DataFrame, large_groups_df: DataFrame
) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_leader = fingerprint_to_long("node") == F.col("group")
    block_ids = F.when(is_leader, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(assign_block(num_blocks))
    )
    assigned_df = members_df.join(large_groups_df, "group", "left").select(
        *members_df.columns, F.explode(block_ids).alias("block")
    )
    return assigned_df.withColumns(
        {"low": F.col("block"), "high": F.col("block"), "label": F.col("node")}
    )


def _find_colliding_buckets(
    sketches_df: DataFrame, entries: int, banding_fn: BandingFn | None
) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``weight`` of the entries in buckets with more than one distinct text."""
    num_shards = max(
        math.ceil(entries / ENTRIES_PER_SHARD),
        get_shuffle_partitions(sketches_df.sparkSession),
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_rows = batch.take(
                np.unique(factorize(batch["node"]), return_index=True)[1]
            )
            bucket_chunks = (
                [
                    banding_fn(texts)
                    for _, texts in iter_text_slices(unique_rows["text"])
                ]
                if banding_fn
                else [unique_rows["buckets"]]
            )
            yield _pack_entries(
                unique_rows,
                binary_to_matrix(pa.concat_arrays(bucket_chunks), "<i8"),
                num_shards,
            )

    sharded_df = map_batches(sketches_df, shard_batches, "shard long, entries binary")
    return sharded_df.groupBy("shard").applyInArrow(
        _drop_singleton_buckets, "bucket long, node binary, weight int"
    )


def _pack_entries(
    batch: pa.RecordBatch, buckets: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack the bucket entries of a batch into one row per shard.

    Only one entry per bucket goes to the bucket's primary shard. If the batch has several, they all also go to a shard
    salted by one of their nodes. This spreads a hot bucket across all shards while keeping the collision visible in each.
    """
    entries = np.empty(buckets.shape, _ENTRY_DTYPE)
    entries["bucket"], entries["weight"] = buckets, batch["weight"].to_numpy()[:, None]
    entries["node"] = binary_to_matrix(batch["node"], _ENTRY_DTYPE["node"])

    order = np.argsort(buckets, axis=None)
    groups = group_equal_runs(buckets.ravel()[order])
    first_indices = order[groups.offsets[:-1]]
    has_collision = groups.spread(groups.sizes > 1)
    bucket_keys = buckets.ravel()[first_indices]
    salted_keys = groups.spread(
        bucket_keys
        ^ binary_to_matrix(batch["node"], "<u4")[first_indices // buckets.shape[1], 0]
    )
    indices = np.concatenate([first_indices, order[has_collision]])
    shard_ids = np.concatenate([bucket_keys, salted_keys[has_collision]]) % shards

    shard_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
    )
    shard_groups = group_equal_runs(shard_ids[shard_order])
    packed = Ragged(entries.ravel().take(indices[shard_order]), shard_groups.offsets)
    return pa.record_batch(
        {
            "shard": shard_groups.values[shard_groups.offsets[:-1]],
            "entries": packed.to_binary(),
        }
    )


def _drop_singleton_buckets(
    shard: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's colliding entries in chunks, carrying over one entry per bucket so hot buckets use bounded memory."""
    buffered = [np.zeros(0, _ENTRY_DTYPE)]
    num_pending = 0
    for batch in shard:
        buffered.append(Ragged.of_bytes(batch["entries"], _ENTRY_DTYPE).values)
        num_pending += len(buffered[-1])
        if num_pending > len(buffered[0]):
            collisions, representatives = _find_collisions(np.concatenate(buffered))
            buffered, num_pending = [representatives], 0
            yield collisions
    if num_pending:
        yield _find_collisions(np.concatenate(buffered))[0]


def _find_collisions(entries: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the entries of buckets with more than one distinct node, and one representative entry for every bucket."""
    order = np.argsort(entries["bucket"])
    groups = group_equal_runs(entries["bucket"][order])
    representatives = entries.take(order[groups.offsets[:-1]])
    entries = entries.take(order[groups.spread(groups.sizes > 1)])
    groups = group_equal_runs(entries["bucket"])
    mismatch_counts = groups.total(
        entries["node"] != groups.spread(entries["node"][groups.offsets[:-1]])
    )
    entries = entries[groups.spread(mismatch_counts > 0)]
    nodes = Ragged(entries["node"], np.arange(len(entries) + 1)).to_binary()
    collisions = {
        "bucket": entries["bucket"].copy(),
        "node": nodes,
        "weight": entries["weight"].copy(),
    }
    return pa.record_batch(collisions), representatives

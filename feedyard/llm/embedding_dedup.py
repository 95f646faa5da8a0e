"""Find near-duplicate embeddings: retrieve by learned binary codes, then rerank by the cosine of the original vectors.

Identical vectors are indexed once. In an oversized bucket, the vectors within half the threshold angle of an anchor
form a *ball*: any two of them are linked by the triangle inequality, so their links are counted without comparing them.
All other pairs in a bucket are compared in tiles, first by their codes alone. Only rows with a candidate match are
joined to their vectors, and the tiles then return link counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import (
    Ragged,
    binary_to_matrix,
    factorize,
    matrix_to_ragged,
    sizes_to_offsets,
    make_struct_array,
)
from feedyard.llm.binary_codes import HammingIndex, fit_hamming_index, l2_normalize_rows
from feedyard.llm.frames import FINGERPRINT_BYTES, CheckpointFn, saved, saved_steps
from feedyard.llm.tiles import (
    BLOCK_WEIGHT,
    TileBatch,
    map_tiles,
    assign_cross_label_tiles,
)
from feedyard.llm.union_find import find_roots, union_find
from feedyard.operators.lookup import lookup_join
from feedyard.session import ship_package


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    ``recall`` is the target recall for pairs exactly at that threshold. The codes are fitted on at most ``sample_size``
    distinct vectors. Every vector is indexed.
    """

    cosine: float = 0.95
    recall: float = 0.999
    sample_size: int = 8192

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine < 1 and 0 < self.recall < 1 and self.sample_size >= 100
        ):
            raise ValueError(
                "cosine and recall must lie between 0 and 1, and sample_size must be at least 100"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    ``n_links`` counts the other rows that are directly linked. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if that is the row's own id. Cosine similarity is computed in double precision.

    - An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links.
      Vectors of different lengths are never linked.
    - Duplicate rows are linked to each other and get identical results.
    - A row with a null id can be linked, and is kept only if its component has no non-null id.
    - Other columns are ignored. Empty input produces empty output.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    is_valid = F.coalesce(_is_valid_vector(F.col("embedding")), F.lit(False))
    results = embeddings.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    with saved_steps(spark, "embedding-dedup") as checkpoint:
        node = F.arrow_udf(_fingerprint_vectors, "binary")("embedding").alias("node")
        valid_rows = checkpoint(
            embeddings.where(is_valid).select("vec_id", "embedding", node)
        )
        vectors = valid_rows.groupBy("node").agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        if not valid_rows.isEmpty():
            clustered = lookup_join(
                valid_rows.select("vec_id", "node"),
                _cluster_vectors(checkpoint(vectors), config, block_weight, checkpoint),
                ["node"],
            )
            results = results.unionByName(saved(clustered.drop("node")))
    return results.withColumn("kept", F.equal_null("vec_id", "component_id"))


def _cluster_vectors(
    vectors: DataFrame,
    config: CosineSearchConfig,
    block_weight: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct vector, keyed by ``node``."""
    n_vectors, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sampled = vectors.where(
        F.pmod(F.xxhash64("node"), F.lit(n_vectors)) < config.sample_size
    ).select("node", "embedding")
    sample = sampled.orderBy("node").limit(config.sample_size).toArrow()["embedding"]
    index = fit_hamming_index(
        _to_unit_matrix(sample.combine_chunks(), dimension),
        n_vectors,
        config.cosine,
        config.recall,
    )
    encoded = checkpoint(_add_binary_codes(vectors, index))
    bucket_sizes = (
        _explode_buckets(encoded)
        .groupBy("group")
        .agg(F.min("node").alias("label"), F.count("*").alias("size"))
    )
    hot_buckets = checkpoint(bucket_sizes.where(F.col("size") > block_weight))
    anchor_candidates = checkpoint(
        _explode_buckets(encoded)
        .join(hot_buckets, "group")
        .select("node", "label")
        .distinct()
    )
    anchors = _assign_anchors(anchor_candidates, vectors, config.cosine)
    labelled = checkpoint(
        encoded.join(anchors, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )

    members = _explode_buckets(labelled, "table", "label", "code").withColumn(
        "weight", F.lit(1)
    )
    single_block = dict.fromkeys(("low", "high", "block"), F.lit(0))
    tiles = (
        members.join(hot_buckets, "group", "left_anti")
        .withColumns(single_block)
        .unionByName(
            assign_cross_label_tiles(
                members.join(hot_buckets, "group", "left_semi"), block_weight
            )
        )
    )
    candidates = checkpoint(
        map_tiles(tiles, partial(_retrieve_candidates, index), tiles.schema.toDDL())
    )
    rerank = partial(_rerank_candidates, index, config.cosine)
    matches = checkpoint(
        map_tiles(
            candidates.join(vectors, "node"),
            rerank,
            "node binary, neighbour binary, links long",
        )
    )
    anchor_edges = labelled.where(F.col("node") != F.col("label")).select(
        "node", "label"
    )
    components = union_find(
        matches.select("node", "neighbour").union(anchor_edges), checkpoint
    )

    nodes = labelled.select("node", "label", "first_id").join(
        components, "node", "left"
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    ball_sizes = labelled.groupBy("label").agg(F.sum("copies").alias("in_ball"))
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_stats = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    node_stats = lookup_join(
        lookup_join(node_stats, ball_sizes, ["label"]), component_ids, ["component"]
    )
    n_links = F.col("in_ball") - 1 + F.coalesce("links", F.lit(0))
    return node_stats.select("node", n_links.alias("n_links"), "component_id")


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _vectors_to_ragged(vectors: pa.Array) -> Ragged:
    return Ragged(
        vectors.flatten().to_numpy(),
        sizes_to_offsets(vectors.value_lengths().to_numpy()),
    )


def _fingerprint_vectors(vectors: pa.Array) -> pa.Array:
    serialized = _vectors_to_ragged(vectors).to_binary().to_pylist()
    return pa.array(
        [xxhash.xxh3_128_digest(vector)[:FINGERPRINT_BYTES] for vector in serialized],
        pa.binary(),
    )


def _to_unit_matrix(vectors: pa.Array, dimension: int | None = None) -> np.ndarray:
    """Return the L2-normalized vectors as a matrix, zero-padded to ``dimension`` or to the longest vector."""
    ragged = _vectors_to_ragged(vectors)
    matrix = np.zeros((len(ragged), dimension or ragged.sizes.max()))
    matrix[np.arange(matrix.shape[1]) < ragged.sizes[:, None]] = ragged.values
    return l2_normalize_rows(matrix)


def _add_binary_codes(vectors: DataFrame, index: HammingIndex) -> DataFrame:
    @F.arrow_udf("code binary, keys array<long>")
    def encode(batch: pa.Array) -> pa.Array:
        bits = index.bits(_to_unit_matrix(batch, len(index.centre)))
        code = matrix_to_ragged(np.packbits(bits, axis=1)).to_binary()
        return make_struct_array(
            code=code, keys=matrix_to_ragged(index.keys(bits)).to_lists()
        )

    encoded = vectors.withColumns(
        {"coded": encode("embedding"), "length": F.size("embedding")}
    )
    return encoded.select("node", "copies", "first_id", "length", "coded.*")


def _explode_buckets(encoded: DataFrame, *columns: str) -> DataFrame:
    entries = encoded.select("*", F.posexplode("keys").alias("table", "key"))
    return entries.select(
        F.concat_ws("/", "table", "key", "length").alias("group"), "node", *columns
    )


def _assign_anchors(
    anchor_candidates: DataFrame, vectors: DataFrame, cosine: float
) -> DataFrame:
    """Assign each ``node`` the smallest candidate anchor (``label``) whose ball contains it."""

    @F.arrow_udf("boolean")
    def is_within_half_angle(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_matrix(left) * _to_unit_matrix(right)).sum(axis=1)
            > math.sqrt((1 + cosine) / 2) + 1e-12
        )

    centres = vectors.select(
        F.col("node").alias("label"), F.col("embedding").alias("centre")
    )
    ball_members = (
        anchor_candidates.join(centres, "label")
        .join(vectors, "node")
        .where(is_within_half_angle("embedding", "centre"))
    )
    return ball_members.groupBy("node").agg(F.min("label").alias("label"))


def _iter_candidate_pairs(
    index: HammingIndex, tiles: TileBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile with its pairs within the Hamming radius. A pair counts only in the first table it collides in."""
    rows = tiles.rows
    first_partners = tiles.first_partners()
    bits = index.unpack(binary_to_matrix(rows["code"], "u1"))
    keys = index.keys(bits)
    signs = bits.astype(np.float32) * 2 - 1
    labels = factorize(rows["label"])
    tables = rows["table"].to_numpy()
    for start, stop in pairwise(tiles.members.offsets.tolist()):
        tile = slice(start, stop)
        within_radius = signs[tile] @ signs[tile].T >= bits.shape[1] - 2 * index.radius
        pair_mask = np.arange(start, stop) >= first_partners[tile, None]
        left, right = np.nonzero(
            pair_mask & within_radius & (labels[tile, None] != labels[tile])
        )
        for earlier_keys in keys[tile, : tables[start]].T:
            is_new_pair = earlier_keys[left] != earlier_keys[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        if len(left):
            yield tile, left, right


def _retrieve_candidates(index: HammingIndex, tiles: TileBatch) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tiles.rows), bool)
    for tile, left, right in _iter_candidate_pairs(index, tiles):
        has_candidate[tile][left] = has_candidate[tile][right] = True
    return tiles.rows.filter(has_candidate)


def _rerank_candidates(
    index: HammingIndex, cosine: float, tiles: TileBatch
) -> pa.RecordBatch:
    """Verify candidates by exact cosine, and return each linked row's node, root within the tile and link count."""
    unit_vectors = _to_unit_matrix(tiles.rows["embedding"])
    copies = tiles.rows["copies"].to_numpy()
    nodes = tiles.rows["node"]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for tile, left, right in _iter_candidate_pairs(index, tiles):
        is_match = (unit_vectors[tile] @ unit_vectors[tile].T)[left, right] >= cosine
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts[tile], left, copies[tile][right])
        np.add.at(link_counts[tile], right, copies[tile][left])
        roots[tile] = tile.start + find_roots(left, right, tile.stop - tile.start)
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "neighbour": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }
    )

"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Each positive of an anchor needs the top negatives in a score window below its own score, and these windows overlap.
Their upper bounds partition the scores into disjoint *slots*, so each negative falls in exactly one slot. Every task
keeps the top k of each slot, and these are merged per slot. A window starts at its own slot and extends through the
lower ones, so merging the slots from the lowest upwards resolves all windows at once.

Anchors are compared with all rows in tiles of bounded size. The search is exact, and nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import factorize
from feedyard.llm.frames import saved, saved_steps
from feedyard.session import ship_package

# Target size of each of a tile's two matrices: its anchors and its rows.
BLOCK_BYTES = 32 << 20

_MAX_SCORES_PER_BATCH = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2.0**53
_NO_SCORE, _TOP_SCORE = -(2**63), 2**63 - 1
_HITS_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "slot": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting the top ``positives`` per anchor, and the top ``negatives`` in each positive's window.

    The window runs from ``floor_percent`` to ``ceiling_percent`` of the positive's score, inclusive. A score is the
    inner product of two vectors quantized by multiplying by ``scale`` and rounding down. Scores are integers, so they
    are deterministic across machines and tilings.
    """

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    ceiling_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.floor_percent <= self.ceiling_percent <= 100
        ):
            raise ValueError(
                "ask for at least one positive and negative, in a window between 0 and 100 percent"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets, with the negative's ``rank`` and both scores.

    ``vectors`` has a ``vec_id``, an ``embedding`` and a ``label``. Positives are other rows with the anchor's label.

    - Rows with a null id, label or vector, or with a null or non-finite component, are excluded.
    - Ties are broken by the smaller id. Rows that share an id are deduplicated to the lowest by label and vector.
    - An anchor or a window with fewer rows than requested returns those that are available.
    - Short or empty vectors are zero-padded. Scores that overflow 64 bits are clamped.
    - Other columns are used only by ``is_anchor``. Empty input produces empty output.
    """
    with saved_steps(vectors.sparkSession, "hard-negatives") as checkpoint:
        rows = checkpoint(_select_valid_vectors(vectors, is_anchor))
        search = _BlockedSearch(rows, config.scale, block_bytes)
        anchors = rows.where("is_anchor")

        unbounded_anchors = anchors.withColumn("limits", F.array(F.lit(_TOP_SCORE)))
        positive_hits = search.best_of_slots(
            unbounded_anchors, config.positives, same_label=True
        )
        positives = checkpoint(
            positive_hits.select(
                "anchor_id", F.col("place") - 1, "vec_id", "score"
            ).toDF("anchor_id", "slot", "positive_id", "positive_score")
        )

        ceiling = F.floor(
            _to_decimal("positive_score") * config.ceiling_percent / 100
        ).cast("long")
        limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_list(ceiling), asc=False).alias("limits")
        )
        negative_hits = search.best_of_slots(
            anchors.join(limits, "vec_id"), config.negatives, same_label=False
        )
        return saved(_select_window_negatives(positives, negative_hits, config))


def _select_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = vectors.where(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
    row = F.struct(
        F.col("label").alias("label"),
        F.col("embedding").alias("embedding"),
        is_anchor.alias("is_anchor"),
    )
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def _select_window_negatives(
    positives: DataFrame, negative_hits: DataFrame, config: MiningConfig
) -> DataFrame:
    """Select the top negatives in each positive's score window.

    Slots are disjoint and descending, so the top hits of a slot and all later ones are a prefix of their concatenated
    lists.
    """
    top_hits = F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias(
        "best"
    )
    slots = positives.join(
        negative_hits.groupBy("anchor_id", "slot").agg(top_hits),
        ["anchor_id", "slot"],
        "left",
    )
    suffix_window = (
        Window.partitionBy("anchor_id")
        .orderBy("slot")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    merged = slots.withColumn(
        "best",
        F.slice(
            F.flatten(F.collect_list("best").over(suffix_window)), 1, config.negatives
        ),
    )
    triplets = merged.select(
        "*", F.posexplode("best").alias("place", "negative")
    ).select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        "positive_score",
        F.col("negative.score").alias("negative_score"),
    )
    return triplets.where(
        _to_decimal("negative_score") * 100
        >= _to_decimal("positive_score") * config.floor_percent
    )


class _BlockedSearch:
    """Exact top-k search that compares every block of anchors with every stripe of rows.

    Both sides are hash-partitioned by id, which avoids skew from a very common label or from duplicate vectors.
    """

    def __init__(self, rows: DataFrame, scale: int, block_bytes: int):
        n_rows, n_anchors, dimension = rows.select(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        ).first()
        rows_per_block = max(block_bytes // (8 * (dimension or 1)), 1)
        self._rows, self._scale = rows, scale
        self._blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        self._stripes = max(
            math.ceil(n_rows / rows_per_block),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        ship_package(rows.sparkSession)

    def best_of_slots(
        self, anchors: DataFrame, k: int, *, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows per anchor and slot: ``anchor_id``, ``slot``, ``vec_id``, ``score``, ``place``.

        An anchor's descending ``limits`` define its slots: each holds the scores up to its limit and above the next.
        """
        scale, tile_key = self._scale, ("block", "stripe")

        def compute_tile_hits(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_tile(tile_anchors, tile_rows, scale, k, same_label),
                _HITS_SCHEMA,
            )

        sides = (
            anchors.withColumns(
                {
                    "block": _hash_bucket(self._blocks),
                    "stripe": _explode_bucket_ids(self._stripes),
                }
            ),
            self._rows.withColumns(
                {
                    "stripe": _hash_bucket(self._stripes),
                    "block": _explode_bucket_ids(self._blocks),
                }
            ),
        )
        left, right = (
            side.toDF(*side.columns)
            .repartition(self._blocks * self._stripes, *tile_key)
            .groupBy(*tile_key)
            for side in sides
        )
        hits = left.cogroup(right).applyInArrow(
            compute_tile_hits, "anchor_id long, slot int, vec_id long, score long"
        )
        rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("place", F.row_number().over(rank_window)).where(
            F.col("place") <= k
        )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_bucket_ids(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_decimal(column_name: str) -> Column:
    return F.col(column_name).cast("decimal(19,0)")


def _search_tile(
    anchors: pa.Table, rows: pa.Table, scale: int, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top ``k`` hits per anchor and slot. Rows are sorted by id, as ``argmax`` takes the first tie."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("vec_id")
    common_columns = ["vec_id", "label", "embedding"]
    combined = pa.concat_tables(
        [anchors.select(common_columns), rows.select(common_columns)],
        promote_options="default",
    )
    with np.errstate(over="ignore"):
        quantized = np.floor(
            np.nan_to_num(_to_padded_matrix(combined["embedding"], 0.0) * scale)
        )
    (
        (anchor_ids, row_ids),
        (anchor_labels, row_labels),
        (anchor_vectors, row_vectors),
    ) = (
        np.split(values, [len(anchors)])
        for values in (
            combined["vec_id"].to_numpy(),
            factorize(combined["label"].combine_chunks()),
            quantized,
        )
    )
    limits = np.pad(
        _to_padded_matrix(anchors["limits"], _NO_SCORE),
        ((0, 0), (0, 1)),
        constant_values=_NO_SCORE,
    )
    fits_in_double = np.abs(quantized).max(initial=0) < math.sqrt(
        _MAX_EXACT_DOUBLE_INT / max(quantized.shape[1], 1)
    )

    batch_size = max(_MAX_SCORES_PER_BATCH // len(rows), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        batch_vectors = anchor_vectors[batch]
        scores = (
            (batch_vectors @ row_vectors.T).astype(np.int64)
            if fits_in_double
            else _exact_inner_products(batch_vectors, row_vectors)
        )
        eligible = ((anchor_labels[batch, None] == row_labels) == same_label) & (
            anchor_ids[batch, None] != row_ids
        )
        for slot in range(limits.shape[1] - 1):
            in_slot = (
                eligible
                & (scores <= limits[batch, slot, None])
                & (scores > limits[batch, slot + 1, None])
            )
            anchor_idx, row_idx = _pop_top_k(np.where(in_slot, scores, _NO_SCORE), k)
            hits = [
                anchor_ids[batch][anchor_idx],
                np.full(len(row_idx), slot, np.int32),
                row_ids[row_idx],
                scores[anchor_idx, row_idx],
            ]
            yield pa.record_batch(hits, _HITS_SCHEMA)


def _pop_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the row and column indices of the top ``k`` scores in each row, and mask those scores in place."""
    row_idx, top_indices = np.arange(len(scores)), []
    for _ in range(k):
        col_idx = scores.argmax(axis=1)
        top_indices.append(
            np.stack([row_idx, col_idx])[:, scores[row_idx, col_idx] > _NO_SCORE]
        )
        scores[row_idx, col_idx] = _NO_SCORE
    return np.hstack(top_indices)


def _exact_inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute inner products, falling back to Python integers for those too large for a double to hold exactly."""
    with np.errstate(over="ignore", invalid="ignore"):
        inexact = np.abs(anchors) @ np.abs(rows).T >= _MAX_EXACT_DOUBLE_INT
        scores = np.where(inexact, 0, anchors @ rows.T).astype(np.int64)
    for anchor_idx, row_idx in np.argwhere(inexact):
        total = sum(
            int(x) * int(y)
            for x, y in zip(anchors[anchor_idx], rows[row_idx], strict=True)
        )
        scores[anchor_idx, row_idx] = max(min(total, _TOP_SCORE), -_TOP_SCORE)
    return scores


def _to_padded_matrix(lists: pa.ChunkedArray, fill_value: float) -> np.ndarray:
    """Convert lists to the rows of a matrix padded with ``fill_value``, which also determines the dtype."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), sizes.max()), fill_value)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix

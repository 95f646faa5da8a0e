"""Detect near-duplicate documents with b-bit MinHash (Li and Koenig, WWW 2010).

LSH banding over the full MinHash values generates candidate pairs. Only the lowest bits of each value are stored, packed
into a 64-byte signature, and a popcount over two signatures estimates their similarity. Candidates whose estimate could
still reach the threshold are then verified on their full shingle sets, so there are no false positive matches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import (
    Ragged,
    binary_to_matrix,
    matrix_to_ragged,
    hash_integers,
    make_struct_array,
    sanitize_utf8,
)
from feedyard.llm.frames import (
    document_key,
    fingerprint,
    saved,
    saved_steps,
    split_by_candidate_keys,
    make_text_udf,
    unnest_columns,
)
from feedyard.llm.linking import JaccardMatcher, PairFilter, cluster_similar_texts
from feedyard.llm.shingles import (
    LshBanding,
    to_sorted_sets,
    minhash,
    compute_shingles,
    words,
)
from feedyard.llm.tiles import BLOCK_WEIGHT
from feedyard.operators.lookup import lookup_join


@dataclass(frozen=True)
class BitMinHashConfig:
    """Document similarity settings. The defaults miss about 2 in 100,000 pairs exactly at the threshold.

    A document is represented by its distinct ``width``-word shingles, after ASCII lowercasing. A signature keeps
    ``bits`` bits from each of ``minima`` MinHash values. The prefilter accepts estimates up to ``leeway`` standard
    errors below ``percent``.
    """

    width: int = 5
    percent: int = 75
    banding: LshBanding = LshBanding(bands=40, rows=5)
    minima: int = 256
    bits: int = 2
    leeway: float = 5.0

    def __post_init__(self) -> None:
        if self.minima % 64 or self.minima < self.banding.minima:
            raise ValueError("minima must be a multiple of 64 and enough for the bands")

    def shingle(self, texts: pa.Array) -> Ragged:
        return compute_shingles(words(pc.ascii_lower(sanitize_utf8(texts))), self.width)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the distinct shingle count, packed signature and packed LSH buckets of each text."""
        shingle_sets = to_sorted_sets(self.shingle(texts))
        minhashes = minhash(shingle_sets, self.minima)
        # One bit plane per retained bit. Rehash first, since a MinHash value's low bits correlate with the shingle's.
        low_bits = hash_integers(minhashes).astype(np.uint8)
        planes = np.hstack(
            [np.packbits(low_bits & (1 << bit), axis=1) for bit in range(self.bits)]
        )
        buckets = matrix_to_ragged(self.banding.buckets(minhashes)).to_binary()
        return make_struct_array(
            n_shingles=shingle_sets.sizes,
            signature=matrix_to_ragged(planes).to_binary(),
            buckets=buckets,
        )

    def planes(self, signatures: pa.Array) -> np.ndarray:
        return binary_to_matrix(signatures, "<u8").reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of ``planes``, correcting for chance collisions in the low bits."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    def screen(self, rows: pa.RecordBatch) -> PairFilter:
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        min_estimate = (
            self.percent / 100
            - self.leeway
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        planes = self.planes(rows["signature"])
        return (
            lambda left, right: self.estimate(planes[left], planes[right])
            >= min_estimate
        )


def find_near_duplicates(
    docs_df: DataFrame,
    config: BitMinHashConfig = BitMinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs_df``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.

    - A text with fewer words than the shingle width forms a single shingle. Null, empty and blank texts have no shingles
      and never match. Long texts are not truncated.
    - Duplicate rows are exact copies and get identical results. Rows that share only an id are clustered by their texts.
    - Rows with a null id are matched as usual, but kept only if their component has no non-null id.
    - Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives empty output.
    """
    flagged_df = _flag_kept_documents(docs_df, config, block_weight)
    return flagged_df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: BitMinHashConfig = BitMinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all columns. For tied ids or duplicate rows, keep only one."""
    counts_df = (
        _flag_kept_documents(docs_df, config, BLOCK_WEIGHT)
        .groupBy("document", "is_keeper")
        .count()
    )
    duplicates_df = saved(counts_df.where(~F.col("is_keeper") | (F.col("count") > 1)))
    candidates_df, unaffected_df = split_by_candidate_keys(
        docs_df, document_key(), duplicates_df
    )
    deduped_df = candidates_df.dropDuplicates(["document"]).join(
        duplicates_df.where(~F.col("is_keeper")), "document", "left_anti"
    )
    return unnest_columns(deduped_df.unionByName(unaffected_df))


def _flag_kept_documents(
    docs_df: DataFrame, config: BitMinHashConfig, block_weight: int
) -> DataFrame:
    spark = docs_df.sparkSession
    sketch_udf = make_text_udf(
        spark, config.sketch, "n_shingles long, signature binary, buckets binary"
    )
    texts_df = docs_df.select(
        "doc_id", "text", fingerprint(F.col("text")).alias("node")
    )
    with saved_steps(spark, "near-dedup") as save:
        derived_columns = {
            "document": document_key(),
            "size": F.octet_length("text"),
            "sketch": sketch_udf("text"),
        }
        sketches_df = save(
            texts_df.withColumns(derived_columns).select(
                "doc_id", "document", "node", "size", "sketch.*"
            )
        )
        non_empty_df = sketches_df.where(F.col("n_shingles") > 0)
        matcher = JaccardMatcher(config.shingle, config.percent, config.screen)
        components_df = cluster_similar_texts(
            non_empty_df,
            non_empty_df.count() * config.banding.bands,
            texts_df,
            matcher,
            block_weight,
        )

        component = F.when(
            F.col("n_shingles") > 0, F.coalesce("component", "node")
        ).otherwise(F.col("document"))
        clustered_df = sketches_df.join(components_df, "node", "left").withColumn(
            "component", component
        )
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "document")
        canonical_df = clustered_df.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        component_id = F.col("first.doc_id").alias("component_id")
        is_canonical = (F.col("document") == F.col("first.document")).alias("is_keeper")
        joined_df = lookup_join(clustered_df, canonical_df, ["component"])
        return saved(
            joined_df.select(
                "doc_id", "document", "n_shingles", component_id, is_canonical
            )
        )

"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature over its character shingles. Lines that share an LSH bucket are verified by exact
Jaccard similarity, union-find merges the matches into connected components, and the first line of each is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, matrix_to_ragged, sanitize_utf8
from feedyard.llm.frames import (
    document_key,
    fingerprint,
    saved,
    saved_steps,
    split_by_candidate_keys,
    unnest_columns,
)
from feedyard.llm.linking import JaccardMatcher, cluster_similar_texts
from feedyard.llm.shingles import LshBanding, characters, minhash, compute_shingles
from feedyard.llm.tiles import BLOCK_WEIGHT
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import with_pushdown_barrier


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Lines match if their sets of ``width``-character shingles have a Jaccard similarity of at least ``percent``.

    The default banding has 99.8% recall for pairs exactly at the threshold, and 99.99% at a similarity of 0.85.
    A one-character edit changes up to ``width`` shingles, so short shingles let lines of about 49 characters or more
    still match after such an edit. Unrelated lines also share short shingles, so each band uses many rows.
    """

    width: int = 5
    percent: int = 80
    banding: LshBanding = LshBanding(bands=21, rows=6)

    def shingle(self, lines: pa.Array) -> Ragged:
        return compute_shingles(characters(sanitize_utf8(lines)), self.width)

    def buckets(self, lines: pa.Array) -> pa.Array:
        # MinHash only uses 32 bits of each shingle hash, so compute just those.
        hashes = compute_shingles(
            characters(sanitize_utf8(lines)), self.width, np.uint32
        )
        return matrix_to_ragged(
            self.banding.buckets(minhash(hashes, self.banding.minima))
        ).to_binary()


def dedup_lines(
    docs_df: DataFrame,
    config: FuzzyLineConfig = FuzzyLineConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their count as ``n_removed_lines``.

    In each component, the line with the lowest ``doc_id``, then the lowest position, is kept. No rows are dropped.

    - Lines are split on line feeds only. Blank lines are always kept, and lines shorter than a shingle require an exact
      match. Long lines are not truncated.
    - Null and empty texts are unchanged. A text becomes empty if all its lines are removed.
    - Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are
      treated as one document and get the same result.
    - Other columns pass through, except that an existing ``n_removed_lines`` is overwritten. Empty input gives empty output.
    """
    removals_df = _find_duplicate_lines(docs_df, config, block_weight)
    candidates_df, unaffected_df = split_by_candidate_keys(
        docs_df, document_key(), removals_df
    )
    rows_df = candidates_df.join(removals_df, "document", "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    rows_df = rows_df.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )
    # array_except is hash-based, so even a text with many lines is rebuilt in linear time.
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    updated_columns = {
        "row": F.col("row").withField("text", F.coalesce(deduped_text, "row.text")),
        "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    return unnest_columns(rows_df.withColumns(updated_columns), "n_removed_lines")


def _has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def _find_duplicate_lines(
    docs_df: DataFrame, config: FuzzyLineConfig, block_weight: int
) -> DataFrame:
    """Return one row per ``document`` with lines to remove, listing their positions in ``removed``."""
    spark = docs_df.sparkSession
    keyed_df = docs_df.select(
        "doc_id", document_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    lines_df = keyed_df.select(
        "doc_id", "document", F.posexplode_outer("lines").alias("place", "text")
    )
    lines_df = with_pushdown_barrier(
        lines_df.where(_has_word(F.col("text"))), {"node": fingerprint(F.col("text"))}
    )

    with saved_steps(spark, "line-dedup") as save:
        occurrences_df = save(lines_df.drop("text"))
        components_df = cluster_similar_texts(
            lines_df.select("node", F.octet_length("text").alias("size"), "text"),
            occurrences_df.count() * config.banding.bands,
            lines_df,
            JaccardMatcher(config.shingle, config.percent),
            block_weight,
            config.buckets,
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "document", "place"
        )
        exact_duplicates_df = (
            occurrences_df.groupBy("node").count().where(F.col("count") > 1)
        )
        component = F.coalesce("component", "node").alias("component")
        duplicate_nodes_df = save(
            exact_duplicates_df.join(components_df, "node", "full_outer").select(
                "node", component
            )
        )
        duplicates_df = save(
            lookup_join(occurrences_df, duplicate_nodes_df, ["node"], "inner").drop(
                "node"
            )
        )
        canonical_df = duplicates_df.groupBy("component").agg(
            F.min(sort_key).alias("keeper")
        )
        removed_df = lookup_join(duplicates_df, canonical_df, ["component"]).where(
            sort_key != F.col("keeper")
        )
        return saved(
            removed_df.groupBy("document").agg(F.collect_set("place").alias("removed"))
        )

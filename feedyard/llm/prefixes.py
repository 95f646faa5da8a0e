"""Split oversized candidate groups by their members' rarest shingles (prefix filtering; Xiao et al., WWW 2008).

A shared template or quoted passage sends a fraction of all texts containing it to the same bucket, however different
they are otherwise, and comparing them pairwise takes quadratic time. If all shingle sets are sorted in the same global
order, any two that meet the similarity threshold must share a shingle in their prefixes. Sorting rarest first fills
each prefix with the text's most distinctive shingles, so most texts end up with few or no candidates. The guarantee
holds for any order, so no matching pair is lost.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, ragged_ranges
from feedyard.llm.frames import (
    CheckpointFn,
    fingerprint_to_long,
    map_batches,
    iter_text_slices,
)
from feedyard.llm.shingles import to_sorted_sets
from feedyard.operators.lookup import anti_join, semi_join, lookup_join

Shingler = Callable[[pa.Array], Ragged]

# Tiled comparison shuffles a text once per block in its group. Beyond this many blocks, shuffling its prefix is cheaper.
OVERSIZED_GROUP_BLOCKS = 8

# Maximum number of hash slots for counting shingles (16 MB). A collision only overestimates a shingle's frequency.
MAX_HASH_SLOTS = 1 << 21

_ENTRIES_SCHEMA = "shingle long, node binary, label binary, weight int, size long, largest_partner long"


def split_oversized_groups(
    members: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold_percent: int,
    block_weight: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return ``members`` (``group``, ``node``, ``label``, ``weight``) with oversized groups split into smaller ones.

    A group is oversized if its weight, excluding its heaviest label, exceeds ``OVERSIZED_GROUP_BLOCKS`` blocks.
    ``texts`` must have one row per ``node`` with its ``text``. Two members of a group that have different labels and
    are at least ``threshold_percent`` similar still share a group afterwards.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    is_oversized = (
        F.sum("weight") - F.max("weight") > OVERSIZED_GROUP_BLOCKS * block_weight
    )
    oversized_groups = checkpoint(
        label_weights.groupBy("group")
        .agg(is_oversized.alias("crowded"))
        .where("crowded")
    )
    if oversized_groups.isEmpty():
        return members

    flagged = lookup_join(members, oversized_groups, ["group"])
    oversized_members = (
        flagged.where("crowded").select("node", "label", "weight").distinct()
    )
    oversized_members = checkpoint(
        oversized_members.join(texts.select("node", "text"), "node")
    )
    entries = checkpoint(_prefixes(oversized_members, shingler, threshold_percent))

    size_bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("largest_partner").alias("largest")
    )
    passes_size_filter = (F.col("smallest") <= F.col("largest_partner")) & (
        F.col("size") <= F.col("largest")
    )
    candidates = checkpoint(
        lookup_join(entries, size_bounds, ["shingle"])
        .where(passes_size_filter)
        .select("shingle", "node", "label", "weight")
    )
    # As with LSH bands, merge buckets with the same minimum member. Invert its id to distinguish new groups from old.
    bucket_groups = candidates.groupBy("shingle").agg(
        F.when(
            F.min("label") < F.max("label"),
            F.bitwise_not(F.min(fingerprint_to_long("node"))),
        ).alias("group")
    )
    regrouped = (
        lookup_join(candidates, bucket_groups.dropna(), ["shingle"], "inner")
        .select(*members.columns)
        .distinct()
    )
    # The new groups cover all pairs among oversized_members, so keep an original group only if it has another member.
    retained = semi_join(
        members, anti_join(members, oversized_members, ["node"]), ["group"]
    )
    return checkpoint(retained.union(regrouped))


def _prefixes(
    members: DataFrame, shingler: Shingler, threshold_percent: int
) -> DataFrame:
    """Return one row per ``shingle`` in each text's prefix.

    If that shingle is the first one two texts share, their overlap is at most the suffix starting there.
    ``largest_partner`` is the resulting upper bound on the other text's ``size``.
    """
    frequencies = _count_document_frequencies(members, shingler)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingle_sets in _iter_shingle_sets(batches, shingler):
            row_indices = shingle_sets.spread(np.arange(len(shingle_sets)))
            rarest_first = np.lexsort(
                (
                    shingle_sets.values,
                    frequencies[shingle_sets.values % len(frequencies)],
                    row_indices,
                )
            )
            size = shingle_sets.sizes[row_indices]
            suffix_size = (
                size
                - ragged_ranges(
                    np.zeros(len(shingle_sets), np.int64), shingle_sets.sizes
                ).values
            )
            in_prefix = 100 * suffix_size >= threshold_percent * size
            yield pa.record_batch(
                {"shingle": shingle_sets.values[rarest_first[in_prefix]].view(np.int64)}
                | {
                    name: rows[name].take(row_indices[in_prefix])
                    for name in ("node", "label", "weight")
                }
                | {
                    "size": size[in_prefix],
                    "largest_partner": (
                        suffix_size * (100 + threshold_percent) // threshold_percent
                        - size
                    )[in_prefix],
                }
            )

    return map_batches(members, extract_prefixes, _ENTRIES_SCHEMA)


def _count_document_frequencies(members: DataFrame, shingler: Shingler) -> np.ndarray:
    """Return shingle document frequencies, indexed by hash slot."""
    num_slots = min(
        members.select(F.sum(F.octet_length("text"))).first()[0] + 1, MAX_HASH_SLOTS
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for _, shingle_sets in _iter_shingle_sets(batches, shingler):
            np.add.at(counts, shingle_sets.values % num_slots, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    occupied_slots, totals = (
        map_batches(members, count_partition, "slot long, texts long")
        .groupBy("slot")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(num_slots, np.int64)
    frequencies[occupied_slots.to_numpy()] = totals
    return frequencies


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield batch[row_slice], to_sorted_sets(shingler(texts))

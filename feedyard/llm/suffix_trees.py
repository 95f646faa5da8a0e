"""Count a corpus's phrases using suffix subtrees that each fit a memory budget (ERA; Mansour et al., VLDB 2011).

A suffix starts at every word. Truncated to a few words, the suffixes form the leaves of a tree in which each node is a
phrase whose count is the sum over its leaves. The tree is partitioned vertically:

1. A pass over the corpus measures the bytes under each one-word prefix. Prefixes too large for a task are extended by
   a word and measured again until all fit. This handles skew, even if one word or phrase is a third of the corpus.
2. The prefixes are packed into groups that fill the memory budget.
3. Each task pre-aggregates identical suffixes and shuffles them to their groups. Each group builds its subtrees
   independently.

Prefix sizes are accumulated in a hash table whose size is bounded regardless of the vocabulary. Hashes are used only
for partitioning; words are compared as text, so all counts are exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, factorize, hash_integers, group_equal_runs
from feedyard.llm.frames import map_batches, release_memory, iter_text_slices

MEMORY_BUDGET = 128 << 20

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Limits the weight table, which is sent to every task, to 16 MB per prefix length.
MAX_HASH_SLOTS = 1 << 21

# Memory overhead per leaf (excluding its words), and the estimated leaf memory per byte of input text.
_LEAF_BYTES = 64
_BYTES_PER_TEXT_BYTE = 16

_SLOTS_PER_GROUP = 64
_MAX_TASKS = 1 << 20
_MAX_SUFFIXES_PER_BATCH = 1 << 19

_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
        )
    )
)

# Dictionary code of the empty word, used to pad a suffix past the end of its segment.
_END_CODE = 0


@dataclass(frozen=True)
class SuffixLeaves:
    """Truncated suffixes and their counts (``totals``). Each ``paths`` column is a language code, then word codes."""

    langs: pa.Array
    words: pa.Array
    paths: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_texts(cls, langs: pa.Array, texts: pa.Array, depth: int) -> Iterator[Self]:
        """Yield the suffixes of ``texts`` in bounded batches, merging duplicates within each batch."""
        raw = Ragged.of_bytes(texts)
        encoded_langs = langs.dictionary_encode()
        normalized = Ragged(
            np.frombuffer(
                raw.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
            ),
            raw.offsets,
        )
        segments = pc.split_pattern(normalized.to_binary(), "\n")
        tokens = pc.split_pattern(segments.flatten(), " ")
        words, codes = _dictionary_encode(tokens.flatten())
        segment_ids, codes = (
            pc.list_parent_indices(tokens).to_numpy()[codes != _END_CODE],
            codes[codes != _END_CODE],
        )
        segment_langs = encoded_langs.indices.to_numpy()[
            pc.list_parent_indices(segments).to_numpy()
        ]
        num_suffixes, codes, segment_ids = (
            len(codes),
            np.pad(codes, (0, depth)),
            np.pad(segment_ids, (0, depth)),
        )

        for start in range(0, num_suffixes, _MAX_SUFFIXES_PER_BATCH):
            stop = min(start + _MAX_SUFFIXES_PER_BATCH, num_suffixes)
            suffix_segments, lookaheads = segment_ids[start:stop], [
                slice(start + offset, stop + offset) for offset in range(depth)
            ]
            paths = np.stack(
                [
                    segment_langs[suffix_segments],
                    *(
                        np.where(
                            segment_ids[span] == suffix_segments, codes[span], _END_CODE
                        )
                        for span in lookaheads
                    ),
                ]
            )
            yield cls(
                encoded_langs.dictionary, words, paths, np.ones(stop - start, np.int64)
            ).merged()

    @classmethod
    def unpacked(cls, batches: Sequence[pa.RecordBatch]) -> Self:
        """Deserialise leaves from batches produced by ``packed``."""
        combined = pa.concat_batches(
            [batch.select(["lang", "words", "totals"]) for batch in batches]
        )
        totals = Ragged.of_bytes(combined["totals"], "<i8")
        langs = combined["lang"].dictionary_encode()
        words, codes = _dictionary_encode(
            pc.split_pattern(combined["words"], " ").flatten()
        )
        paths = np.vstack(
            [
                totals.spread(langs.indices.to_numpy()),
                codes.reshape(len(totals.values), -1).T,
            ]
        )
        return cls(langs.dictionary, words, paths, totals.values)

    def packed(self, groups: np.ndarray) -> pa.RecordBatch:
        """Serialise to one row per group and language. Leaves are ordered by first word to improve compression."""
        row_keys = groups * len(self.langs) + self.paths[0]
        order = np.argsort(
            factorize(row_keys).astype(np.int64) * len(self.words) + self.paths[1]
        )
        offsets = group_equal_runs(row_keys[order]).offsets
        first_leaves = order[offsets[:-1]]
        return pa.record_batch(
            {
                "group": groups[first_leaves].astype(np.int32),
                "lang": self.langs.take(self.paths[0, first_leaves]),
                "words": self._spelled(self.paths[1:, order], offsets),
                "totals": Ragged(self.totals[order], offsets).to_binary(),
            }
        )

    def merged(self) -> Self:
        """Merge duplicate leaves and sum their totals, using a mixed-radix key that is refactorised before overflow."""
        keys = self.paths[0].astype(np.int64)
        key_bound = len(self.langs)
        for word_codes in self.paths[1:]:
            if key_bound * len(self.words) >= 1 << 63:
                keys, key_bound = factorize(keys).astype(np.int64), len(keys)
            keys = keys * len(self.words) + word_codes
            key_bound = key_bound * len(self.words)
        node_ids = factorize(keys)
        representatives, totals = self._node_totals(node_ids, np.arange(len(node_ids)))
        return replace(self, paths=self.paths[:, representatives], totals=totals)

    def sizes(self) -> np.ndarray:
        """Return the memory in bytes that each leaf uses while its subtree is built."""
        return (
            pc.binary_length(self.words).to_numpy()[self.paths[1:]].sum(axis=0)
            + _LEAF_BYTES
        )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """For each prefix length from one word up, yield a hash of each leaf's language and prefix, stable across tasks."""
        hashes = _hash_values(self.langs)[self.paths[0]]
        word_hashes = _hash_values(self.words)
        for word_codes in self.paths[1:]:
            hashes = hash_integers(hashes + word_hashes[word_codes])
            yield hashes

    def nodes(
        self, root_depths: np.ndarray, min_count: int
    ) -> Iterator[pa.RecordBatch]:
        """Build the subtrees level by level, yielding the ``lang``, ``phrase`` and ``count`` of their nodes.

        ``root_depths`` is the depth of each leaf's subtree root. At or below the root, counts are complete, so nodes
        under ``min_count`` are pruned with their descendants. Nodes above the root also have leaves in other groups,
        so their partial counts are always emitted.
        """
        active = np.arange(len(self.totals))
        node_ids = factorize(self.paths[0])
        for depth, word_codes in enumerate(self.paths):
            if depth:
                has_word = word_codes[active] != _END_CODE
                active = active[has_word]
                node_ids = factorize(
                    node_ids[has_word].astype(np.int64) * len(self.words)
                    + word_codes[active]
                )
            representatives, counts = self._node_totals(node_ids, active)
            keep_mask = (counts >= min_count) | (root_depths[representatives] > depth)
            paths = self.paths[: depth + 1, representatives[keep_mask]]
            phrases = self._spelled(paths[1:], np.arange(keep_mask.sum() + 1)).cast(
                pa.string()
            )
            yield pa.record_batch(
                {
                    "lang": self.langs.take(paths[0]),
                    "phrase": phrases,
                    "count": counts[keep_mask],
                }
            )
            active = active[keep_mask[node_ids]]
            node_ids = node_ids[keep_mask[node_ids]]

    def _node_totals(
        self, node_ids: np.ndarray, leaf_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative leaf and the sum of the leaf totals for each node."""
        representatives, totals = np.zeros((2, node_ids.max(initial=-1) + 1), np.int64)
        representatives[node_ids] = leaf_indices
        np.add.at(totals, node_ids, self.totals[leaf_indices])
        return representatives, totals

    def _spelled(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ``codes`` into space-separated words, one value per column range in ``offsets``."""
        word_lists = pa.ListArray.from_arrays(
            pa.array(offsets * len(codes), pa.int32()), self.words.take(codes.T.ravel())
        )
        return pc.binary_join(word_lists, b" ")


@dataclass(frozen=True)
class PrefixPartitioning:
    """Maps each suffix to the root prefix of its subtree and to the group that builds that subtree.

    ``weights[level, slot]`` is the total bytes of the suffixes whose prefix of ``level + 1`` words hashes to ``slot``
    and whose shorter prefixes all hashed to slots exceeding the capacity ``room``. Slots that are not extended are laid
    out contiguously. Each group takes the slots starting within one ``room``-sized range, so it holds less than twice
    ``room``.
    """

    depth: int
    room: int
    weights: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, depth: int, memory_budget: int) -> Self:
        """Build a plan by extending prefixes until none is oversized or they reach ``depth`` words."""
        capacity, (text_bytes,) = (
            memory_budget // 2,
            docs.select(F.sum(F.octet_length("text"))).first(),
        )
        num_slots = min(
            _SLOTS_PER_GROUP
            * ((text_bytes or 0) * _BYTES_PER_TEXT_BYTE // capacity + 1),
            MAX_HASH_SLOTS,
        )
        plan = cls(depth, capacity, np.zeros((0, num_slots), np.int64))
        while len(plan.weights) < depth and (plan.weights > capacity).any(axis=1).all():
            plan = cls(
                depth, capacity, np.vstack([plan.weights, plan._weigh_next_level(docs)])
            )
        return plan

    @property
    def group_count(self) -> int:
        return int(self._lengths.sum()) // self.room + 1

    def roots(self, leaves: SuffixLeaves) -> np.ndarray:
        """Return the length in words of the root prefix of each leaf's subtree."""
        return self._settle(leaves)[0] + 1

    def groups(self, leaves: SuffixLeaves) -> np.ndarray:
        """Return each leaf's group. A slot that is still oversized at full depth is split across several groups."""
        level, slot, quotient = self._settle(leaves)
        weight = self.weights[level, slot]
        return (
            self._starts[level, slot]
            + quotient % np.where(weight > self.room, weight, 1)
        ) // self.room

    @cached_property
    def _lengths(self) -> np.ndarray:
        is_extended = (self.weights > self.room) & (
            np.arange(len(self.weights))[:, None] < self.depth - 1
        )
        return np.where(is_extended, 0, self.weights)

    @cached_property
    def _starts(self) -> np.ndarray:
        return self._lengths.cumsum().reshape(self.weights.shape) - self._lengths

    def _settle(
        self, leaves: SuffixLeaves
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the level, slot and hash quotient of each leaf's shortest prefix not known to be oversized."""
        prefixes = (
            np.divmod(hashes.view(np.int64), self.weights.shape[1])
            for hashes in leaves.prefix_hashes()
        )
        level, (quotient, slot) = np.zeros(len(leaves.totals), np.int64), next(prefixes)
        for current_level, (weights, (next_quotient, next_slot)) in enumerate(
            zip(self.weights, prefixes, strict=False)
        ):
            oversized = np.flatnonzero(
                (level == current_level) & (weights[slot] > self.room)
            )
            level[oversized], slot[oversized], quotient[oversized] = (
                current_level + 1,
                next_slot[oversized],
                next_quotient[oversized],
            )
        return level, slot, quotient

    def _weigh_next_level(self, docs: DataFrame) -> np.ndarray:
        next_level, num_slots = self.weights.shape

        def sum_slot_bytes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slot_bytes = np.zeros(num_slots, np.int64)
            for leaves in _read_leaves(batches, self.depth):
                level, slot, _ = self._settle(leaves)
                np.add.at(
                    slot_bytes, slot, np.where(level == next_level, leaves.sizes(), 0)
                )
            yield pa.record_batch(
                {
                    "slot": np.flatnonzero(slot_bytes),
                    "bytes": slot_bytes[slot_bytes > 0],
                }
            )

        occupied_slots, totals = (
            map_batches(docs, sum_slot_bytes, "slot long, bytes long")
            .groupBy("slot")
            .sum("bytes")
            .toArrow()
        )
        weights = np.zeros(num_slots, np.int64)
        weights[occupied_slots.to_numpy()] = totals
        return weights


def count_phrases(
    docs: DataFrame, depth: int, min_count: int, memory_budget: int = MEMORY_BUDGET
) -> DataFrame:
    """Return the ``count`` per ``lang`` of each ``phrase`` of up to ``depth`` words seen at least ``min_count`` times.

    ``docs`` must have a ``text`` column and a non-null ``lang`` column. ASCII letters are lowercased, words are split
    on spaces and tabs, and overlapping occurrences are all counted. The empty phrase is the root of the tree; its count
    is the total word count of the language.
    """
    docs = docs.select("lang", "text").toDF("lang", "text")
    plan = PrefixPartitioning.of(docs, depth, memory_budget)

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            leaves.packed(plan.groups(leaves))
            for leaves in _read_leaves(batches, depth)
        )

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = _merge_leaves(batches, plan.room)
        release_memory()
        yield from leaves.nodes(plan.roots(leaves), min_count)

    packed_df = map_batches(
        docs, partition_leaves, "group int, lang string, words binary, totals binary"
    )
    partitioned_df = packed_df.repartitionById(
        min(plan.group_count, _MAX_TASKS), "group"
    )
    partial_counts_df = partitioned_df.groupBy("group").applyInArrow(
        build_subtrees, "lang string, phrase string, count long"
    )
    return (
        partial_counts_df.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )


def _read_leaves(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[SuffixLeaves]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield from SuffixLeaves.of_texts(batch["lang"][row_slice], texts, depth)


def _merge_leaves(
    batches: Iterator[pa.RecordBatch], max_pending_bytes: int
) -> SuffixLeaves:
    """Combine a group's leaves. Very frequent leaves arrive from every task, so duplicates are merged incrementally."""
    buffered, pending_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes > max_pending_bytes:
            leaves = SuffixLeaves.unpacked(buffered).merged()
            buffered = [leaves.packed(np.zeros(len(leaves.totals), np.int64))]
            pending_bytes = 0
    return SuffixLeaves.unpacked(buffered)


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words, with the empty word at index 0, and each word's code."""
    encoded = pa.concat_arrays([pa.array([b""]), words]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _hash_values(values: pa.Array) -> np.ndarray:
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))

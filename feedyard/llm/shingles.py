"""Vectorised tokenisation, shingling and MinHash signatures for batches of texts.

Words are delimited by ASCII whitespace. Words and shingles are represented by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedyard.llm.arrays import (
    Ragged,
    factorize,
    hash_integers,
    sizes_to_offsets,
    ragged_ranges,
    iter_chunk_bounds,
)

# Hashing makes many passes over its input, so process it in chunks that fit in the CPU cache.
_CACHED_VALUES = 1 << 15

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket ID for each band of each MinHash signature."""
        buckets = hash_integers(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            buckets = hash_integers(
                buckets + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return buckets.view(np.int64)


def words(texts: pa.Array) -> Ragged:
    segments = pc.ascii_split_whitespace(texts)
    return _hash_pieces(segments, pc.greater(pc.binary_length(segments.flatten()), 0))


def lines(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's non-blank lines. Lines are split on line feeds only."""
    segments = pc.split_pattern(texts, "\n")
    return _hash_pieces(
        segments, pc.not_equal(pc.ascii_ltrim_whitespace(segments.flatten()), "")
    )


def characters(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    code_points = np.frombuffer(
        str(Ragged.of_bytes(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return Ragged(code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy()))


def compute_shingles(tokens: Ragged, width: int, dtype: type = np.uint64) -> Ragged:
    """Hash each sliding window of ``width`` tokens, in order. A shorter row yields one shingle, an empty row none."""
    counts = np.maximum(tokens.sizes - width + 1, tokens.sizes > 0)
    chunks = [
        _hash_windows(tokens.between(start, stop), width, dtype)
        for start, stop in iter_chunk_bounds(tokens.offsets, _CACHED_VALUES)
    ]
    return Ragged(np.concatenate(chunks), sizes_to_offsets(counts))


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    values = rows.values.copy()
    for start, stop in pairwise(rows.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.offsets] = True
    return Ragged(values, rows.offsets).where(is_first[:-1])


def flag_repeated_ngrams(tokens: Ragged, width: int) -> np.ndarray:
    """Flag the units that lie in a window of ``width`` that occurs more than once in their row."""
    ngrams = compute_shingles(tokens, width)
    codes = factorize(
        ngrams.values + ngrams.spread(hash_integers(np.arange(len(ngrams))))
    )
    starts = ragged_ranges(tokens.offsets[:-1], ngrams.sizes).values[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(tokens.values), bool)
    for offset in range(width):
        is_repeated[starts + offset] = True
    return is_repeated


def minhash(rows: Ragged, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` 32-bit values for each row, or all zeros for an empty row.

    Each permutation contributes two values, its minimum and its maximum (min-max hashing; Ji et al., ICDM 2013).
    """
    multipliers = hash_integers(np.arange(1, (num_hashes + 1) // 2 + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((len(rows), num_hashes), np.uint32)
    for start, stop in iter_chunk_bounds(rows.offsets, 2 * _CACHED_VALUES):
        chunk = rows.between(start, stop)
        non_empty = np.flatnonzero(chunk.sizes)
        hashes = chunk.values.astype(np.uint32) | np.uint32(1)
        starts = chunk.offsets[non_empty]
        permuted = np.empty_like(hashes)
        extrema = np.empty((2 * len(multipliers), len(non_empty)), np.uint32)
        for multiplier, minima, maxima in zip(
            multipliers, extrema[::2], extrema[1::2], strict=True
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=minima
            )
            np.maximum.reduceat(permuted, starts, out=maxima)
        signatures[start + non_empty] = extrema[:num_hashes].T
    return signatures


def _hash_pieces(segments: pa.ListArray, keep_mask: pa.BooleanArray) -> Ragged:
    encoded = segments.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    segment_hashes = Ragged(
        hashes[encoded.indices.to_numpy()],
        sizes_to_offsets(segments.value_lengths().to_numpy()),
    )
    return segment_hashes.where(keep_mask.to_numpy(zero_copy_only=False))


def _hash_windows(tokens: Ragged, width: int, dtype: type) -> np.ndarray:
    # Zero-pad short rows to one full window. Increment the tokens so that they do not collide with the padding.
    padding = np.where(tokens.sizes > 0, np.maximum(width - tokens.sizes, 0), 0)
    values = tokens.values.astype(dtype, copy=False) + dtype(1)
    if padding.any():
        values = np.insert(values, np.repeat(tokens.offsets[1:], padding), 0)
    num_windows = max(len(values) - width + 1, 0)
    rolling_hashes = values[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= _ROLLING_HASH_MULTIPLIER.astype(dtype)
        rolling_hashes += values[offset : offset + num_windows]
    is_within_row = np.ones(len(values), bool)
    is_within_row[
        np.cumsum(tokens.sizes + padding)[tokens.sizes > 0, None] - np.arange(1, width)
    ] = False
    return hash_integers(rolling_hashes[is_within_row[:num_windows]], dtype)

"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 and MurmurHash3 finalisers.
_HASH_FINALISERS = {
    np.uint64: ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), 31),
    np.uint32: ((16, 0x85EBCA6B), (13, 0xC2B2AE35), 16),
}


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: np.dtype | str = "u1") -> Self:
        """View an Arrow string or binary array without nulls as rows of ``dtype``."""
        array = array.cast(pa.large_binary())
        dtype = np.dtype(dtype)
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values.view(dtype), (offsets - offsets[0]) // dtype.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one item per row to every value in that row."""
        return np.repeat(per_row, self.sizes)

    def total(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a boolean or integer array aligned with ``values``."""
        totals = np.zeros(len(self), np.int64)
        is_non_empty = self.sizes > 0
        totals[is_non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][is_non_empty], dtype=np.int64
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], sizes_to_offsets(self.total(mask)))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        value_indices = ragged_ranges(
            self.offsets[row_indices], self.sizes[row_indices]
        )
        return Ragged(self.values[value_indices.values], value_indices.offsets)

    def between(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(self.values.tobytes())
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(array: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """View one or more binary values of equal length as the rows of a matrix."""
    return Ragged.of_bytes(array, dtype).values.reshape(len(array), -1)


def group_equal_runs(values: np.ndarray) -> Ragged:
    """Return one row for each run of consecutive equal values."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return Ragged(
        values,
        (
            np.concatenate([[0], starts, [len(values)]])
            if len(values)
            else np.zeros(1, np.int64)
        ),
    )


def iter_chunk_bounds(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row bounds of chunks with at most ``max_values`` values. A longer row is its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return (
        (values if isinstance(values, pa.Array) else pa.array(values))
        .dictionary_encode()
        .indices.to_numpy()
    )


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def hash_integers(values: np.ndarray, dtype: type = np.uint64) -> np.ndarray:
    """Hash integers to unsigned 64-bit or 32-bit values with a bijective mixing function."""
    hashes, (*rounds, final_shift) = values.astype(dtype), _HASH_FINALISERS[dtype]
    for shift, multiplier in rounds:
        hashes ^= hashes >> dtype(shift)
        hashes *= dtype(multiplier)
    hashes ^= hashes >> dtype(final_shift)
    return hashes


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sanitize_utf8(array: pa.Array) -> pa.Array:
    """Convert strings or bytes to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    raw = array.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in raw.to_pylist()], pa.string()
        )

"""Ragged arrays stored as flat NumPy values and offsets, to avoid allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into contiguous slices, each with a total weight below `limit` when its last element is excluded."""
    bucket_ids = lengths_to_offsets(weights)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(weights)]
    return map(slice, bounds, bounds[1:])


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    if not len(duplicates):
        return np.zeros(0, np.int64)
    return (
        pc.indices_nonzero(pc.is_in(values, pa.array(duplicates)))
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length lists, where list n is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View the bytes of each element of an Arrow string or binary array as a list of `dtype` values."""
        _, offsets, data = array.buffers()
        is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
            array.type
        )
        bounds = np.frombuffer(
            offsets, np.int64 if is_large else np.int32, array.offset + len(array) + 1
        )[array.offset :]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]).astype(np.int64) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> Self:
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().to_numpy()),
        )

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), np.result_type(self.values, np.int64)
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def window_starts(self, width: int) -> "Ragged":
        """For each list, return the start indices in `values` of its sliding windows of size `width`."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def distinct(self) -> tuple[np.ndarray, "Ragged"]:
        """Dictionary-encode the lists, returning each list's dictionary index and the distinct lists."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.indices.to_numpy(), Ragged.from_binary(
            encoded.dictionary, self.values.dtype
        )

"""Ragged arrays stored as NumPy values and offsets, for vectorised processing of Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: ArrayLike) -> "Ragged":
        """Split `values` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: DTypeLike) -> "Ragged":
        """Interpret each byte string as a row of packed `dtype` values."""
        sizes = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls.of_sizes(np.frombuffer(b"".join(rows), dtype), sizes)

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View an Arrow string or binary array without nulls as rows of packed `dtype` values."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: pa.ListArray) -> "Ragged":
        """View a numeric Arrow list array as rows. Null lists are treated as empty."""
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(rows.flatten().to_numpy(), sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `terms`, which has one entry per value."""
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the `lookup_table` row it indexes, flattening within each row."""
        gathered = Ragged.from_binary(
            lookup_table.to_binary().take(self.values), lookup_table.values.dtype
        )
        return Ragged(gathered.values, gathered.bounds[self.bounds])

    def padded(self, width: int) -> np.ndarray:
        """Return a dense matrix with each row zero-padded or truncated to `width`."""
        if (self.sizes == width).all():
            return self.values.reshape(len(self), width)
        sizes = np.minimum(self.sizes, width)
        rows = np.zeros((len(self), width), self.values.dtype)
        rows[np.arange(width) < sizes[:, None]] = self.values[
            concat_ranges(self.bounds[:-1], sizes)
        ]
        return rows

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

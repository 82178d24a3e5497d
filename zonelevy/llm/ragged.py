"""Ragged arrays stored as NumPy values and offsets, for vectorized processing of whole Arrow batches."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets_from_lengths(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds

    @staticmethod
    def of_lists(rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return Ragged(
            np.fromiter(chain.from_iterable(rows), dtype), offsets_from_lengths(lengths)
        )

    @staticmethod
    def of_spans(
        values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        return Ragged(
            values[concat_ranges(starts, lengths)], offsets_from_lengths(lengths)
        )

    @staticmethod
    def of_bytes(column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Reinterpret the bytes of a string or binary array as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return Ragged(values, (bounds - bounds[0]) // values.itemsize)

    @staticmethod
    def of_characters(texts: pa.Array) -> "Ragged":
        """Decode strings into rows of code points. Nulls become empty rows."""
        joined = str(Ragged.of_bytes(texts).values.data, "utf-8")
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return Ragged(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32),
            offsets_from_lengths(lengths),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return concat_ranges(0, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given values."""
        return Ragged(values, self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.of_spans(self.values, self.bounds[indices], self.lengths[indices])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows, delimited by ``bounds``, into a single row."""
        return Ragged(self.values, self.bounds[bounds])

    def followed_by(self, other: "Ragged") -> "Ragged":
        return Ragged(
            np.append(self.values, other.values),
            np.append(self.bounds, other.bounds[1:] + self.bounds[-1]),
        )

    def padded(self, fill_value: int, before: int, after: int) -> "Ragged":
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``fill_value``."""
        bounds = offsets_from_lengths(self.lengths + before + after)
        values = np.full(bounds[-1], fill_value, self.values.dtype)
        values[concat_ranges(bounds[:-1] + before, self.lengths)] = self.values
        return Ragged(values, bounds)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. For booleans, this is the count of true values."""
        non_empty = np.flatnonzero(self.lengths)
        non_empty_sums = np.add.reduceat(self.values, self.bounds[non_empty])
        sums = np.zeros((len(self), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows in order of first appearance, and the inverse indices that reconstruct the input."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.of_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes or code points to an Arrow string array."""
        if self.values.dtype == np.uint8:
            return self.to_binary().cast(pa.string())
        encoded = np.frombuffer(
            str(self.values.astype(np.uint32).data, "utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
        return Ragged(encoded, byte_offsets[self.bounds]).to_strings()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

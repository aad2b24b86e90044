"""Ragged arrays stored as NumPy values and offsets, for processing batches of text without looping over words."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_COLUMN_BATCH_SIZE = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group structs of ``fields`` into ``n_rows`` lists by ``row_indices``, which must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), structs
    )


class Ragged(NamedTuple):
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """View a string or binary column as ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> "Ragged":
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: str) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(list(map(len, rows))),
        )

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows, dtype=dtype), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [self.row(index) for index in range(self.n_rows)]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def keep(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(self.count(mask)))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def in_common(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of distinct rows. Values must be unique within a row.

        Uses a matrix product over the values found in at least two rows, which is efficient when rows are in many pairs.
        """
        (left, left_inverse), (right, right_inverse) = (
            np.unique(side, return_inverse=True) for side in (left_rows, right_rows)
        )
        unique_rows = np.union1d(left, right)
        sets = self.take(unique_rows)
        codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        row_indices = sets.owners()[is_shared[codes]]
        col_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        counts = np.zeros((len(left), len(right)), np.int64)
        for batch_start in range(0, np.count_nonzero(is_shared), _COLUMN_BATCH_SIZE):
            in_batch = (col_indices >= batch_start) & (
                col_indices < batch_start + _COLUMN_BATCH_SIZE
            )
            incidence = np.zeros(
                (len(unique_rows), col_indices[in_batch].max() - batch_start + 1),
                np.float32,
            )
            incidence[row_indices[in_batch], col_indices[in_batch] - batch_start] = 1
            counts += (
                incidence[np.isin(unique_rows, left)]
                @ incidence[np.isin(unique_rows, right)].T
            ).astype(np.int64)
        return counts[left_inverse, right_inverse]


def dictionary_encode_parts(parts: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode each row's parts, skipping blank ones, and return the indices and the dictionary."""
    encoded = parts.flatten().dictionary_encode()
    codes = Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(parts.value_lengths().to_numpy())
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    return (
        codes if has_word.all() else codes.keep(has_word[codes.values])
    ), encoded.dictionary


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF, CR) and encode them with `dictionary_encode_parts`."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))

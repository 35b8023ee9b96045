"""NumPy and Arrow helpers for processing rows in size-bounded blocks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per block. Texts are never split, so a long one can exceed it.
BLOCK_BYTES = 2**20


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged byte array. Nulls become empty rows."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)
    return RaggedArray(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_ragged_values(lists: pa.Array) -> RaggedArray:
    """Convert a numeric list column to a ragged array. Nulls become empty rows."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def make_structured_array(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from field arrays, broadcasting any scalars."""
    records = np.empty(np.broadcast(*fields.values()).shape, kind)
    for name in kind.names:
        records[name] = fields[name]
    return records


def pack_binary(rows: RaggedArray) -> pa.LargeBinaryArray:
    """Pack each row's numbers or records into one binary value that Spark treats as opaque."""
    return RaggedArray(
        rows.values.view(np.uint8), rows.bounds * rows.values.itemsize
    ).to_binary()


def unpack_binary(column: pa.Array, kind: np.dtype) -> RaggedArray:
    """Unpack a column produced by :func:`pack_binary` into values of dtype ``kind``."""
    data, offsets = to_ragged_bytes(column)
    return RaggedArray(data.view(kind), offsets // kind.itemsize)


def build_struct_lists(
    rows: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group structs into ``num_rows`` lists by the indices in ``rows``, which must be sorted."""
    structs = pa.record_batch(fields).to_struct_array()
    return RaggedArray(
        structs, np.searchsorted(rows, np.arange(num_rows + 1))
    ).to_lists()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair (i, step) with ``0 <= step < counts[i]``, as two arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def block_slices(values: pa.Array, block_size: int = BLOCK_BYTES) -> list[slice]:
    """Split a text or list column into slices of about ``block_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    block_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // block_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks with about ``block_size`` bytes or elements in ``column``."""
    for batch in batches:
        yield from (batch[block] for block in block_slices(batch[column], block_size))


def map_blocks(func: Callable[..., Mapping], *columns: pa.Array) -> pa.StructArray:
    """Apply ``func`` in blocks sized by the first column and return its fields as structs."""
    results = [
        pa.record_batch(func(*(column[block] for column in columns))).to_struct_array()
        for block in block_slices(columns[0])
    ]
    return pa.concat_arrays(results)

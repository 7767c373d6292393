"""Helpers for storing variable-length strings and lists in flat NumPy arrays.

``offsets`` always holds n + 1 ascending positions, where list i spans offsets[i]:offsets[i + 1].
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def look_up(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys``, returning match indices into ``queries`` and into ``keys``."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    key_indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    match_indices = np.flatnonzero(keys[key_indices] == queries)
    return match_indices, key_indices[match_indices]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``, excluding the last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting any text."""
    return (
        texts[row_slice] for row_slice in slice_by_size(byte_lengths(texts) + 1, limit)
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes of ``column`` without splitting any row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(byte_lengths(batch[column]) + 1, limit)
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``. Nulls are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def partial_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling other schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def pack_groups(
    entries: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return distinct group ids and each group's entries as one binary value for a cheap shuffle."""
    order = np.argsort(group_ids, kind="stable")
    offsets = run_offsets(group_ids[order])
    packed = binary_array(entries[order].view(np.uint8), offsets * entries.itemsize)
    return group_ids[order[offsets[:-1]]].astype(np.int64), packed


def unpack_groups(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked entries and the index of the packed value each one came from."""
    data, offsets = flatten_bytes(packed.combine_chunks())
    return data.view(dtype), parent_indices(offsets // dtype.itemsize)


def append_sentinels(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each list so that matches cannot cross list boundaries."""
    num_lists = len(offsets) - 1
    with_sentinels = np.insert(
        symbols.astype(np.int32) + num_lists, offsets[1:], np.arange(num_lists)
    )
    return with_sentinels, offsets + np.arange(num_lists + 1)

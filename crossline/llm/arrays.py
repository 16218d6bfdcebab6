"""NumPy and Arrow helpers for vectorised operations on variable-length rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES, row_overhead_bytes: int = 128
) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of consecutive slices of up to ``max_bytes``.

    An oversized value gets its own slice. ``row_overhead_bytes`` is added to the size of each value,
    which also bounds the number of rows per slice.
    """
    cumulative_bytes = sizes_to_offsets(
        pc.binary_length(values).to_numpy() + row_overhead_bytes
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
            )
            - 1,
        )
        yield start, end - start
        start = end


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``texts`` small enough to allocate arrays with one entry per byte."""
    return (texts.slice(*bounds) for bounds in slice_bounds(texts, max_bytes))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which ``column`` holds about ``max_bytes``.

    Unused memory is released after the last slice, as an idle worker would otherwise retain it.
    """
    for batch in batches:
        yield from (
            batch.slice(*bounds) for bounds in slice_bounds(batch[column], max_bytes)
        )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element i holds ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` over all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row's elements, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and each that differs from its predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true elements, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed

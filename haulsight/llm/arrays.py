"""Small NumPy and Arrow helpers for the work inside a task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (the SplitMix64 generator's step)."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in any of ``keys``."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """One value for every window of ``width`` elements, in a logarithmic number of passes.

    ``combine(left, right, shift)`` joins two windows that start ``shift`` apart. They overlap in
    the last pass, unless ``width`` is a power of two.
    """
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], shift)
        covered += shift
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width`` elements."""
    return sliding_reduce(values, width, lambda left, right, _: np.minimum(left, right))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every window of ``width`` 64-bit hashes."""
    factors = iter(splitmix64(np.arange(64)) | np.uint64(1))
    return sliding_reduce(
        hashes, width, lambda left, right, _: left * next(factors) + right
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open intervals cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of non-null lists, and the length of each list."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy(), whole.value_lengths().to_numpy()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings that byte ``offsets`` cut out of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            yield pa.concat_batches(held)
            held, count = [], 0
    if count:
        yield pa.concat_batches(held)


def release_memory() -> None:
    """Give freed memory back to the system. A reused worker would else stay at its peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)

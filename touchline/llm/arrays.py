"""Small array helpers for the work that operators do inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and the first one of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges with these starts and sizes, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive items of these sizes, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """True for the first element, and wherever a key differs from the element before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def get_run_start_indices(heads: np.ndarray) -> np.ndarray:
    """For each element, the index of the last true one of `heads` up to it."""
    return np.flatnonzero(heads)[np.cumsum(heads) - 1]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive index ranges whose sizes add up to `limit`, plus one item."""
    firsts = np.flatnonzero(mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*firsts.tolist(), len(sizes)])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with `limit` bytes of `text`, plus one row."""
    for batch in batches:
        for low, high in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(low, high - low)
    # Workers are reused, and would otherwise hold this task's peak through all later jobs.
    pa.default_memory_pool().release_unused()


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values."""

    def append(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        return left * np.uint64(pow(_HASH_BASE, shift, 2**64)) + right

    hashes = (
        _reduce_sliding_windows(values.astype(np.uint64), width, append)
        * _HASH_MULTIPLIER
    )
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    return _reduce_sliding_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The stretches of `data` between these positions, as an array of `bytes`."""
    cut = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(cut, object, len(starts))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of `data` as an Arrow array that is cut at these byte `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Combine overlapping windows into ones twice as wide, until they are `width` wide."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], shift)
        covered += shift
    return values

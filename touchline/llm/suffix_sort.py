"""Deep-shallow suffix sorting, vectorized across groups of suffixes.

Multikey quicksort orders suffixes by their first few bytes, which is enough for most of them. The
remaining groups share long prefixes and are sorted with blind tries, which test only the bits where
suffixes branch and read each suffix in full just once (Manzini and Ferragina, "Engineering a
lightweight suffix array construction algorithm", 2004).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    get_parent_indices,
    concat_ranges,
)

# Number of bytes that quicksort compares as a single symbol.
SYMBOL_BYTES = 8

_SHALLOW_DEPTH = 16
_TRIE_LEAVES = 32
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class SuffixArray(NamedTuple):
    """Sorted suffix positions, with a mask of the suffixes that differ from their predecessor."""

    positions: np.ndarray
    differs: np.ndarray


def sort_suffixes(
    data: bytes, positions: np.ndarray, group_sizes: np.ndarray, depth: int
) -> SuffixArray:
    """Sort each consecutive group of suffix `positions` in `data` by their first `depth` bytes.

    `depth` must be at least `SYMBOL_BYTES`, and every suffix must be at least `depth` bytes long.
    The first suffix of each group is always marked in `differs`.
    """
    result = SuffixArray(positions.copy(), np.ones(len(positions), bool))
    starts, sizes = _quicksort(data, result, group_sizes, depth)
    if len(sizes):
        indices = concat_ranges(starts, sizes)
        paths = _compute_trie_paths(data, result.positions[indices], sizes, depth)
        sort_keys = get_parent_indices(sizes) << _TRIE_LEAVES | paths
        order = np.argsort(sort_keys, kind="stable")
        result.positions[indices] = result.positions[indices[order]]
        result.differs[indices] = mark_run_starts(sort_keys[order])
    return result


def _quicksort(
    data: bytes, suffix_array: SuffixArray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run three-way quicksort to the shallow depth; return the unsorted groups' starts and sizes.

    A group too large for a trie is partitioned further, until it fits or all its suffixes are equal.
    """
    symbols = np.ndarray(
        max(len(data) - SYMBOL_BYTES + 1, 0), ">u8", data, strides=(1,)
    )
    rng = np.random.default_rng(0)
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    deep_starts = [starts[:0]]
    deep_sizes = [sizes[:0]]
    while len(sizes):
        all_equal = (sizes > 1) & (depths >= max_depth)
        suffix_array.differs[
            concat_ranges(starts[all_equal] + 1, sizes[all_equal] - 1)
        ] = False
        is_unsorted = (sizes > 1) & ~all_equal
        is_deep = is_unsorted & (depths >= _SHALLOW_DEPTH) & (sizes <= _TRIE_LEAVES)
        deep_starts.append(starts[is_deep])
        deep_sizes.append(sizes[is_deep])
        shallow = np.flatnonzero(is_unsorted & ~is_deep)
        starts = starts[shallow]
        sizes = sizes[shallow]
        depths = depths[shallow]

        indices = concat_ranges(starts, sizes)
        group = get_parent_indices(sizes)
        suffixes = suffix_array.positions[indices]
        # The last symbol overlaps the previous one to avoid reading past `max_depth`.
        offsets = np.minimum(depths, max_depth - SYMBOL_BYTES)
        keys = symbols[suffixes + offsets[group]].astype(np.uint64)
        pivot = keys[
            sizes_to_offsets(sizes)[:-1] + (sizes * rng.random()).astype(np.int64)
        ][group]
        bucket_ids = 3 * group + (keys >= pivot) + (keys > pivot)
        suffix_array.positions[indices] = suffixes[
            np.argsort(bucket_ids, kind="stable")
        ]

        bucket_sizes = np.bincount(bucket_ids)
        pending = np.flatnonzero(bucket_sizes > 1)
        starts = indices[sizes_to_offsets(bucket_sizes)[pending]]
        sizes = bucket_sizes[pending]
        depths = depths[pending // 3] + SYMBOL_BYTES * (pending % 3 == 1)
    return np.concatenate(deep_starts), np.concatenate(deep_sizes)


def _compute_trie_paths(
    data: bytes, suffixes: np.ndarray, sizes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Build a binary blind trie per group and return each suffix's root-to-leaf path as an integer.

    The n-th suffixes of all groups are inserted in one step. Suffix i is assigned leaf ~i and
    internal node i, except that the node of a group's first suffix stores the root pointer.
    """
    text = np.frombuffer(data, np.uint8)
    windows = sliding_window_view(text, max_depth)
    starts = sizes_to_offsets(sizes)[:-1]
    branch_bit = np.zeros(len(suffixes), np.int64)
    children = np.zeros(2 * len(suffixes), np.int64)
    children[2 * starts] = ~starts

    def get_bit(suffix: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return text[suffixes[suffix] + (bit_index >> 3)] >> (7 - (bit_index & 7)) & 1

    def traverse(
        root: np.ndarray, suffix: np.ndarray, stop_bit: np.ndarray | None = None
    ):
        """Follow each suffix to a leaf, or to the first node branching at or after `stop_bit`."""
        edge = 2 * root
        path = np.zeros(len(suffix), np.int64)
        active = np.arange(len(suffix))
        for level in reversed(range(_TRIE_LEAVES)):
            active = active[children[edge[active]] >= 0]
            if stop_bit is not None:
                active = active[branch_bit[children[edge[active]]] < stop_bit[active]]
            if not len(active):
                break
            node = children[edge[active]]
            side = get_bit(suffix[active], branch_bit[node])
            edge[active] = 2 * node + side
            path[active] |= side << level
        return edge, path

    root, active_sizes = starts, sizes
    for i in range(1, sizes.max()):
        root, active_sizes = root[active_sizes > i], active_sizes[active_sizes > i]
        nearest = ~children[traverse(root, root + i)[0]]
        diff = windows[suffixes[root + i]] ^ windows[suffixes[nearest]]
        byte_index = (diff != 0).argmax(axis=1)
        diff_bits = diff[np.arange(len(root)), byte_index]
        is_new = diff_bits != 0
        new_node = root[is_new] + i
        split_bit = (8 * byte_index + _LEADING_ZEROS[diff_bits])[is_new]
        edge, side = traverse(root[is_new], new_node, split_bit)[0], get_bit(
            new_node, split_bit
        )
        branch_bit[new_node] = split_bit
        children[2 * new_node + side], children[2 * new_node + 1 - side] = (
            ~new_node,
            children[edge],
        )
        children[edge] = new_node
    return traverse(np.repeat(starts, sizes), np.arange(len(suffixes)))[1]

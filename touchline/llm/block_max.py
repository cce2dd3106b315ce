"""Exact k-nearest-neighbor search by cosine similarity, using a block-max inverted index.

Examples are split into blocks, and each term's posting list stores its maximum weight per block.
This gives an upper bound on a query's score in each block. A query scans blocks in descending order
of that bound and stops at the first that cannot beat its k-th best score (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", 2011; Mallia et al., "Block-max pruning", 2024).
"""

from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    get_parent_indices,
    concat_ranges,
    chunk_by_size,
)

_CELLS_PER_BATCH = 1 << 19


class Vectors(NamedTuple):
    """Sparse vectors with positive weights. Vector i has `sizes[i]` `terms` and `weights`."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        entry_idx = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return Vectors(
            self.sizes[indices], self.terms[entry_idx], self.weights[entry_idx]
        )

    def scaled(self, term_weights: np.ndarray) -> "Vectors":
        """Multiply by `term_weights`, drop zero entries and L2-normalize each vector."""
        weights = self.weights * term_weights[self.terms]
        is_positive = weights > 0
        row_idx = get_parent_indices(self.sizes)[is_positive]
        weights = weights[is_positive]
        norms = np.sqrt(np.bincount(row_idx, weights**2))
        sizes = np.bincount(row_idx, minlength=len(self.sizes))
        return Vectors(sizes, self.terms[is_positive], weights / norms[row_idx])


class BlockMaxIndex:
    """Inverted index over L2-normalized `examples` with term IDs below `n_terms`.

    A cell is a (term, block) pair. Only cells with postings are stored, so the index size scales
    with the number of nonzero entries rather than the vocabulary size.
    """

    def __init__(self, examples: Vectors, n_terms: int, block_size: int = 64):
        self._block_size = block_size
        self._blocks = len(examples.sizes) // block_size + 1
        self._examples = _order_by_top_term(examples)
        sizes, terms, weights = examples.take(self._examples)

        block_ids, positions = np.divmod(get_parent_indices(sizes), block_size)
        cell_ids = terms.astype(np.int64) * self._blocks + block_ids
        order = np.argsort(cell_ids, kind="stable")
        self._places = positions[order].astype(np.int32)
        self._weights = weights[order]
        cell_starts = np.flatnonzero(mark_run_starts(cell_ids[order]))
        self._cells = cell_ids[order[cell_starts]]
        self._starts = np.append(cell_starts, len(order))
        self._maxima = np.maximum.reduceat(self._weights, cell_starts)
        self._cell_blocks = self._cells % self._blocks
        self._term_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._blocks
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `k` nearest examples and their cosine similarities, best first.

        Examples that share no term with the query are excluded, and results are padded with index
        -1 and similarity 0. Tie-breaking does not depend on the other queries in the batch.
        """
        neighbors = np.full((len(queries.sizes), k), -1)
        similarities = np.zeros(neighbors.shape)
        cell_counts = (queries.sizes + 1) * max(self._blocks, self._block_size)
        for start, end in chunk_by_size(cell_counts, _CELLS_PER_BATCH):
            rows = start + np.flatnonzero(queries.sizes[start:end])
            neighbors[rows], similarities[rows] = self._search(queries.take(rows), k)
        return np.append(self._examples, -1)[neighbors], similarities

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._ceilings(queries)
        neighbors = np.full((len(upper_bounds), k), -1)
        similarities = np.zeros(neighbors.shape)
        active = np.arange(len(upper_bounds))
        for block_ids in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            active = active[
                upper_bounds[active, block_ids[active]] > similarities[active, -1]
            ]
            if not len(active):
                break
            scores = self._score(queries.take(active), block_ids[active])
            improved = scores.max(axis=1) > similarities[active, -1]
            rows = active[improved]
            candidates = block_ids[rows, None] * self._block_size + np.arange(
                self._block_size
            )
            scores = np.hstack([similarities[rows], scores[improved]])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            neighbors[rows] = np.take_along_axis(
                np.hstack([neighbors[rows], candidates]), top_k, axis=1
            )
            similarities[rows] = np.take_along_axis(scores, top_k, axis=1)
        return neighbors, similarities

    def _ceilings(self, queries: Vectors) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        starts = self._term_cells[queries.terms]
        counts = self._term_cells[queries.terms + 1] - starts
        cell_idx = concat_ranges(starts, counts)
        flat_idx = (
            np.repeat(get_parent_indices(queries.sizes) * self._blocks, counts)
            + self._cell_blocks[cell_idx]
        )
        products = np.repeat(queries.weights, counts) * self._maxima[cell_idx]
        upper_bounds = np.bincount(
            flat_idx, products, len(queries.sizes) * self._blocks
        )
        return upper_bounds.reshape(-1, self._blocks)

    def _score(self, queries: Vectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to the examples in its block from the postings."""
        query_idx = get_parent_indices(queries.sizes)
        cell_ids = queries.terms.astype(np.int64) * self._blocks + block_ids[query_idx]
        starts = self._starts[np.searchsorted(self._cells, cell_ids)]
        counts = self._starts[np.searchsorted(self._cells, cell_ids, "right")] - starts
        postings = concat_ranges(starts, counts)
        flat_idx = (
            np.repeat(query_idx * self._block_size, counts) + self._places[postings]
        )
        products = np.repeat(queries.weights, counts) * self._weights[postings]
        return np.bincount(
            flat_idx, products, len(block_ids) * self._block_size
        ).reshape(len(block_ids), -1)


def _order_by_top_term(examples: Vectors) -> np.ndarray:
    """Argsort examples by their top term and its weight, which keeps the block maxima tight."""
    row_idx = get_parent_indices(examples.sizes)
    top_entries = np.lexsort((-examples.weights, row_idx))[mark_run_starts(row_idx)]
    sort_keys = np.zeros((2, len(examples.sizes)))
    sort_keys[:, row_idx[top_entries]] = (
        examples.weights[top_entries],
        examples.terms[top_entries],
    )
    return np.lexsort(sort_keys)

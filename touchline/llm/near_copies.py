"""Cluster near-duplicates in a bounded set of texts using MinHash signatures.

The fraction of matching values in two signatures estimates the Jaccard similarity of their texts'
three-word shingles (Broder, "On the resemblance and containment of documents", 1997). Unlike a
SimHash threshold of a few bits, this still matches short texts in which some words were changed.
"""

import numpy as np
import pyarrow as pa
import xxhash

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    hash_ngrams,
    get_run_start_indices,
    concat_ranges,
)

SIGNATURE_SIZE = 64
_BAND_SIZE = 2
_SHINGLE_WORDS = 3


def compute_minhash_signatures(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    """Return `SIGNATURE_SIZE` MinHash values per text, splitting `words` by `word_counts`.

    Texts shorter than a shingle are padded to form a single shingle.
    """
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
    offsets = sizes_to_offsets(np.maximum(word_counts, _SHINGLE_WORDS))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes[
        encoded.indices.to_numpy()
    ]

    shingle_counts = np.diff(offsets) - _SHINGLE_WORDS + 1
    shingles = hash_ngrams(padded, _SHINGLE_WORDS)[
        concat_ranges(offsets[:-1], shingle_counts)
    ].astype(np.uint32)
    starts = sizes_to_offsets(shingle_counts)[:-1]
    multipliers = hash_ngrams(np.arange(SIGNATURE_SIZE), 1).astype(
        np.uint32
    ) | np.uint32(1)
    return np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )


def cluster_near_duplicates(
    signatures: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Label connected components of similar signatures from 0, in order of first appearance.

    Within an LSH bucket, each signature is compared only with the first and the previous one,
    which avoids enumerating all pairs in a large cluster.
    """
    edge_batches = []
    for band in np.split(signatures.T, SIGNATURE_SIZE // _BAND_SIZE):
        order = np.lexsort(band)
        is_bucket_start = mark_run_starts(*band[:, order])
        right_idx = np.flatnonzero(~is_bucket_start)
        for left_idx in (
            get_run_start_indices(is_bucket_start)[right_idx],
            right_idx - 1,
        ):
            pairs = order[np.stack([left_idx, right_idx])].astype(np.int32)
            similarity = (signatures[pairs[0]] == signatures[pairs[1]]).mean(axis=1)
            edge_batches.append(pairs[:, similarity >= min_similarity])

    parent = np.arange(len(signatures), dtype=np.int32)
    edges = np.hstack(edge_batches)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.unique(parent, return_inverse=True)[1]

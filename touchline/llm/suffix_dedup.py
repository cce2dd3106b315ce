"""Byte-level substring deduplication across documents using a partitioned suffix array.

Suffixes are partitioned by the anchor of their prefix (see `repeats`), and each partition is
ordered with a deep-shallow sort (see `suffix_sort`). Suffixes with the same prefix are then
adjacent, and any that are not from the group's earliest document start a duplicate substring.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    get_parent_indices,
    concat_ranges,
)
from touchline.llm.repeats import SHARD_BYTES, Spans, TextUnits, remove_repeats
from touchline.llm.suffix_sort import SYMBOL_BYTES, sort_suffixes


@dataclass(frozen=True)
class _SuffixMatcher:
    window: int
    gram: int

    def units(self, contents: list[bytes]) -> TextUnits:
        data = b"".join(contents)
        offsets = np.arange(len(data) + 1, dtype=np.int32)
        bounds = sizes_to_offsets(list(map(len, contents)))
        return TextUnits(
            data, np.frombuffer(data, np.uint8), offsets[:-1], offsets[1:], bounds
        )

    def repeats(
        self, contents: list[bytes], anchors: np.ndarray, docs: np.ndarray
    ) -> Spans:
        data, *_, bounds = self.units(contents)
        counts = np.diff(bounds) - self.window + 1
        group_sizes = np.add.reduceat(counts, np.flatnonzero(mark_run_starts(anchors)))
        suffixes = sort_suffixes(
            data, concat_ranges(bounds[:-1], counts), group_sizes, self.window
        )

        piece = get_parent_indices(np.diff(bounds))
        doc = docs[piece[suffixes.positions]]
        earliest_doc = np.minimum.reduceat(doc, np.flatnonzero(suffixes.differs))
        is_dupe = np.zeros(len(data) + 1, bool)
        is_dupe[
            1 + suffixes.positions[doc > earliest_doc[np.cumsum(suffixes.differs) - 1]]
        ] = True
        start, stop = np.flatnonzero(np.diff(is_dupe)).reshape(-1, 2).T
        piece_offset = bounds[piece[start]]
        return Spans(
            piece[start], start - piece_offset, stop - piece_offset + self.window - 1
        )

    def rejoin(self, segments: list[bytes]) -> bytes:
        return b"".join(segments)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    For each row, returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as half-open
    byte ranges, and `kept`, the remaining bytes. `kept` is binary because a removal may split a
    multibyte character. Matching uses the text before any removal and never spans documents.

    A null text is treated as empty, and long texts are not truncated. Rows that share an id,
    including duplicate rows, are not deduplicated against each other and are all returned. Null
    ids sort last.
    """
    if min_bytes < SYMBOL_BYTES:
        raise ValueError(f"A repeat must be at least {SYMBOL_BYTES} bytes long.")
    # The n-gram size is a trade-off: shorter gives fewer anchors, longer fewer chance matches.
    matcher = _SuffixMatcher(window=min_bytes, gram=min_bytes * 4 // 9)
    return remove_repeats(docs, matcher, shard_bytes).withColumnRenamed(
        "n_units", "n_bytes"
    )

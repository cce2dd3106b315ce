"""Word-level substring deduplication across documents using seed-and-extend matching.

Documents are joined on winnowed anchors (see `repeats`). Each occurrence of an anchor is a seed,
which is extended left and right against the earliest occurrence. A window that spans a mismatch
can only match seeds that diverge at the same offset with the same word, so those seeds are
regrouped and extended against the earliest in their group, until none remain. This finds every
duplicate without comparing all pairs of an anchor's seeds. Overlapping matches are then merged
into maximal spans.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    hash_ngrams,
    get_run_start_indices,
    get_parent_indices,
    concat_ranges,
)
from touchline.llm.repeats import SHARD_BYTES, Spans, TextUnits, remove_repeats

_SEED_WORDS = 10
_WORD_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class _Seeds(NamedTuple):
    """Anchor occurrences. Unresolved windows start at word offsets `low` to `high` from `at`."""

    group: np.ndarray
    piece: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, indexer: np.ndarray) -> "_Seeds":
        return _Seeds(*(field[indexer] for field in self))


@dataclass(frozen=True)
class _SeedMatcher:
    window: int
    gram: int

    def units(self, contents: list[bytes]) -> TextUnits:
        data = b" ".join([b"", *contents, b" " * 8])
        text = np.frombuffer(data, np.uint8)
        is_space = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
        starts, ends = 1 + np.flatnonzero(np.diff(is_space)).reshape(-1, 2).T
        prefixes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        hashes = hash_ngrams(
            prefixes & _WORD_PREFIX_MASKS[np.minimum(ends - starts, 8)], 1
        )
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(content) + 1 for content in contents])
        )
        return TextUnits(data, hashes, starts, ends, bounds)

    def repeats(
        self, contents: list[bytes], anchors: np.ndarray, docs: np.ndarray
    ) -> Spans:
        units = self.units(contents)
        bounds = units.bounds
        word_lists = pc.ascii_split_whitespace(
            pa.array(contents, pa.binary()).view(pa.string())
        )
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()

        spans = []
        seeds = self._seeds(units, anchors)
        while len(seeds.at):
            is_first = mark_run_starts(seeds.group)
            earliest = seeds.where(get_run_start_indices(is_first)[~is_first])
            seeds = seeds.where(~is_first)
            max_left = np.minimum(-seeds.low, earliest.at - bounds[earliest.piece])
            max_right = np.minimum(
                seeds.high + self.window, bounds[earliest.piece + 1] - earliest.at
            )
            left = _extend_matches(
                word_ids, seeds.at - 1, earliest.at - 1, max_left, step=-1
            )
            right = _extend_matches(word_ids, seeds.at, earliest.at, max_right, step=1)

            is_dupe = (left + right >= self.window) & (
                docs[seeds.piece] > docs[earliest.piece]
            )
            pos = seeds.at - bounds[seeds.piece]
            spans.append(
                Spans(
                    seeds.piece[is_dupe], (pos - left)[is_dupe], (pos + right)[is_dupe]
                )
            )
            seeds = self._departing(seeds, word_ids, left, right)
        return Spans.joined(spans)

    def rejoin(self, segments: list[bytes]) -> bytes:
        return b" ".join(b" ".join(segments).split())

    def _seeds(self, units: TextUnits, anchors: np.ndarray) -> _Seeds:
        """Create a seed at every occurrence of each piece's minimizer (smallest n-gram hash).

        Each window is assigned to the first occurrence it contains.
        """
        starts, ends = units.bounds[:-1], units.bounds[1:]
        counts = ends - starts - self.gram + 1
        pos = concat_ranges(starts, counts)
        piece = get_parent_indices(counts)
        hashes = hash_ngrams(units.values, self.gram)[pos]
        is_minimizer = (
            hashes == np.minimum.reduceat(hashes, sizes_to_offsets(counts)[:-1])[piece]
        )
        pos = pos[is_minimizer]
        piece = piece[is_minimizer]
        low = np.where(mark_run_starts(piece), starts[piece], np.roll(pos, 1) + 1) - pos
        high = np.minimum(ends[piece] - self.window - pos, 0)
        return _Seeds(anchors[piece], piece, pos, low, high).where(low <= high)

    def _departing(
        self, seeds: _Seeds, word_ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> _Seeds:
        """Return seeds for windows that extend past a match, grouped by mismatch offset and word."""
        left_seeds = seeds._replace(high=np.minimum(seeds.high, -left - 1))
        right_seeds = seeds._replace(low=np.maximum(-left, right - self.window + 1))
        candidates = _Seeds(
            *(np.concatenate(field) for field in zip(left_seeds, right_seeds))
        )
        unresolved = candidates.low <= candidates.high
        candidates = candidates.where(unresolved)
        offset = np.append(-left - 1, right)[unresolved]
        word_id = word_ids[candidates.at + offset]
        order = np.lexsort((candidates.piece, word_id, offset, candidates.group))
        group = np.cumsum(
            mark_run_starts(candidates.group[order], offset[order], word_id[order])
        )
        return candidates.where(order)._replace(group=group)


def _extend_matches(
    words: np.ndarray,
    pos: np.ndarray,
    ref_pos: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return match lengths from `pos` and `ref_pos` in direction `step`, up to `max_lengths`."""
    lengths = np.zeros(len(pos), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active):
        active = active[
            words[pos[active] + step * offset] == words[ref_pos[active] + step * offset]
        ]
        offset += 1
        lengths[active] = offset
        active = active[max_lengths[active] > offset]
    return lengths


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    For each row, returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as half-open
    word ranges, and `kept`, the remaining words joined by single spaces. Words are compared
    exactly, ignoring the whitespace between them. Matching uses the text before any removal.

    A null text has no words, and long texts are not truncated. Rows that share an id, including
    duplicate rows, are not deduplicated against each other and are all returned. Null ids sort
    last.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    matcher = _SeedMatcher(
        window=min_words, gram=min(_SEED_WORDS, (min_words + 1) // 2)
    )
    deduped_df = remove_repeats(docs, matcher, shard_bytes).withColumnRenamed(
        "n_units", "n_words"
    )
    return deduped_df.withColumn("kept", col("kept").cast("string"))

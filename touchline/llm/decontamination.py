"""Detect exact and approximate matches of benchmark passages in documents with a q-gram filter.

A passage of n characters that occurs with at most k edits retains n + 1 - q(k + 1) of its q-grams,
and they lie on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore
counted in overlapping diagonal bands, and only bands that reach this bound are aligned (Rasmussen
et al., "Efficient q-gram filters for finding all ε-matches over a given length", 2006). The filter
has no false negatives. Documents are scanned without a shuffle, once per benchmark block.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    hash_ngrams,
    get_parent_indices,
    concat_ranges,
    chunk_by_size,
    split_text_batches,
)
from touchline.llm.corpus import (
    count_text_bytes,
    text_hash,
    select_texts,
    anti_join_docs,
)
from touchline.workspace import materialize

_SPACE = ord(" ")
_BMP_SIZE = 0x10000
_SENTENCE_BREAK = re.compile(r'[\r\n.!?:…。！？："“”«»]')
_CHARS_PER_BATCH = 1 << 19
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 14
_MAX_SLOT_BITS = 24
_LEAK_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, coverage double, edits bigint"
)


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Items are split into passages of `passage_chars` and of
    `excerpt_chars`, starting every `stride` characters (by default, at every position).

    A passage has leaked if it occurs with at most `max_error_rate` edits per character. Short
    passages detect partial excerpts, while long ones tolerate more clustered edits. An item
    shorter than a passage length is a single passage. An item under `min_chars` could appear in
    any sentence by chance, so it must match whole sentences, lines or a quotation with no edits.
    """

    passage_chars: int = 80
    stride: int = 1
    min_chars: int = 30
    max_error_rate: float = 0.075
    q: int = 9
    excerpt_chars: int = 50

    def __post_init__(self) -> None:
        if (
            self.shared_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "So many edits could destroy every q-gram; choose a smaller q."
            )

    def widths(self) -> list[int]:
        """Return the distinct passage lengths in ascending order."""
        return sorted({min(self.excerpt_chars, self.passage_chars), self.passage_chars})

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(np.round(lengths * self.max_error_rate, 9)).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a match must share, by the q-gram lemma."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


class PassageIndex:
    """A q-gram index over the passages of a set of benchmark items."""

    def __init__(self, items: list[str], rules: LeakRules):
        self._rules = rules
        # Bands start every `_step` diagonals and are twice as wide, so every match fits in a band.
        self._step = int(rules.edits(rules.passage_chars)) + 1
        normalized_chars = (
            c.lower()[0] if c.isalnum() else " " for c in map(chr, range(_BMP_SIZE))
        )
        self._translation = "".join(normalized_chars)
        self._plain = np.fromiter(map(ord, self._translation), np.uint32)
        self._chars, offsets = self._normalise(items)

        lengths = np.diff(offsets) - self._step
        passage_groups, min_length = [], rules.min_chars
        for width in rules.widths():
            max_starts = np.maximum(lengths - width, 0)
            counts = np.where(
                lengths >= min_length, -(-max_starts // rules.stride) + 1, 0
            )
            item_idx = get_parent_indices(counts)
            window_idx = concat_ranges(np.zeros_like(lengths), counts)
            starts = offsets[item_idx] + np.minimum(
                window_idx * rules.stride, max_starts[item_idx]
            )
            passage_groups.append(
                np.stack([item_idx, starts, (lengths - max_starts)[item_idx]])
            )
            min_length = max(min_length, width + 1)
        short_idx = np.flatnonzero((lengths > 0) & (lengths < rules.min_chars))
        short_passages = np.stack([short_idx, offsets[short_idx], lengths[short_idx]])
        self._item, self._start, self._length = np.hstack(
            [*passage_groups, short_passages]
        )
        self._passages = np.bincount(self._item)
        self._needed = rules.shared_grams(self._length)
        self._last_gram = self._start + self._length - rules.q
        # Passages of the same width are contiguous and sorted by start offset.
        group_offsets = sizes_to_offsets([group.shape[1] for group in passage_groups])
        self._cuts = [
            slice(start, end) for start, end in pairwise(group_offsets) if end > start
        ]
        self._short: dict[str, list[int]] = {}
        for passage_idx, item_idx in enumerate(short_idx, group_offsets[-1]):
            self._short.setdefault(self._words(items[item_idx]), []).append(passage_idx)

        qgram_hashes = hash_ngrams(self._chars, rules.q)
        slot_bits = min(len(qgram_hashes).bit_length() + 5, _MAX_SLOT_BITS)
        self._shift = np.uint64(64 - slot_bits)
        self._gram_at = np.argsort(qgram_hashes)
        self._grams = qgram_hashes[self._gram_at]
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[qgram_hashes >> self._shift] = True

    def leaks(self, documents: list[str]) -> tuple[np.ndarray, ...]:
        """Return the document index, item index, fraction of the item's passages matched, and
        minimum edit distance among those passages for each leak."""
        chars, offsets = self._normalise(documents)
        short_matches = list(self._short_matches(documents)) if self._short else []
        match_batches = [np.array(short_matches, np.int64).reshape(-1, 3).T]
        for candidates, diagonals in self._candidates(chars) if self._cuts else ():
            for start in range(0, len(candidates), _ALIGNMENTS_PER_BATCH):
                passage_idx = candidates[start : start + _ALIGNMENTS_PER_BATCH]
                batch_diagonals = diagonals[start : start + _ALIGNMENTS_PER_BATCH]
                edits, ends = self._align(chars, passage_idx, batch_diagonals)
                doc_idx = (
                    np.searchsorted(
                        offsets, ends - self._length[passage_idx] // 2, "right"
                    )
                    - 1
                )
                is_match = edits <= self._rules.edits(self._length[passage_idx])
                match_batches.append(
                    np.stack([doc_idx, passage_idx, edits])[:, is_match]
                )

        matches = np.hstack(match_batches)
        doc_idx, passage_idx, edits = matches[:, np.lexsort(matches[::-1])]
        item_idx = self._item[passage_idx]
        run_starts = np.flatnonzero(mark_run_starts(doc_idx, item_idx))
        match_counts = np.add.reduceat(
            mark_run_starts(doc_idx, passage_idx).astype(np.int64), run_starts
        )
        coverage = match_counts / self._passages[item_idx[run_starts]]
        return (
            doc_idx[run_starts],
            item_idx[run_starts],
            coverage,
            np.minimum.reduceat(edits, run_starts),
        )

    def _words(self, text: str) -> str:
        return " ".join(text.translate(self._translation).split())

    def _short_matches(self, documents: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (document, passage, 0 edits) wherever consecutive sentences equal a short item."""
        for doc_idx, document in enumerate(documents):
            spans: list[str] = []
            for sentence in filter(
                None, map(self._words, _SENTENCE_BREAK.split(document))
            ):
                extended_spans = [sentence, *(f"{span} {sentence}" for span in spans)]
                spans = [
                    span for span in extended_spans if len(span) < self._rules.min_chars
                ]
                for span in spans:
                    yield from (
                        (doc_idx, passage_idx, 0)
                        for passage_idx in self._short.get(span, ())
                    )

    def _normalise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the lowercased, single-spaced words and each text's offset.
        Each text is padded with enough zeros that a match cannot span two texts."""
        padding = self._step
        joined = "".join(text + " " * padding for text in texts)
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        chars = np.where(
            codepoints < _BMP_SIZE,
            self._plain.take(codepoints, mode="clip"),
            codepoints,
        )
        ends = sizes_to_offsets([len(text) + padding for text in texts])[1:]
        chars[concat_ranges(ends - padding, np.full(len(ends), padding))] = 0
        chars = chars[(chars != _SPACE) | (np.roll(chars, 1) > _SPACE)]
        chars = chars[(chars != _SPACE) | (np.roll(chars, -1) > _SPACE)]
        return chars, np.append(
            0, np.flatnonzero(chars == 0)[padding - 1 :: padding] + 1
        )

    def _candidates(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate passages and the first diagonal of each band with enough shared q-grams.

        The text is processed in chunks with a bounded number of hits. Chunks overlap by more than
        the length of a match.
        """
        qgram_hashes = hash_ngrams(chars, self._rules.q)
        doc_positions = np.flatnonzero(
            self._occupied[(qgram_hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._grams, qgram_hashes[doc_positions])
        counts = (
            np.searchsorted(self._grams, qgram_hashes[doc_positions], "right") - starts
        )
        for chunk_start, chunk_end in chunk_by_size(counts, _HITS_PER_BATCH):
            chunk = slice(
                chunk_start, chunk_end + self._rules.passage_chars + self._step
            )
            item_positions = self._gram_at[concat_ranges(starts[chunk], counts[chunk])]
            bands = (
                np.repeat(doc_positions[chunk], counts[chunk]) - item_positions
            ) // self._step
            hits = np.sort(
                np.append(
                    bands << 32 | item_positions, (bands - 1) << 32 | item_positions
                )
            )
            for group in self._cuts:
                yield self._dense_bands(hits, group)

    def _dense_bands(
        self, hits: np.ndarray, group: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        # A region can only reach the q-gram threshold if enough hits closely follow its first hit.
        lookahead = hits[self._needed[group].min() - 1 :]
        seed_hits = hits[: len(lookahead)][
            lookahead - hits[: len(lookahead)] < self._length[group].max()
        ]
        bands, item_positions = np.divmod(seed_hits, 1 << 32)
        starts = np.searchsorted(self._last_gram[group], item_positions)
        ends = np.searchsorted(self._start[group], item_positions, "right")
        # Skip passages already covered by the previous hit in the same band.
        starts = np.where(
            mark_run_starts(bands), starts, np.maximum(starts, np.roll(ends, 1))
        )
        bands = np.repeat(bands, ends - starts)
        passage_idx = group.start + concat_ranges(starts, ends - starts)

        shared_counts = np.searchsorted(
            hits, bands << 32 | self._last_gram[passage_idx], "right"
        )
        shared_counts -= np.searchsorted(hits, bands << 32 | self._start[passage_idx])
        meets_threshold = shared_counts >= self._needed[passage_idx]
        return passage_idx[meets_threshold], bands[meets_threshold] * self._step

    def _align(
        self, chars: np.ndarray, passage_idx: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance and the end offset of its best alignment."""
        starts = self._start[passage_idx]
        lengths = self._length[passage_idx]
        band_width = 2 * self._step
        offsets = np.arange(lengths.max() + band_width)[:, None]
        # Out-of-bounds positions on either side read the trailing zero.
        text = chars[np.clip(starts + diagonals + offsets, -1, len(chars) - 1)]
        cost = np.zeros((band_width, len(passage_idx)), np.int32)
        for i in range(lengths.max()):
            next_cost = cost + (
                text[i : i + band_width] != self._chars.take(starts + i, mode="clip")
            )
            next_cost[:-1] = np.minimum(next_cost[:-1], cost[1:] + 1)
            for j in range(1, band_width):
                np.minimum(next_cost[j], next_cost[j - 1] + 1, out=next_cost[j])
            cost = np.where(i < lengths, next_cost, cost)
        return cost.min(axis=0), starts + lengths + diagonals + cost.argmin(axis=0)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with a matching passage.

    The output has `doc_id`, `text_hash`, `item_id`, the fraction of the item's passages matched
    (`coverage`) and their minimum edit distance (`edits`). Case, punctuation and spacing are
    ignored. The benchmark is sent to tasks in blocks of about `block_bytes`, so it can be any size.

    Null and empty texts on either side never match, and long texts are not truncated. Null IDs
    are preserved. Duplicate items count once, while duplicate documents each produce their own rows.
    """
    texts_df = select_texts(docs_df, text_hash()).withColumn(
        "text", make_valid_utf8("text")
    )
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items_df = items_df.where("text IS NOT NULL").distinct()
    n_blocks = max(1, math.ceil(count_text_bytes(items_df) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    leak_dfs = (
        _scan(texts_df, items_df.where(block_id == n).toArrow(), rules)
        for n in range(n_blocks)
    )
    return reduce(DataFrame.union, (materialize(df).rows for df in leak_dfs))


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its `leaks` from `find_leaks`."""
    leaks_df = find_leaks(docs_df, benchmark_df, rules).distinct()
    doc_leaks_df = leaks_df.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        sort_array(collect_list(struct("item_id", "coverage", "edits"))).alias("leaks")
    )
    keys_df = select_texts(docs_df).select(struct("doc_id", text_hash()).alias("key"))
    return keys_df.join(doc_leaks_df, "key", "left").select(
        "key.doc_id",
        isnotnull("leaks").alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents matched by `find_leaks` and return the remaining rows unchanged."""
    return anti_join_docs(docs_df, find_leaks(docs_df, benchmark_df, rules))


def _scan(texts_df: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items["text"].to_pylist(), rules)
        item_ids = items["item_id"].combine_chunks()
        for batch in split_text_batches(batches, _CHARS_PER_BATCH):
            doc_idx, item_idx, coverage, edits = index.leaks(batch["text"].to_pylist())
            if len(doc_idx):
                doc_cols = {
                    name: batch[name].take(doc_idx) for name in ("doc_id", "text_hash")
                }
                leak_cols = {
                    "item_id": item_ids.take(item_idx),
                    "coverage": coverage,
                    "edits": edits,
                }
                yield pa.record_batch(doc_cols | leak_cols)

    return texts_df.mapInArrow(scan_partition, _LEAK_SCHEMA)

"""Co-locate identical text windows for the two operators that deduplicate passages.

A window's anchor is the minimum hash of its n-grams (Schleimer et al., "Winnowing", 2003), so
identical windows have the same anchor. Consecutive windows with the same anchor form a piece.
Documents and anchors are both hash-partitioned into shards of bounded size. The job has five steps:

1. Each shard counts its anchors.
2. The counts are aggregated, and each shard receives those of its anchors that are not unique.
3. Each shard sends the pieces with those anchors to the anchor's shard. Among identical pieces,
   only the earliest document's are sent. To avoid skew from frequent phrases, pieces with a hot
   anchor are split into single windows and partitioned by their full content. A passage may occur
   in every shard, so pieces go through a tree reduction in which each task deduplicates `FAN_IN`
   branches and forwards only the earliest occurrence.
4. A `Matcher` finds the windows that also occur in an earlier document.
5. Each shard removes those windows from its documents.

Hashes are used only for partitioning. Every duplicate is verified against the text itself.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from touchline.llm import parcels
from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    hash_ngrams,
    concat_ranges,
    chunk_by_size,
    slice_bytes,
    sliding_minimum,
)
from touchline.llm.corpus import MAX_DOC_ID, count_text_bytes, select_texts

SHARD_BYTES = 4 << 20
# This many copies of one piece are roughly the size of a shard. Two tree levels cover a petabyte.
FAN_IN = 1 << 14

_WINDOWS_PER_BATCH = 1 << 15
_UNITS_PER_MATCH = 1 << 19
_MIN_HOT_KEY_COUNT = 64
_SHARD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECES_SCHEMA = parcels.schema("anchor", "doc", "start", "length", "size", "content")
_RESULT_SCHEMA = (
    "doc_id bigint, n_units bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


class TextUnits(NamedTuple):
    """Concatenated texts, tokenized into units (bytes or words)."""

    data: bytes
    values: np.ndarray  # one integer per unit; identical units have the same value
    starts: np.ndarray  # byte offset of each unit in `data`
    ends: np.ndarray
    bounds: (
        np.ndarray
    )  # index of each text's first unit, followed by the total unit count


class Spans(NamedTuple):
    """Half-open ranges of units, each within the text or piece at index `owner`."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def joined(cls, parts: list["Spans"]) -> "Spans":
        """Concatenate the spans from all parts."""
        empty = cls(*np.zeros((3, 0), np.int64))
        return cls(*(np.concatenate(field) for field in zip(empty, *parts)))

    def merged(self) -> "Spans":
        """Sort the spans and merge overlapping or adjacent ones with the same owner."""
        base = self.owner.astype(np.int64) << 32
        order = np.argsort(base + self.start)
        base = base[order]
        start = base + self.start[order]
        max_end = np.maximum.accumulate(base + self.end[order])
        is_first = np.ones(len(order), bool)
        is_first[1:] = start[1:] > max_end[:-1]
        return Spans(
            base[is_first] >> 32,
            (start - base)[is_first],
            (max_end - base)[np.roll(is_first, -1)],
        )


class Matcher(Protocol):
    """Interface for tokenizing text and finding duplicate windows in pieces sharing an anchor."""

    window: int
    gram: int

    def units(self, contents: list[bytes]) -> TextUnits:
        """Tokenize texts into units."""

    def repeats(
        self, contents: list[bytes], anchors: np.ndarray, doc_ids: np.ndarray
    ) -> Spans:
        """Return spans that duplicate an earlier document. Input is sorted by anchor, then doc."""

    def rejoin(self, kept: list[bytes]) -> bytes:
        """Join segments into canonical text, so the same units always give the same bytes."""


def remove_repeats(docs: DataFrame, matcher: Matcher, shard_bytes: int) -> DataFrame:
    """Remove all units of any window that also occurs in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_units`, `n_removed`, the maximal removed `spans` and the `kept`
    text. A task holds about `shard_bytes` of text at a time, and the texts are shuffled once.
    """
    texts_df = select_texts(docs).withColumn("text", col("text").cast("binary"))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = _DedupSteps(
        matcher, max(n_partitions, math.ceil(count_text_bytes(texts_df) / shard_bytes))
    )
    sharded_df = texts_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(steps.shards))
    )

    def group_by_shard() -> GroupedData:
        # Re-alias the columns so Spark can disambiguate the three uses of this DataFrame.
        return sharded_df.toDF(*sharded_df.columns).groupBy("shard")

    anchor_counts = group_by_shard().applyInArrow(
        lambda key, own: steps.count_anchors(key[0].as_py(), own),
        parcels.schema("anchor", "count"),
    )
    shared_anchors = anchor_counts.groupBy("shard").applyInArrow(
        lambda key, messages: steps.share_anchors(key[0].as_py(), messages),
        parcels.schema("anchor", "crowded"),
    )
    docs_with_anchors = group_by_shard().cogroup(shared_anchors.groupBy("shard"))
    pieces = docs_with_anchors.applyInArrow(
        lambda key, own, messages: steps.send_pieces(key[0].as_py(), own, messages),
        _PIECES_SCHEMA,
    )
    stride = FAN_IN
    while stride < steps.shards:
        # Each group covers `stride` senders and 1 / `stride` of the receivers to stay shard-sized.
        branches = pieces.groupBy(expr(f"sender div {stride}"), col("shard") % stride)
        pieces = branches.applyInArrow(
            lambda messages: steps.settle_copies(messages), _PIECES_SCHEMA
        )
        stride *= FAN_IN
    spans = pieces.groupBy("shard").applyInArrow(
        lambda key, messages: steps.match(key[0].as_py(), messages),
        parcels.schema("start", "length"),
    )
    docs_with_spans = group_by_shard().cogroup(spans.groupBy("shard"))
    return docs_with_spans.applyInArrow(
        lambda own, messages: steps.cut(own, messages), _RESULT_SCHEMA
    )


class _Pieces(NamedTuple):
    """Ranges of a shard's units. An `address` packs an anchor's shard and 32 bits of its hash."""

    address: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> "_Pieces":
        return _Pieces(*(field[mask] for field in self))

    def spans(self) -> Spans:
        return Spans(self.row, self.start, self.end)


class _Shard:
    """A shard's documents, sorted deterministically so offsets are consistent across steps."""

    def __init__(self, rows: pa.Table, matcher: Matcher):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"]
        self.docs = self.ids.fill_null(MAX_DOC_ID).to_numpy()
        self.units = matcher.units(rows["text"].to_pylist())

    def contents(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return slice_bytes(
            self.units.data, self.units.starts[start], self.units.ends[end - 1]
        )

    def row_of(self, unit: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.units.bounds, unit, "right") - 1

    def copied(self, pieces: _Pieces) -> np.ndarray:
        return _mark_duplicates(
            self.contents(pieces.start, pieces.end), self.docs[pieces.row]
        )


@dataclass(frozen=True)
class _DedupSteps:
    matcher: Matcher
    shards: int

    def count_anchors(self, number: int, own: pa.Table) -> pa.Table:
        pieces = self._winnow(_Shard(own, self.matcher))
        address, count = np.unique(pieces.address, return_counts=True)
        return parcels.pack_messages(
            number,
            address >> 32,
            anchor=_low_32_bits(address),
            count=_low_32_bits(count),
        )

    def share_anchors(self, number: int, messages: pa.Table) -> pa.Table:
        anchor = parcels.unpack_field(messages, "anchor")
        distinct, inverse = np.unique(anchor, return_inverse=True)
        total = np.bincount(inverse, parcels.unpack_field(messages, "count"))[inverse]
        is_shared = total > 1
        is_hot = total > max(len(distinct) // 4, _MIN_HOT_KEY_COUNT)
        receivers = parcels.get_source_shards(messages, "anchor")[is_shared]
        return parcels.pack_messages(
            number, receivers, anchor=anchor[is_shared], crowded=is_hot[is_shared]
        )

    def send_pieces(self, number: int, own: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(own, self.matcher)
        shared_addresses = parcels.get_source_shards(
            messages, "anchor"
        ) << 32 | parcels.unpack_field(messages, "anchor")
        pieces = self._winnow(shard)
        pieces = pieces.where(_among(pieces.address, shared_addresses))
        is_duplicate = shard.copied(pieces)
        is_hot = _among(
            pieces.address,
            shared_addresses[parcels.unpack_field(messages, "crowded", bool)],
        )
        windows = self._single_windows(shard, pieces.where(is_hot & ~is_duplicate))
        is_duplicate_window = shard.copied(windows)

        candidate_parts = (
            pieces.where(~is_hot & ~is_duplicate),
            windows.where(~is_duplicate_window),
        )
        candidates = _Pieces(
            *(np.concatenate(field) for field in zip(*candidate_parts))
        )
        duplicate_parts = [
            pieces.where(is_duplicate).spans(),
            windows.where(is_duplicate_window).spans(),
        ]
        duplicates = Spans.joined(duplicate_parts).merged()

        # Known duplicates need no matching. Send them without content to arrive with other matches.
        address = np.append(
            candidates.address, np.full(len(duplicates.start), number << 32)
        )
        row, start, end = Spans.joined([candidates.spans(), duplicates])
        content = np.full(len(address), b"", object)
        content[: len(candidates.start)] = shard.contents(
            candidates.start, candidates.end
        )
        return parcels.pack_messages(
            number,
            address >> 32,
            anchor=_low_32_bits(address),
            doc=shard.docs[row],
            start=_low_32_bits(start),
            length=_low_32_bits(end - start),
            size=np.fromiter(map(len, content), np.uint32),
            content=content,
        )

    def settle_copies(self, messages: pa.Table) -> pa.Table:
        doc_ids = parcels.unpack_field(messages, "doc", np.int64)
        size = parcels.unpack_field(messages, "size")
        offsets = sizes_to_offsets(size)
        content = slice_bytes(
            parcels.contents(messages, "content"), offsets[:-1], offsets[1:]
        )
        is_duplicate = _mark_duplicates(
            (self.matcher.rejoin([piece]) for piece in content), doc_ids
        )
        content[is_duplicate] = b""
        source_shards = parcels.get_source_shards(messages, "anchor")
        return parcels.pack_messages(
            source_shards,
            np.where(
                is_duplicate,
                source_shards,
                parcels.get_destination_shards(messages, "anchor"),
            ),
            anchor=parcels.unpack_field(messages, "anchor"),
            doc=doc_ids,
            start=parcels.unpack_field(messages, "start"),
            length=parcels.unpack_field(messages, "length"),
            size=_low_32_bits(size * ~is_duplicate),
            content=content,
        )

    def match(self, number: int, messages: pa.Table) -> pa.Table:
        fields = ("anchor", "start", "length", "size")
        anchor, start, length, size = (
            parcels.unpack_field(messages, name) for name in fields
        )
        doc_ids = parcels.unpack_field(messages, "doc", np.int64)
        data = parcels.contents(messages, "content")
        offsets = sizes_to_offsets(size)

        known_duplicates = np.flatnonzero(size == 0)
        matches = [
            Spans(
                known_duplicates,
                np.zeros_like(known_duplicates),
                length[known_duplicates],
            )
        ]
        order = np.lexsort((doc_ids, anchor))
        order = order[size[order] > 0]
        first = np.flatnonzero(mark_run_starts(anchor[order]))
        last = np.append(first, len(order))[1:] - 1
        has_multiple_docs = doc_ids[order[first]] < doc_ids[order[last]]
        first, count = first[has_multiple_docs], (last - first + 1)[has_multiple_docs]
        for low, high in chunk_by_size(count * self.matcher.window, _UNITS_PER_MATCH):
            piece_idx = order[concat_ranges(first[low:high], count[low:high])]
            contents = slice_bytes(
                data, offsets[piece_idx], offsets[piece_idx + 1]
            ).tolist()
            spans = self.matcher.repeats(
                contents, anchor[piece_idx], doc_ids[piece_idx]
            ).merged()
            matches.append(spans._replace(owner=piece_idx[spans.owner]))

        piece_idx, span_start, span_end = Spans.joined(matches)
        source_shards = parcels.get_source_shards(messages, "anchor")[piece_idx]
        start = start[piece_idx] + span_start
        return parcels.pack_messages(
            number,
            source_shards,
            start=_low_32_bits(start),
            length=_low_32_bits(span_end - span_start),
        )

    def cut(self, own: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(own, self.matcher)
        bounds = shard.units.bounds
        row_indices = np.arange(own.num_rows + 1)
        start = parcels.unpack_field(messages, "start").astype(np.int64)
        spans = Spans(
            shard.row_of(start), start, start + parcels.unpack_field(messages, "length")
        ).merged()
        offsets = np.searchsorted(spans.owner, row_indices)
        span_structs = pa.StructArray.from_arrays(
            [spans.start - bounds[spans.owner], spans.end - bounds[spans.owner]],
            ["start", "end"],
        )

        kept_start = np.sort(np.append(bounds[:-1], spans.end))
        kept_end = np.sort(np.append(bounds[1:], spans.start))
        kept_start, kept_end = (
            kept_start[kept_start < kept_end],
            kept_end[kept_start < kept_end],
        )
        kept = np.split(
            shard.contents(kept_start, kept_end),
            np.searchsorted(kept_start, bounds[1:-1]),
        )
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_units": np.diff(bounds),
                "n_removed": np.diff(
                    sizes_to_offsets(spans.end - spans.start)[offsets]
                ),
                "spans": pa.ListArray.from_arrays(offsets, span_structs),
                "kept": pa.array(
                    [self.matcher.rejoin(list(part)) for part in kept], pa.binary()
                ),
            }
        )

    def _winnow(self, shard: _Shard) -> _Pieces:
        window_size = self.matcher.window
        ngram_size = self.matcher.gram
        values = shard.units.values
        bounds = shard.units.bounds
        anchors = np.empty(max(len(values) - window_size + 1, 0), np.uint64)
        for low in range(0, len(anchors), _WINDOWS_PER_BATCH):
            high = low + _WINDOWS_PER_BATCH
            ngram_hashes = hash_ngrams(values[low : high + window_size - 1], ngram_size)
            anchors[low:high] = sliding_minimum(
                ngram_hashes, window_size - ngram_size + 1
            )

        start_limit = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
        split_points = np.append(bounds, start_limit)
        is_start = mark_run_starts(anchors)
        is_start[split_points[split_points < len(is_start)]] = True
        start = np.flatnonzero(is_start)
        end = np.append(start, len(is_start))[1:] + window_size - 1
        row = shard.row_of(start)
        return _Pieces(self._address(anchors[start]), row, start, end).where(
            start < start_limit[row]
        )

    def _single_windows(self, shard: _Shard, pieces: _Pieces) -> _Pieces:
        window_counts = pieces.end - pieces.start - self.matcher.window + 1
        start = concat_ranges(pieces.start, window_counts)
        end = start + self.matcher.window
        windows = (
            self.matcher.rejoin([content]) for content in shard.contents(start, end)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64)
        return _Pieces(
            self._address(hashes), np.repeat(pieces.row, window_counts), start, end
        )

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        shard = (hashes * _SHARD_HASH_MULTIPLIER >> np.uint64(32)).astype(
            np.int64
        ) % self.shards
        return shard << 32 | _low_32_bits(hashes)


def _mark_duplicates(contents: Iterable[bytes], doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that duplicate an entry from an earlier document."""
    encoded = pa.array(contents, pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _low_32_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32)


def _among(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)

"""Near-duplicate clustering of 64-bit SimHash fingerprints using an anchor-point similarity join.

The anchors are the codewords of a Hamming code, whose covering radius is 1. The build side of the
join keys each fingerprint by its nearest anchor. The probe side replicates it to every anchor
within the radius plus the distance threshold, so every similar pair shares a join key (Afrati et
al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014). Fingerprints
are deduplicated before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
)

from touchline.llm.corpus import semi_join_docs, text_hash, select_texts, anti_join_docs
from touchline.operators.components import connected_components
from touchline.workspace import materialize

_BITS = 64
_SEED = 42
_COVERING_RADIUS = 1
_MAX_DISTANCE = 3
_SHINGLES_PER_BATCH = 1 << 16
# Kept small because each fingerprint fans out to hundreds of probe rows.
_FINGERPRINTS_PER_TASK = 20_000


@dataclass(frozen=True)
class HammingCode:
    """A perfect Hamming code of length 2^`parity_bits` - 1, where bit i has syndrome i + 1."""

    parity_bits: int

    @classmethod
    def for_count(cls, num_fingerprints: int) -> "HammingCode":
        """Return the 31-bit code, or the 63-bit code if the fingerprints outnumber its anchors.

        Both find the same pairs. The 31-bit code produces a quarter of the probe rows, while the
        63-bit code has at most 128 build rows per anchor regardless of corpus size.
        """
        code = cls(5)
        return (
            code
            if num_fingerprints <= 2 ** (code.length - code.parity_bits)
            else cls(6)
        )

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return 2**self.parity_bits - 1

    def word(self, fingerprint: Column) -> Column:
        """XOR-fold a fingerprint to the code length. This never increases Hamming distance."""
        chunks = (
            shiftrightunsigned(fingerprint, n) for n in range(0, _BITS, self.length)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), chunks).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the 1-based bit to flip to reach the nearest anchor, or zero for an anchor."""
        masks = (
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check & 1)
            for check in range(self.parity_bits)
        )
        parities = (bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
        return reduce(add, (parity * 2**check for check, parity in enumerate(parities)))

    def moves(self, spark: SparkSession, radius: int) -> DataFrame:
        """Return every `flip` mask of up to `radius` bits, with the `syndrome` it cancels."""
        bit_sets = [
            bits
            for n in range(radius + 1)
            for bits in combinations(range(self.length), n)
        ]
        syndromes = [reduce(xor, (bit + 1 for bit in bits), 0) for bits in bit_sets]
        flip_masks = [sum(1 << bit for bit in bits) for bits in bit_sets]
        return spark.createDataFrame(
            pa.table({"syndrome": syndromes, "flip": flip_masks})
        )


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return pairs of `fingerprint` values within `max_distance` bits, as `node` and `neighbour`.

    Each pair appears once in each direction.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {_MAX_DISTANCE} bits.")
    words_df = distinct_df.withColumn("word", code.word(col("fingerprint")))
    words_df = words_df.withColumn(
        "syndrome", code.syndrome(col("word")).cast("bigint")
    )

    def assign_anchors(radius: int, alias: str) -> DataFrame:
        # Safe to broadcast: the masks depend only on the code and radius (at most 637,393 rows).
        flips_df = broadcast(code.moves(distinct_df.sparkSession, radius))
        joined_df = words_df.join(flips_df, "syndrome")
        return joined_df.selectExpr("word ^ flip AS anchor", f"fingerprint AS {alias}")

    build_df = assign_anchors(_COVERING_RADIUS, "neighbour").hint("shuffle_hash")
    probe_df = assign_anchors(_COVERING_RADIUS + max_distance, "node")
    is_similar = expr("bit_count(node ^ neighbour)").between(1, max_distance)
    return probe_df.join(build_df, "anchor").where(is_similar).drop("anchor")


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `fingerprint` and the `component_id` of its near-duplicate cluster.

    A cluster is a connected component of the graph linking fingerprints within `max_distance` bits.
    Its id is its smallest `doc_id`; `is_first` marks that document, with ties broken by
    `text_hash`. Texts with no words have fingerprint zero and are clustered like any other. Null
    ids sort last, so a cluster's id is null only if all its ids are. Duplicate rows are preserved.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            keys = batch.drop_columns("text")
            yield keys.append_column("fingerprint", pa.array(fingerprints, pa.int64()))

    texts_df = select_texts(docs, text_hash()).withColumn(
        "text", col("text").cast("binary")
    )
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    hashed_df = materialize(texts_df.mapInArrow(compute_fingerprints, schema)).rows

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    code = HammingCode.for_count(distinct.count)
    num_partitions = distinct.count // _FINGERPRINTS_PER_TASK + 1
    fingerprints_df = distinct.rows.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    edges = materialize(find_similar_fingerprints(fingerprints_df, max_distance, code))
    components_df = connected_components(edges.rows).withColumnRenamed(
        "node", "fingerprint"
    )

    linked_df = distinct.rows.join(components_df, "fingerprint")
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("class_first")
    )
    # Checkpointing the join inputs forces a new shuffle, which lets Spark split partitions skewed
    # by a large cluster or a heavily duplicated fingerprint.
    members_df = components_df.join(materialize(representatives_df).rows, "component")
    clusters_df = distinct.rows.join(members_df, "fingerprint", "left").select(
        "fingerprint", coalesce("class_first", "first").alias("first")
    )
    return hashed_df.join(
        materialize(clusters_df).rows.hint("merge"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one unchanged copy of the first row of each `cluster_by_simhash` cluster.

    Only first rows that have duplicates are grouped, with partial aggregation before the shuffle.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    near_dupes = clusters.where("NOT is_first").select("doc_id", "text_hash")
    dupes = (
        clusters.where("is_first")
        .groupBy("doc_id", "text_hash")
        .count()
        .where("count > 1")
    )
    if dupes.isEmpty():
        return anti_join_docs(docs, near_dupes)
    rows = semi_join_docs(docs, dupes).select(
        "doc_id", text_hash(), struct("*").alias("row")
    )
    min_row = min_by("row", to_json("row")).alias("row")
    deduplicated = rows.groupBy("doc_id", "text_hash").agg(min_row).select("row.*")
    return anti_join_docs(docs, near_dupes.union(dupes.drop("count"))).union(
        deduplicated
    )

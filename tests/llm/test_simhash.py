"""Compare SimHash fingerprints, similar pairs and clusters with brute-force results."""

import random

import pytest
import xxhash

from tests.comparing import get_query_plan
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    rank,
    collect_sorted_rows,
    split_words,
)
from touchline.llm.simhash import (
    HammingCode,
    find_similar_fingerprints,
    drop_near_duplicates,
    cluster_by_simhash,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def brute_force(docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        component = [fingerprint]
        for value in component:
            component += {
                other for other in fingerprints if hamming_distance(value, other) <= 2
            } - {*component}
        member_ids = [
            doc[0] for doc, value in zip(docs, fingerprints) if value in component
        ]
        yield doc_id, fingerprint, min(member_ids, key=rank)


def generate_near_duplicate_chains():
    """Yield chains of documents in which consecutive texts differ by at most one word."""
    rng = random.Random(6)
    ids = rng.sample(range(1000), 120)
    for chain in range(4):
        words = generate_text(chain, 600).split()
        for _ in range(30):
            words[rng.randrange(600)] = rng.choice(("Other", "OTHER"))
            yield ids.pop(), " ".join(words)


DOCS = [
    *generate_near_duplicate_chains(),
    *make_edge_case_docs(),
    (1001, "one"),
    (1002, "One\ttwo"),
    (1003, "ONE TWO"),
]


@pytest.mark.parametrize(
    ("parity_bits", "max_distance"), [(5, 2), (6, 2), (5, 3), (5, 0)]
)
def test_finds_exactly_the_pairs_within_max_distance(spark, parity_bits, max_distance):
    rng = random.Random(7)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < 400:
        values.append(rng.choice(values) ^ 1 << rng.choice([0, 31, 62, 63, *range(64)]))
    fingerprints = {to_signed_int64(value) for value in values}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs_df = find_similar_fingerprints(
        fingerprints_df, max_distance, HammingCode(parity_bits)
    )
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= max_distance
    ]
    assert collect_sorted_rows(pairs_df, "node", "neighbour") == sort_rows(expected)


def test_clusters_match_brute_force(spark):
    expected = sort_rows(brute_force(DOCS))
    clusters_df = cluster_by_simhash(make_docs_df(spark, DOCS))
    assert (
        collect_sorted_rows(clusters_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a in expected
        for b in expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [9000, 9003, 9004, None, -5, 9005, 9005, 9006, 9007]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_duplicate_rows_do_not_force_shuffle_of_unique_docs(spark, tmp_path):
    unique_docs = [(n, generate_text(n, 40)) for n in range(1, 30)]
    make_docs_df(spark, unique_docs + [(0, generate_text(0, 40))] * 15).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))

    plan_above_first_scan = get_query_plan(deduplicated_df).partition("FileScan")[0]
    assert (
        "LeftAnti" in plan_above_first_scan and "Exchange" not in plan_above_first_scan
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*unique_docs, (0, generate_text(0, 40))]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0

"""Test suffix sorting and byte- and word-level substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from touchline.llm import repeats, suffix_dedup
from touchline.llm.substring_dedup import remove_repeated_words
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.suffix_sort import sort_suffixes


def brute_force(docs, window, split_units, join_units):
    min_ranks = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        units = split_units(text)
        for pos in range(len(units) - window + 1):
            min_ranks.setdefault(units[pos : pos + window], rank(doc_id))

    for doc_id, text in docs:
        units = split_units(text)
        removed_mask = [False] * len(units)
        for pos in range(len(units) - window + 1):
            if min_ranks[units[pos : pos + window]] < rank(doc_id):
                removed_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated = join_units(
            [unit for unit, is_removed in zip(units, removed_mask) if not is_removed]
        )
        yield doc_id, len(units), sum(removed_mask), spans, deduplicated


def check_bytes(spark, docs, window, **options):
    result_df = remove_repeated_bytes(make_docs_df(spark, docs), window, **options)
    expected = brute_force(docs, window, lambda text: (text or "").encode(), bytes)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    ) == sort_rows(expected)


def check_words(spark, docs, window, **options):
    result_df = remove_repeated_words(make_docs_df(spark, docs), window, **options)
    expected = brute_force(
        docs,
        window,
        lambda text: tuple(split_words(text)),
        lambda words: b" ".join(words).decode(),
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "spans", "kept"
    ) == sort_rows(expected)


def generate_overlapping_docs(count):
    """Yield documents with overlapping excerpts, edits, mixed whitespace and a common passage."""
    rng = random.Random(1)
    sources = [generate_text(seed, 300).split() for seed in range(4)]
    for doc_id in rng.sample(range(5000), count):
        words = generate_text(doc_id + 10, rng.randint(0, 30)).split()
        start = rng.randrange(250)
        words += rng.choice(sources)[start : start + rng.choice((8, 49, 50, 51, 120))]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(("x", "y"))
        if doc_id % 3 == 0:
            words += [*generate_text(5, 60).split(), str(doc_id % 7)]
        yield doc_id, "".join(
            word + rng.choice([" "] * 30 + ["\n", " \t"]) for word in words
        )


@settings(deadline=None, database=None)
@given(
    motif=st.binary(min_size=1, max_size=30),
    edits=st.lists(st.tuples(st.integers(0, 399), st.integers(0, 255)), max_size=20),
    depth=st.integers(8, 60),
    cut=st.integers(0, 300),
)
def test_deep_shallow_suffix_sort_matches_naive_sort(motif, edits, depth, cut):
    text = bytearray((motif * 400)[:400])
    for pos, byte in edits:
        text[pos] = byte
    data, count = bytes(text), 401 - depth
    suffix_array = sort_suffixes(
        data, np.arange(count), np.array([cut, count - cut]), depth
    )

    keys = [(pos >= cut, data[pos : pos + depth]) for pos in suffix_array.positions]
    assert sorted(suffix_array.positions) == list(range(count))
    assert keys == sorted(keys)
    assert list(suffix_array.differs) == [a != b for a, b in zip(keys, [None, *keys])]


@pytest.mark.parametrize("check", [check_bytes, check_words])
@pytest.mark.parametrize("shard_bytes", [10_000, 4 << 20])
def test_dedup_matches_brute_force_for_any_shard_size(spark, check, shard_bytes):
    check(
        spark,
        [*generate_overlapping_docs(400), *make_edge_case_docs()],
        50,
        shard_bytes=shard_bytes,
    )


@pytest.mark.parametrize("check", [check_bytes, check_words])
def test_multilevel_shard_merge_matches_brute_force(spark, check, monkeypatch):
    monkeypatch.setattr(repeats, "FAN_IN", 4)
    check(
        spark,
        [*generate_overlapping_docs(400), *make_edge_case_docs()],
        50,
        shard_bytes=10_000,
    )
    check(spark, [(1, None), (2, "short"), (3, "short")], 50, shard_bytes=1)


def test_fan_in_limits_copies_of_hot_passage_per_task(spark, monkeypatch):
    class CopyLimitMatcher(suffix_dedup._SuffixMatcher):
        def repeats(self, contents, anchors, docs):
            if max(Counter(contents).values()) > 4:
                raise OverflowError("too many copies")
            return super().repeats(contents, anchors, docs)

    def run_dedup():
        result_df = repeats.remove_repeats(
            docs_df, CopyLimitMatcher(50, 22), shard_bytes=5 * len(passage)
        )
        return collect_sorted_rows(
            result_df.where("n_removed < n_units"), "doc_id", "kept"
        )

    passage = generate_text(5, 20)
    docs_df = make_docs_df(spark, [(n, passage) for n in range(200)])
    with pytest.raises(Exception, match="too many copies"):
        run_dedup()
    monkeypatch.setattr(repeats, "FAN_IN", 4)
    assert run_dedup() == [(0, passage.encode())]


@pytest.mark.parametrize(("check", "window"), [(check_bytes, 25), (check_words, 13)])
def test_dedup_is_exact_with_anchor_collisions_from_two_word_vocabulary(
    spark, check, window
):
    rng = random.Random(2)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(150)]
    check(spark, docs, window)


@pytest.mark.parametrize("check", [check_bytes, check_words])
@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, check, docs):
    check(spark, docs, 50)


def test_input_is_scanned_and_shuffled_once(spark, tmp_path):
    make_docs_df(spark, list(generate_overlapping_docs(20))).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove_repeated_bytes(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert get_query_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1

"""Test mixing targets against hand-computed values and samples against inclusion probabilities."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    sort_rows,
    make_edge_case_docs,
    collect_sorted_rows,
    add_conflicting_columns,
    split_words,
)
from touchline.llm.mixing import assign_round_robin_weights, mix_sources
from touchline.llm.recipe import build_weighted_mix


def make_source_docs_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_assigns_weights_round_robin_by_code_point_with_nulls_last(spark):
    docs_df = make_source_docs_df(
        spark, [(1, "", source) for source in ["b", None, "é", "B", "a10", "a9", "b"]]
    )
    expected = {"B": 1, "a10": 2, "a9": 3, "b": 1, "é": 2, None: 3}
    assert (
        dict(
            collect_sorted_rows(
                assign_round_robin_weights(docs_df, (1, 2, 3)), "source", "weight"
            )
        )
        == expected
    )


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark):
    counts = {"a": 820, "b": 110, "c": 10, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * (5 if n % 2 else 15), source) for n, source in enumerate(sources)
    ]
    report = (
        build_weighted_mix(make_source_docs_df(spark, rows))
        .report()
        .toPandas()
        .fillna({"source": "-"})
    )

    # Source c is capped immediately; b and null hit their caps only after receiving its excess.
    by_source = report.groupby("source").agg({"target": "first", "taken": "sum"})
    assert dict(by_source.target) == pytest.approx(
        {"a": 4600, "b": 3300, "c": 300, "-": 1800}
    )
    assert (by_source.taken - by_source.target).abs().max() <= 2.5
    assert report.copies.max() == 3


def test_sample_has_fixed_size_and_matches_unequal_inclusion_probabilities(spark):
    docs_df = make_source_docs_df(spark, [(n, "one two", "a") for n in range(6000)])
    preference = 1 + col("doc_id") % 3
    weights_df = make_weights_df(spark, [("a", 1.0)])
    reports = [
        mix_sources(docs_df, weights_df, 1.4, preference=preference, seed=seed)
        .report()
        .toPandas()
        for seed in (1, 2)
    ]
    for report in reports:
        assert report.copies.sum() == 8400 and set(report.copies) == {1, 2}
        sample_rates = report.groupby(report.inclusion.round(6)).copies.mean() - 1
        assert dict(sample_rates) == pytest.approx(
            {0.2: 0.2, 0.4: 0.4, 0.6: 0.6}, abs=0.035
        )
    assert (
        len({frozenset(report[report.copies == 2].doc_id) for report in reports}) == 2
    )


def test_redistributes_inclusion_probability_above_one(spark):
    docs_df = make_source_docs_df(spark, [(n, "one two", "a") for n in range(300)])
    preference = F.pow(10, col("doc_id") % 3)
    mix = mix_sources(
        docs_df, make_weights_df(spark, [("a", 1.0)]), 1.9, preference=preference
    )
    report = mix.report().toPandas()

    # The top third is capped at 1 immediately; the middle third only after redistribution.
    inclusion_probs = report.groupby(report.doc_id % 3).inclusion.mean()
    assert list(inclusion_probs) == pytest.approx([0.7, 1, 1])
    assert report.taken.sum() == 1140


def test_meets_targets_just_below_whole_epochs_with_very_long_documents(spark):
    sizes = [20_000, 5_000, *range(1, 200)]
    rows = [
        (n, "w " * size, source)
        for source in ("a", None)
        for n, size in enumerate(sizes)
    ]
    weights_df = make_weights_df(spark, [("a", 1.0), (None, 2.0)])
    report = (
        mix_sources(make_source_docs_df(spark, rows), weights_df, 1.47)
        .report()
        .toPandas()
    )

    epochs = report.fillna({"source": "-"}).groupby("source").taken.sum() / sum(sizes)
    assert dict(epochs) == pytest.approx({"a": 0.98, "-": 1.96}, abs=0.002)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, limits):
    rng = random.Random(10)
    rows = [
        (n, "w " * rng.randint(0, 900), rng.choice(["a", "b", None]))
        for n in range(300)
    ]
    rows += [(*doc, "a") for doc in make_edge_case_docs()] + [
        (400, None, "empty"),
        (401, "w", "unweighted"),
    ]
    docs_df = make_source_docs_df(spark, rows)
    weights_df = make_weights_df(
        spark, [("a", 1.0), ("b", 2.0), (None, 1.0), ("empty", 5.0)]
    )

    report_df = mix_sources(docs_df, weights_df).report()
    expected_sizes = sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert collect_sorted_rows(report_df, "doc_id", "size") == expected_sizes
    assert (
        collect_sorted_rows(report_df.where("doc_id IN (400, 401)"), "target", "copies")
        == [(0.0, 0)] * 2
    )

    limits(group_rows=20, broadcast_rows=0)
    mixed_df = mix_sources(docs_df.repartition(7), weights_df).documents()
    assert mixed_df.columns == docs_df.columns
    planned_rows = collect_sorted_rows(report_df, "doc_id", "size", "copies")
    sampled_rows = sort_rows(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    )
    assert sampled_rows == sort_rows(
        row[:2] for row in planned_rows for _ in range(row[2])
    )


def test_handles_empty_input(spark):
    mix = build_weighted_mix(make_source_docs_df(spark, []))
    assert mix.report().count() == mix.documents().count() == 0

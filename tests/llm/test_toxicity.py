"""Test block-max search against brute force, and the toxicity classifier on held-out labels."""

import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)
from touchline.llm import queries, recipe
from touchline.llm.block_max import BlockMaxIndex, Vectors
from touchline.llm.corpus import read_corpus_table
from touchline.llm.toxicity import ToxicitySettings, fit_toxicity

# Synthetic words that stand in for toxic terms.
INSULTS = ["Grobble!", "snarfwit", "PLONKUS", "dribbet,"]


def to_sparse_vectors(dense):
    rows, terms = np.nonzero(dense)
    return Vectors(np.count_nonzero(dense, axis=1), terms, dense[rows, terms])


def unit(dense):
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40)} {' '.join(random.Random(seed).choices(INSULTS, k=2))}"


def generate_rare_words(seed, count):
    """Return synthetic words that `generate_text` never produces."""
    rng = random.Random(seed)
    return ["".join(rng.choices("cfjpqsuvwxyz", k=9)) for _ in range(count)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


DOCS = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 40))
    for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(300)]


@pytest.mark.parametrize(("count", "block_size"), [(0, 8), (3, 8), (64, 8), (900, 16)])
def test_block_max_search_returns_top_k_by_cosine_similarity(count, block_size):
    rng = np.random.default_rng(5)
    example_vectors, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.08) for n in (count, 200)
    )
    idf = rng.random(40) + 0.5
    index = BlockMaxIndex(
        to_sparse_vectors(example_vectors).scaled(idf), 40, block_size
    )
    neighbours, similarities = index.nearest(
        to_sparse_vectors(query_vectors).scaled(idf), 7
    )

    all_similarities = np.hstack(
        [unit(query_vectors * idf) @ unit(example_vectors * idf).T, np.zeros((200, 7))]
    )
    np.testing.assert_allclose(
        similarities, -np.sort(-all_similarities)[:, :7], atol=1e-12
    )
    np.testing.assert_allclose(
        similarities,
        np.take_along_axis(all_similarities, neighbours, axis=1),
        atol=1e-12,
    )
    assert all(len(set(row[row >= 0])) == (row >= 0).sum() for row in neighbours)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    result = scored_df.toPandas()

    assert result[result.toxic == 1].predicted.mean() >= 0.9
    assert result[result.toxic == 0].predicted.mean() <= 0.01
    assert ((result.score - result.toxic) ** 2).mean() < 0.02
    assert result.score.mean() == pytest.approx(result.toxic.mean(), abs=0.02)


def test_scores_edge_cases_and_drops_only_toxic_rows(spark):
    duplicate_id_toxic_docs = [
        (None, generate_toxic_text(1)),
        (9005, generate_toxic_text(2)),
    ]
    docs_df = make_docs_df(
        spark, DOCS + make_edge_case_docs() + duplicate_id_toxic_docs
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (777_777, 1), (9000, 0)]
    model = fit_toxicity(docs_df, make_labels_df(spark, LABELS + edge_case_labels))

    filtered_df = model.drop_toxic(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    non_toxic_docs = [doc for doc in DOCS if doc[0] % 4] + make_edge_case_docs()
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        non_toxic_docs
    )

    scored_by_id = {row.doc_id: row for row in model.score(docs_df).collect()}
    assert scored_by_id[9000].evidence == [] and 0 < scored_by_id[9000].score < 0.1
    assert [example.toxic for example in scored_by_id[396].evidence] == [True] * 3
    assert all(example.doc_id % 4 == 0 for example in scored_by_id[396].evidence)


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    docs_df = make_docs_df(spark, DOCS)
    labels_df = make_labels_df(spark, LABELS)
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(recipe.held_out().cast("int") - col("toxic"))
    )
    expected_df = recipe.train_toxicity_model(docs_df, labels_df).score(docs_df)
    actual_df = recipe.train_toxicity_model(
        docs_df.repartition(5), flipped_labels_df
    ).score(docs_df.coalesce(1))
    assert collect_sorted_rows(expected_df, "doc_id", "score") == collect_sorted_rows(
        actual_df, "doc_id", "score"
    )


def test_model_respects_max_examples(spark):
    settings = ToxicitySettings(max_examples=120)
    model = fit_toxicity(
        make_docs_df(spark, DOCS), make_labels_df(spark, LABELS), settings
    )
    assert len(model.example_ids) == 120


def test_vocabulary_includes_all_qualifying_terms(spark):
    insults = generate_rare_words(1, 700)
    toxic_docs = [
        (n, " ".join(random.Random(n).sample(insults, 350))) for n in range(60)
    ]
    docs = toxic_docs + [(n, generate_text(n, 40)) for n in range(60, 200)]
    model = fit_toxicity(
        make_docs_df(spark, docs),
        make_labels_df(spark, [(n, int(n < 60)) for n, _ in docs]),
    )
    expected_terms = {
        word[:prefix_length] for word in insults for prefix_length in (4, 5, 7, None)
    }
    assert sorted(model.vocabulary.entries["term"].to_pylist()) == sorted(
        expected_terms
    )


@pytest.mark.parametrize("insult", ["", INSULTS[0]])
def test_large_labelled_near_duplicate_cluster_does_not_mask_other_toxic_docs(
    spark, insult
):
    words = generate_rare_words(2, 700)
    near_duplicates = [
        (1000 + n, " ".join([*words[:n], f"edit{n}", *words[n + 1 :], insult]))
        for n in range(600)
    ]
    labels_df = make_labels_df(
        spark, LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates]
    )
    model = fit_toxicity(make_docs_df(spark, DOCS + near_duplicates), labels_df)

    unlabelled_docs = DOCS[len(LABELS) :]
    filtered_df = model.drop_toxic(make_docs_df(spark, unlabelled_docs), 0.7)
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        doc[:1] for doc in unlabelled_docs if doc[0] % 4
    )
    assert not set(words) & set(model.vocabulary.entries["term"].to_pylist())


def test_near_duplicates_with_different_labels_are_not_merged(spark):
    non_toxic_docs = [(1000 + n, generate_text(n, 40)) for n, toxic in LABELS if toxic]
    labels_df = make_labels_df(
        spark, LABELS + [(doc_id, 0) for doc_id, _ in non_toxic_docs]
    )
    docs_df = make_docs_df(spark, DOCS + non_toxic_docs)
    filtered_df = fit_toxicity(docs_df, labels_df).drop_toxic(docs_df, 0.7)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [d for d in DOCS if d[0] % 4] + non_toxic_docs
    )


def test_index_size_is_linear_in_posting_count():
    count = 10_000
    index = BlockMaxIndex(
        Vectors(np.ones(count, int), np.arange(count), np.ones(count)), count
    )
    assert len(pickle.dumps(index)) < 100 * count


@pytest.mark.parametrize(
    ("docs", "labels"), [([], LABELS), (DOCS, []), (DOCS, [(1, 0), (2, 0)])]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, docs, labels):
    docs_df = make_docs_df(spark, docs)
    scores = collect_sorted_rows(
        fit_toxicity(docs_df, make_labels_df(spark, labels)).score(docs_df), "score"
    )
    assert len(scores) == len(docs)
    assert all(0 < score <= 0.5 for (score,) in scores)

"""Toxicity scoring with k-nearest neighbours (k-NN) over TF-IDF cosine similarity.

Abuse is often a few words in a long text, so similarity over all words would measure topic instead.
The vocabulary is therefore limited to words and stems associated with toxic examples, plus one
background term that counts every word to distinguish isolated matches from dense ones. Document
frequencies are computed over the whole corpus. Votes are weighted by inverse distance and
calibrated to probabilities by a logistic regression on cross-validated votes (Platt scaling).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    make_valid_utf8,
    xxhash64,
)

from touchline.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    get_parent_indices,
    split_text_batches,
)
from touchline.llm.block_max import BlockMaxIndex, Vectors
from touchline.llm.corpus import text_hash, select_texts, anti_join_docs
from touchline.llm.near_copies import (
    SIGNATURE_SIZE,
    cluster_near_duplicates,
    compute_minhash_signatures,
)
from touchline.workspace import materialize

_BACKGROUND_TERM_ID = 0
_STEM_CHARS = (4, 5, 7)
_NUM_FOLDS = 5
_MIN_DISTANCE = 0.05
_BYTES_PER_BATCH = 4 << 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SCORE_SCHEMA = (
    "doc_id bigint, text_hash bigint, score double, "
    "evidence array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity model.

    `max_examples` caps the size of the model, which is sent to every task. Larger labelled sets
    are sampled by id hash. A term is selected if its likelihood-ratio statistic is at least
    `min_evidence` and it is at least `min_lift` times as frequent in toxic examples as in clean
    ones. `copy_resemblance` is the shingle Jaccard similarity threshold for near-duplicates.
    """

    max_examples: int = 40_000
    min_evidence: float = 15.0
    min_lift: float = 8.0
    background_weight: float = 0.3
    neighbours: int = 15
    shown_neighbours: int = 3
    copy_resemblance: float = 0.5


@dataclass(frozen=True)
class Vocabulary:
    """A table of `term` and `stem_chars` (0 for a whole word). Term ids are 1-based row numbers."""

    entries: pa.Table

    def __len__(self) -> int:
        return self.entries.num_rows + 1

    def frequencies(self, texts: pa.Array) -> Vectors:
        """Return a sparse vector of square-rooted term counts for each text."""
        text_indices, tokens_by_stem_chars = _tokenize_and_stem(texts)
        text_term_keys = []
        for stem_chars, tokens in tokens_by_stem_chars.items():
            entry_indices = np.flatnonzero(
                self.entries["stem_chars"].to_numpy() == stem_chars
            )
            positions = (
                pc.index_in(tokens, self.entries["term"].take(entry_indices))
                .fill_null(-1)
                .to_numpy()
            )
            text_term_keys.append(
                text_indices[positions >= 0] * len(self)
                + entry_indices[positions[positions >= 0]]
                + 1
            )
        text_term_keys.append(text_indices * len(self) + _BACKGROUND_TERM_ID)
        unique_keys, counts = np.unique(
            np.concatenate(text_term_keys), return_counts=True
        )
        sizes = np.bincount(unique_keys // len(self), minlength=len(texts))
        return Vectors(sizes, unique_keys % len(self), np.sqrt(counts))


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with Platt scaling coefficients to calibrate its votes."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text_hash`, `score` and nearest examples as `evidence`.

        The score is the probability that the text is toxic. It depends only on the full text, so
        duplicate rows and null ids need no special handling. A text without words has no
        neighbours and is scored as an all-clean vote. Neighbour ties are broken deterministically.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, _BYTES_PER_BATCH):
                vectors = self.vocabulary.frequencies(batch["text"]).scaled(self.idf)
                neighbours, similarities = self.index.nearest(
                    vectors, self.settings.neighbours
                )
                scores = _logistic(
                    self.curve, _compute_knn_votes(self.toxic, neighbours, similarities)
                )
                result = batch.drop_columns("text").append_column(
                    "score", pa.array(scores)
                )
                yield result.append_column(
                    "evidence", self._evidence(neighbours, similarities)
                )

        return _select_valid_utf8_texts(docs, text_hash()).mapInArrow(
            score_batches, _SCORE_SCHEMA
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return anti_join_docs(docs, self.score(docs).where(col("score") >= threshold))

    def _evidence(self, neighbours: np.ndarray, similarities: np.ndarray) -> pa.Array:
        mask = (neighbours >= 0) & (
            np.arange(neighbours.shape[1]) < self.settings.shown_neighbours
        )
        fields = [
            self.example_ids[neighbours[mask]],
            self.toxic[neighbours[mask]],
            similarities[mask],
        ]
        examples = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        return pa.ListArray.from_arrays(sizes_to_offsets(mask.sum(axis=1)), examples)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and labels without a matching document are ignored. A document or text labelled
    more than once is deduplicated to one example, which is toxic if any of its labels is. If there
    are no toxic examples, or no examples at all, every score is at most 0.5.

    Near-duplicates with the same label form one case. A case counts once for each term in any of
    its examples, and its examples with the same set of selected terms cast a single vote.
    """
    examples = materialize(_examples(docs, labels, settings.max_examples)).rows
    doc_ids, is_toxic, cluster_ids = _group_examples(
        examples, settings.copy_resemblance
    )
    vocabulary = _select_vocabulary(
        examples, doc_ids, _assign_case_ids(cluster_ids, is_toxic), settings
    )
    idf = _compute_idf(_select_valid_utf8_texts(docs), vocabulary)
    idf[_BACKGROUND_TERM_ID] *= settings.background_weight

    frequencies = _collect_vectors(examples, vocabulary)
    unique_indices = _deduplicate_examples(
        frequencies, _assign_case_ids(cluster_ids, is_toxic)
    )
    doc_ids = doc_ids[unique_indices]
    is_toxic = is_toxic[unique_indices]
    cluster_ids = cluster_ids[unique_indices]
    frequencies = frequencies.take(unique_indices)
    votes = _compute_out_of_fold_votes(
        frequencies, is_toxic, cluster_ids, idf, settings
    )
    coefficients = _fit_logistic(
        votes, is_toxic, _assign_case_ids(cluster_ids, is_toxic)
    )
    index = BlockMaxIndex(frequencies.scaled(idf), len(vocabulary))
    return ToxicityModel(
        settings, vocabulary, idf, index, doc_ids, is_toxic, coefficients
    )


def _select_valid_utf8_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return select_texts(docs, *extra_columns).withColumn(
        "text", make_valid_utf8("text")
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize `texts`, returning each token's text index and the lower-case tokens."""
    encoded = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    cleaned = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in encoded], pa.binary()
    )
    tokens = pc.ascii_split_whitespace(cleaned.view(pa.string()))
    non_empty = pc.not_equal(tokens.flatten(), "")
    return pc.list_parent_indices(tokens).filter(
        non_empty
    ).to_numpy(), tokens.flatten().filter(non_empty)


def _tokenize_and_stem(texts: pa.Array) -> tuple[np.ndarray, dict[int, pa.Array]]:
    """Return each token's text index and the lower-case tokens by stem length (0: whole words)."""
    text_indices, tokens = _words(texts)
    stems = {
        stem_chars: pc.utf8_slice_codeunits(tokens, 0, stem_chars)
        for stem_chars in _STEM_CHARS
    }
    return text_indices, {0: tokens, **stems}


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.where("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(int(toxic) > 0) AS toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = _select_valid_utf8_texts(docs).join(broadcast(sample), "doc_id")
    unique_docs = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return unique_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _collect_in_hash_order(df: DataFrame) -> pa.Table:
    """Collect `df` to the driver in a pseudo-random order that depends only on `doc_id`."""
    table = df.withColumn("draw", xxhash64("doc_id")).toArrow()
    return table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])


def _group_examples(
    examples: DataFrame, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return each example's id, label and near-duplicate cluster id."""

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            text_indices, tokens = _words(batch["text"])
            signatures = compute_minhash_signatures(
                tokens, np.bincount(text_indices, minlength=len(batch))
            ).view(np.int32)
            signature_array = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * SIGNATURE_SIZE, signatures.ravel()
            )
            yield batch.drop_columns("text").append_column("sketch", signature_array)

    schema = "doc_id bigint, toxic boolean, sketch array<int>"
    table = _collect_in_hash_order(examples.mapInArrow(minhash_batches, schema))
    signatures = pc.list_flatten(table["sketch"]).to_numpy().reshape(-1, SIGNATURE_SIZE)
    cluster_ids = cluster_near_duplicates(signatures, min_similarity)
    return table["doc_id"].to_numpy(), table["toxic"].to_numpy(), cluster_ids


def _assign_case_ids(cluster_ids: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Assign one case id per (near-duplicate cluster, label) pair. Toxic cases get odd ids."""
    return 2 * cluster_ids + is_toxic


def _count_cases_by_class(case_ids: np.ndarray) -> tuple[int, int]:
    """Return the number of distinct toxic cases and distinct clean cases."""
    n_clean, n_toxic = np.bincount(np.unique(case_ids) % 2, minlength=2).tolist()
    return n_toxic, n_clean


def _score_terms(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_toxic: int,
    n_clean: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return each term's likelihood-ratio statistic, or 0 if it fails `min_evidence` or `min_lift`."""

    def log_likelihood(successes: np.ndarray, n_trials: int) -> np.ndarray:
        outcomes = np.stack([successes, n_trials - successes])
        return (outcomes * np.log(np.maximum(outcomes, 1) / max(n_trials, 1))).sum(
            axis=0
        )

    alt_log_likelihood = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
        clean_counts, n_clean
    )
    statistic = 2 * (
        alt_log_likelihood
        - log_likelihood(toxic_counts + clean_counts, n_toxic + n_clean)
    )
    meets_min_lift = (
        toxic_counts * n_clean >= settings.min_lift * clean_counts * n_toxic
    )
    return np.where(
        meets_min_lift & (statistic >= settings.min_evidence), statistic, 0.0
    )


def _select_vocabulary(
    examples: DataFrame,
    doc_ids: np.ndarray,
    case_ids: np.ndarray,
    settings: ToxicitySettings,
) -> Vocabulary:
    n_toxic, n_clean = _count_cases_by_class(case_ids)
    # Single-example cases need no deduplication, so they are summed in pool 0 (clean) or 1 (toxic).
    pool_ids = np.where(np.bincount(case_ids)[case_ids] > 1, case_ids + 2, case_ids % 2)

    def count_terms_by_pool(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            batch_pool_ids = pool_ids[
                pc.index_in(batch["doc_id"], pa.array(doc_ids)).to_numpy()
            ]
            text_indices, tokens_by_stem_chars = _tokenize_and_stem(batch["text"])
            for stem_chars, tokens in tokens_by_stem_chars.items():
                encoded = tokens.dictionary_encode()
                n_terms = max(len(encoded.dictionary), 1)
                text_term_keys = np.sort(
                    text_indices * n_terms + encoded.indices.to_numpy()
                )
                doc_indices, term_ids = np.divmod(
                    text_term_keys[mark_run_starts(text_term_keys)], n_terms
                )
                pool_term_keys, doc_counts = np.unique(
                    batch_pool_ids[doc_indices] * n_terms + term_ids, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary.take(pool_term_keys % n_terms),
                        "stem_chars": np.full(len(pool_term_keys), stem_chars),
                        "pool": pool_term_keys // n_terms,
                        "holders": doc_counts,
                    }
                )

    @arrow_udf("double")
    def score_terms_udf(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        return pa.array(
            _score_terms(
                toxic_counts.to_numpy(),
                clean_counts.to_numpy(),
                n_toxic,
                n_clean,
                settings,
            )
        )

    class_count_exprs = (
        expr(f"sum(IF(pool % 2 = {label}, cases, 0))") for label in (1, 0)
    )
    terms = (
        examples.mapInArrow(
            count_terms_by_pool,
            "term string, stem_chars bigint, pool bigint, holders bigint",
        )
        .where("length(term) >= stem_chars")
        .groupBy("term", "stem_chars", "pool")
        .agg(expr("IF(pool < 2, sum(holders), 1) AS cases"))
        .groupBy("term", "stem_chars")
        .agg(score_terms_udf(*class_count_exprs).alias("evidence"))
        .where("evidence > 0")
    )
    sort_keys = [
        ("evidence", "descending"),
        ("term", "ascending"),
        ("stem_chars", "ascending"),
    ]
    return Vocabulary(terms.toArrow().sort_by(sort_keys).combine_chunks())


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute smoothed IDF over documents with words, all of which contain the background term."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            np.add.at(doc_counts, vocabulary.frequencies(batch["text"]).terms, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.mapInArrow(count_doc_frequencies, "term bigint, n bigint")
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_counts = np.zeros(len(vocabulary))
    doc_counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return 1 + np.log((1 + doc_counts[_BACKGROUND_TERM_ID]) / (1 + doc_counts))


def _collect_vectors(examples: DataFrame, vocabulary: Vocabulary) -> Vectors:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            sizes, *flat_arrays = vocabulary.frequencies(batch["text"])
            terms, weights = (
                pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
                for values in flat_arrays
            )
            labelled = batch.drop_columns("text")
            yield labelled.append_column("terms", terms).append_column(
                "weights", weights
            )

    schema = "doc_id bigint, toxic boolean, terms array<bigint>, weights array<double>"
    table = _collect_in_hash_order(examples.mapInArrow(vectorize_batches, schema))
    sizes = pc.list_value_length(table["terms"]).to_numpy()
    flat_arrays = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    return Vectors(sizes, *flat_arrays)


def _deduplicate_examples(frequencies: Vectors, case_ids: np.ndarray) -> np.ndarray:
    """Return the first example index per (case, term set), so duplicates cannot dominate a vote."""
    terms_per_example = np.split(
        frequencies.terms, sizes_to_offsets(frequencies.sizes)[1:-1]
    )
    first_indices: dict[tuple[int, bytes], int] = {}
    for index, (case_id, terms) in enumerate(zip(case_ids.tolist(), terms_per_example)):
        first_indices.setdefault((case_id, terms.tobytes()), index)
    return np.fromiter(first_indices.values(), np.int64)


def _compute_knn_votes(
    is_toxic: np.ndarray, neighbours: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the toxic fraction of each row's neighbours, weighted by inverse cosine distance."""
    weights = (neighbours >= 0) / (1 - similarities + _MIN_DISTANCE)
    toxic_weight = (weights * np.append(is_toxic, False)[neighbours]).sum(axis=1)
    return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


def _compute_out_of_fold_votes(
    frequencies: Vectors,
    is_toxic: np.ndarray,
    cluster_ids: np.ndarray,
    idf: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Compute each example's k-NN vote, with neighbours and term selection from the other folds.

    Near-duplicates share a fold to prevent leakage from voting for each other.
    """
    votes = np.zeros(len(is_toxic))
    folds = cluster_ids % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        test_indices = np.flatnonzero(folds == fold)
        train_indices = np.flatnonzero(folds != fold)
        train_vectors = frequencies.take(train_indices)
        train_labels = is_toxic[train_indices]
        case_ids = _assign_case_ids(cluster_ids[train_indices], train_labels)
        case_term_keys = np.unique(
            case_ids[get_parent_indices(train_vectors.sizes)] * len(idf)
            + train_vectors.terms
        )
        term_case_ids, term_ids = np.divmod(case_term_keys, len(idf))
        toxic_counts = np.bincount(term_ids[term_case_ids % 2 == 1], minlength=len(idf))
        clean_counts = np.bincount(term_ids[term_case_ids % 2 == 0], minlength=len(idf))
        term_mask = (
            _score_terms(
                toxic_counts, clean_counts, *_count_cases_by_class(case_ids), settings
            )
            > 0
        )
        term_mask[_BACKGROUND_TERM_ID] = True
        index = BlockMaxIndex(train_vectors.scaled(idf * term_mask), len(idf))
        queries = frequencies.take(test_indices).scaled(idf * term_mask)
        votes[test_indices] = _compute_knn_votes(
            train_labels, *index.nearest(queries, settings.neighbours)
        )
    return votes


def _logistic(coefficients: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefficients[0] + coefficients[1] * votes) / 2)) / 2


def _fit_logistic(
    votes: np.ndarray,
    is_toxic: np.ndarray,
    case_ids: np.ndarray,
    n_iterations: int = 50,
) -> np.ndarray:
    """Fit the intercept and slope by Newton's method. Label smoothing keeps them finite.

    Examples are weighted so that each case has a total weight of 1.
    """
    n_toxic, n_clean = _count_cases_by_class(case_ids)
    targets = np.where(is_toxic, 1 - 1 / (n_toxic + 2), 1 / (n_clean + 2))
    weights = 1 / np.bincount(case_ids)[case_ids]
    features = np.stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    for _ in range(n_iterations):
        fitted = _logistic(coefficients, votes)
        hessian = features * (
            weights * fitted * (1 - fitted)
        ) @ features.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (weights * (targets - fitted))
        )
    return coefficients

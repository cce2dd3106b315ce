"""Mix sources to target weights using Pareto order sampling.

A source whose target is 2.3 times its size contributes two full copies of every document. The
remaining 0.3 is sampled without replacement: each document gets an inclusion probability and is
ranked by its random odds divided by its inclusion odds, and a fixed number with the lowest ranks is
selected (Rosén, "On sampling with probability proportional to size", 1997). Targets are in words,
so sampling is stratified by length, where fixing the document count also fixes the word count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    regexp_count,
    shiftrightunsigned,
    sign,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.corpus import WORD_PATTERN, text_or_empty
from touchline.operators.sequences import number_rows
from touchline.operators.sizing import broadcast_if_small
from touchline.session import apply_runtime_defaults
from touchline.workspace import CheckpointedResult, materialize, pin_pass

_STRATUM_COLUMNS = ["origin", "length_class"]
_CLASSES_PER_DOUBLING = 2
_RANK_BUCKETS = 4096
_RANDOM_BITS = 52


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix, stored as per-stratum cutoffs so applying it does not shuffle documents."""

    docs: DataFrame
    measures: list[Column]
    sized: DataFrame
    quotas: CheckpointedResult

    def report(self) -> DataFrame:
        """Return each input row's `size` in words, its source's `source_size` and `target`, the
        words `taken`, the number of `copies`, and the sampled copy's `inclusion` probability.
        """
        return self._with_copies(self.sized).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            expr("copies * size AS taken"),
            "copies",
            _inclusion_probability().alias("inclusion"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated by its number of copies in the mix."""
        copies_df = self._with_copies(
            self.docs.select(struct("*").alias("row"), *self.measures)
        )
        return copies_df.select(inline(array_repeat("row", "copies")))

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        ranked = _add_pareto_rank(doc_stats, self.quotas.for_join())
        return ranked.withColumn("copies", expr("whole + IF(rank <= cutoff, 1, 0)"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    numbered = number_rows(sources, ["corpus"], [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> SourceMix:
    """Allocate `fraction` of the total word count to sources by `weight`, then sample documents.

    No document appears more than `max_copies` times; a source's shortfall is redistributed to the
    others by weight. Within a source, inclusion probabilities are proportional to `preference`, an
    expression over `docs` such as a quality score. It defaults to the log of the length, which
    downweights fragments. Probabilities are capped at 1, with the excess redistributed to the
    source's other documents. The sample is deterministic given the rows and `seed`.

    A null source is treated as its own source, and a source without a weight contributes nothing.
    Documents with no words, or with a null or negative preference, get only the full copies.
    Duplicate rows have the same rank and are selected or excluded together.
    """
    apply_runtime_defaults(docs.sparkSession)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    preference = log1p(word_count) if preference is None else preference
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    stat_columns = [
        struct("source").alias("origin"),
        word_count.alias("size"),
        (sign(word_count) * greatest(preference.cast("double"), lit(0.0))).alias(
            "preference"
        ),
        ((random_bits + 0.5) / 2**_RANDOM_BITS).alias("draw"),
    ]
    doc_stats = materialize(docs.select("doc_id", *stat_columns)).rows

    totals = doc_stats.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        expr("sum(size * preference) AS preferred_size"),
    )
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("w")
    )
    sources = totals.join(source_weights, "origin", "left").withColumn(
        "w", expr("greatest(w, 0D)")
    )
    allocated = (
        _allocate_word_targets(materialize(sources).rows, fraction, max_copies)
        .withColumn(
            "whole", expr("int(zeroifnull(floor(try_divide(target, source_size))))")
        )
        .withColumn(
            "scale", expr("try_divide(target - whole * source_size, preferred_size)")
        )
        .drop("w", "preferred_size")
    )
    strata = materialize(
        _compute_sample_sizes(doc_stats, _fit_sampling_scales(allocated, doc_stats))
    )
    quotas = strata.rows.join(
        _compute_rank_cutoffs(_add_pareto_rank(doc_stats, strata.for_join())),
        _STRATUM_COLUMNS,
        "left",
    )
    return SourceMix(docs, stat_columns, doc_stats, materialize(quotas))


def _allocate_word_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Set targets by increasing the words per unit of weight until no more sources hit the cap."""
    cap = col("source_size") * max_copies
    rate = 0.0
    while True:
        is_capped = col("w") * rate >= cap
        remaining_words = fraction * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("w"))))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", least(col("w") * rate, cap.cast("double"))
            )
        rate = next_rate


def _fit_sampling_scales(sources: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Increase each source's `scale` until the expected word count meets its target.

    Each iteration excludes documents with probability 1 and solves for the scale over the rest,
    stopping once no more documents reach 1. Returns a DataFrame prepared for use in a join.
    """
    by_preference = doc_stats.where("preference > 0").groupBy("origin", "preference")
    preference_totals = materialize(
        by_preference.agg(F.sum("size").alias("words"))
    ).rows
    is_certain = _inclusion_probability() >= 1
    solved_scale = expr(
        "try_divide(target - whole * source_size - certain_words, open_weight)"
    )
    state = pin_pass(sources)
    while True:
        source_totals = (
            preference_totals.join(state.for_join(), "origin")
            .groupBy("origin")
            .agg(
                F.sum(when(is_certain, col("words")).otherwise(0)).alias(
                    "certain_words"
                ),
                F.sum(when(~is_certain, expr("words * preference"))).alias(
                    "open_weight"
                ),
                F.max(when(~is_certain, col("preference"))).alias("most_preferred"),
            )
        )
        joined = state.rows.select(sources.columns).join(
            source_totals, "origin", "left"
        )
        next_scale = greatest("scale", when(col("certain_words") > 0, solved_scale))
        clipped_count = expr("count_if(scale * most_preferred >= 1)")
        state = pin_pass(joined.withColumn("scale", next_scale), clipped=clipped_count)
        if not state.metrics["clipped"]:
            return state.no_larger(state.rows.select(sources.columns))


def _inclusion_probability() -> Column:
    return expr("least(zeroifnull(scale) * preference, 1D)")


def _add_length_class(doc_stats: DataFrame) -> DataFrame:
    length_class = floor(_CLASSES_PER_DOUBLING * log2(col("size") + 1))
    return doc_stats.withColumn("length_class", length_class)


def _add_pareto_rank(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Add the Pareto `rank`: q = random odds / inclusion odds, mapped to 0..1 as q / (1 + q)."""
    numerator = col("draw") * (1 - _inclusion_probability())
    denominator = (1 - col("draw")) * _inclusion_probability()
    rank = numerator / (numerator + denominator)
    return (
        _add_length_class(doc_stats)
        .join(strata, _STRATUM_COLUMNS)
        .withColumn("rank", rank)
    )


def _compute_sample_sizes(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each stratum's `sample_size` from the sum of its inclusion probabilities.

    The rounding error, in words, is carried over from longer length classes to shorter ones.
    """
    strata = (
        _add_length_class(doc_stats)
        .join(sources, "origin")
        .groupBy(*sources.columns, "length_class")
        .agg(
            F.sum(_inclusion_probability()).alias("expected"),
            F.sum(_inclusion_probability() * col("size")).alias("words"),
            count_if(_inclusion_probability() >= 1).alias("certain"),
            count_if(_inclusion_probability() > 0).alias("possible"),
        )
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        mean_length = coalesce(
            try_divide(stratum["words"], stratum["expected"]), lit(1.0)
        )
        rounded = F.round(target_words / mean_length).cast("bigint")
        sample_size = least(greatest(rounded, stratum["certain"]), stratum["possible"])
        allocation = struct(
            stratum["length_class"].alias("length_class"),
            sample_size.alias("sample_size"),
        )
        return struct(
            (target_words - sample_size * mean_length).alias("owed"),
            array_append(acc["fixed"], allocation).alias("fixed"),
        )

    stratum = struct("length_class", "expected", "words", "certain", "possible")
    empty_allocations = array().cast(
        "array<struct<length_class: bigint, sample_size: bigint>>"
    )
    initial = struct(lit(0.0).alias("owed"), empty_allocations.alias("fixed"))
    allocations = aggregate(
        sort_array(collect_list(stratum), asc=False), initial, allocate_stratum
    )
    by_source = strata.groupBy(sources.columns).agg(allocations["fixed"].alias("fixed"))
    return by_source.select(*sources.columns, inline("fixed"))


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document in each stratum.

    A histogram of the ranks locates the bucket containing the cutoff, so only that one is sorted.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        counts = df.groupBy(*_STRATUM_COLUMNS, "wanted", order_col).count()
        running_total = F.sum("count").over(
            Window.partitionBy(*_STRATUM_COLUMNS).orderBy(order_col)
        )
        counts = counts.withColumn(
            "wanted", col("wanted") - running_total + col("count")
        )
        return counts.where("wanted BETWEEN 1 AND count").drop("count")

    bucketed = ranked.withColumn("slice", floor(col("rank") * _RANK_BUCKETS))
    cutoff_buckets = find_cutoff(
        bucketed.withColumnRenamed("sample_size", "wanted"), "slice"
    )
    cutoff_ranks = find_cutoff(
        bucketed.join(broadcast_if_small(cutoff_buckets), [*_STRATUM_COLUMNS, "slice"]),
        "rank",
    )
    return cutoff_ranks.select(*_STRATUM_COLUMNS, col("rank").alias("cutoff"))

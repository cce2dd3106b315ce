"""Permutation importance: the increase in model loss when one feature is shuffled."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from touchline.models.inputs import (
    OUTCOME_PROB_COLUMNS,
    FeatureExprs,
    build_standard_feature_exprs,
)
from touchline.models.predictions import train_outcome_model, train_over_model
from touchline.models.training import hold_out_last_season, log_loss, with_probabilities
from touchline.schemas import FIXTURE_KEYS
from touchline.sources.lake import Lake
from touchline.workspace import CheckpointedResult, run_in_parallel, materialize

_ROWS_PER_SHUFFLE_GROUP = 1000


def compute_permutation_importance(lake: Lake, matches: DataFrame) -> DataFrame:
    """Rank features by the increase in holdout log loss when each one is permuted.

    Uses the published outcome and over-2.5 classifiers, fitted without the latest season.
    Correlated features share their importance, so a low rank means that a feature adds little
    beyond the others, not that it is uninformative.
    """
    feature_exprs = build_standard_feature_exprs()
    train_df, test_df = hold_out_last_season(matches)
    permuted_df = _with_permuted_features(
        materialize(_build_feature_vectors(test_df, feature_exprs)), list(feature_exprs)
    )

    def compute_losses(
        model_name: str,
        train_fn: Callable[..., PipelineModel],
        label_col: str,
        prob_cols: Sequence[str],
    ) -> DataFrame:
        classifier = train_fn(lake, train_df).stages[-1]
        return (
            with_probabilities(classifier, permuted_df, prob_cols)
            .groupBy(lit(model_name).alias("model"), "feature")
            .agg(log_loss(prob_cols, label_col).alias("log_loss"))
        )

    outcome_losses, over_losses = run_in_parallel(
        matches.sparkSession,
        lambda: compute_losses(
            "outcome", train_outcome_model, "outcome", OUTCOME_PROB_COLUMNS
        ),
        lambda: compute_losses(
            "over_25", train_over_model, "label_ou25", ("p_under", "p_over")
        ),
    )
    model_window = Window.partitionBy("model")
    baseline_loss = expr("max(IF(feature IS NULL, log_loss, NULL))").over(model_window)
    return (
        outcome_losses.union(over_losses)
        .withColumn("importance", col("log_loss") - baseline_loss)
        .where("feature IS NOT NULL")
        .withColumn(
            "rank",
            row_number().over(model_window.orderBy(desc("importance"), "feature")),
        )
    )


def _build_feature_vectors(
    examples: DataFrame, feature_exprs: FeatureExprs
) -> DataFrame:
    """Select each example's labels, feature array (`own`) and deterministic shuffle key (`lot`)."""
    feature_values = array(
        *(expr(f"double({sql})") for sql in feature_exprs.values())
    ).alias("own")
    return examples.select(
        "outcome", "label_ou25", xxhash64(*FIXTURE_KEYS).alias("lot"), feature_values
    )


def _with_permuted_features(
    vectors: CheckpointedResult, feature_names: list[str]
) -> DataFrame:
    """Explode each row into an unchanged copy (`feature` null) and one copy per permuted feature.

    Rows are hashed into small buckets by `lot`. Each takes its replacement values from the previous
    row in its bucket, and the first row wraps around to the last.
    """
    n_buckets = vectors.count // _ROWS_PER_SHUFFLE_GROUP + 1
    bucket_window = Window.partitionBy(pmod("lot", lit(n_buckets))).orderBy("lot")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shifted_values = coalesce(
        lag("own").over(bucket_window), last("own").over(unbounded_window)
    )
    permuted_values = expr(
        "transform(own, (value, index) -> IF(index = swapped, borrowed[index], value))"
    )
    return (
        vectors.rows.withColumn("borrowed", shifted_values)
        .select(
            "*", posexplode(lit([*feature_names, None])).alias("swapped", "feature")
        )
        .select(
            "outcome",
            "label_ou25",
            "feature",
            array_to_vector(permuted_values).alias("features"),
        )
    )

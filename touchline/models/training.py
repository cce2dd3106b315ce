"""Model training, persistence and scoring. Every model includes its own feature stages."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from touchline.models.inputs import (
    RESULT_COLUMNS,
    FeatureExprs,
    build_training_examples,
)
from touchline.sources import files
from touchline.sources.lake import Lake
from touchline.workspace import run_in_parallel, materialize

MIN_REG_PARAM = 0.01
# Expected size of the change in log odds per standard deviation of a pre-match feature.
_COEFFICIENT_PRIOR_STDDEV = 0.1
# Training makes dozens of passes over the data, and for tasks with fewer examples than this the
# scheduling overhead exceeds the compute time.
_EXAMPLES_PER_TASK = 20_000


def hold_out_last_season(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return training examples from earlier seasons and test examples from the latest season.

    Seasons overlap in time, so the held-out season is also excluded from the history used for
    training features. Otherwise a held-out score could leak into its own prediction via the model.
    """
    results = materialize(matches.select(RESULT_COLUMNS), last=F.max("season"))
    appearances = results.rows.select(
        explode(array("home_team_id", "away_team_id")).alias("team_id")
    )
    max_team_matches, last_season = run_in_parallel(
        matches.sparkSession,
        lambda: appearances.groupBy("team_id").count().agg(F.max("count")).first()[0],
        lambda: results.metrics["last"],
    )
    is_last_season = col("season") == last_season
    train_df, test_df = run_in_parallel(
        matches.sparkSession,
        lambda: materialize(
            build_training_examples(
                results.rows.where(~is_last_season), at_most=max_team_matches
            )
        ).rows,
        lambda: materialize(
            build_training_examples(results.rows, at_most=max_team_matches).where(
                is_last_season
            )
        ).rows,
    )
    return train_df, test_df


def build_feature_stages(feature_exprs: FeatureExprs) -> list[Transformer]:
    """Build the stages that evaluate `feature_exprs` and assemble them into a `features` vector."""
    select_list = ", ".join(
        f"double({sql}) AS x_{name}" for name, sql in feature_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"x_{name}" for name in feature_exprs], outputCol="features"
        ),
    ]


def prepare_training_set(
    examples: DataFrame, label_cols: Sequence[str], classes: int
) -> tuple[DataFrame, int]:
    """Return `examples` smoothed and coalesced for training, and the resulting row count.

    One pseudo-example with null features is added for each label value from 0 to `classes` - 1.
    This add-one smoothing gives every outcome a nonzero probability, even with very little data.
    """
    label_values = examples.sparkSession.range(classes, numPartitions=1)
    pseudo_examples = label_values.selectExpr(
        *(f"id AS {label_col}" for label_col in label_cols)
    )
    train_df = examples.unionByName(pseudo_examples, allowMissingColumns=True)
    row_count = examples.count() + classes
    return train_df.coalesce(math.ceil(row_count / _EXAMPLES_PER_TASK)), row_count


def fit_classifier(
    examples: DataFrame,
    feature_exprs: FeatureExprs,
    label_col: str,
    classes: int,
    penalty: float | None = None,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression for labels from 0 to `classes` - 1.

    The default penalty corresponds to a fixed prior on the coefficients: it prevents overfitting
    on small training sets, and decreases to `MIN_REG_PARAM` as the row count grows.
    """
    examples, row_count = prepare_training_set(examples, [label_col], classes)
    if penalty is None:
        penalty = max(MIN_REG_PARAM, 1 / (row_count * _COEFFICIENT_PRIOR_STDDEV**2))
    regression = LogisticRegression(labelCol=label_col, regParam=penalty, tol=1e-4)
    return Pipeline(stages=[*build_feature_stages(feature_exprs), regression]).fit(
        examples
    )


def with_probabilities(
    model: Transformer, df: DataFrame, prob_cols: Sequence[str | None]
) -> DataFrame:
    """Add a probability column per class, named by `prob_cols`. Classes named `None` are skipped."""
    predictions = model.transform(df).withColumn(
        "probability", vector_to_array("probability")
    )
    prob_exprs = (
        f"probability[{index}] AS {name}"
        for index, name in enumerate(prob_cols)
        if name
    )
    return predictions.selectExpr(*df.columns, *prob_exprs)


def log_loss(prob_cols: Sequence[str], label_col: str) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    return expr(f"-avg(ln(array({', '.join(prob_cols)})[int({label_col})]))")


def save_model(lake: Lake, name: str, model: PipelineModel) -> PipelineModel:
    """Save `model` as the next version of `name` and return the reloaded model."""
    model_dir = lake.path(f"models/{name}")
    path = files.unique_commit_path(
        model_dir, files.next_commit_number(lake.spark, model_dir), "model"
    )
    model.save(path)
    files.touch(lake.spark, f"{path}/{files.SUCCESS_MARKER}")
    return PipelineModel.load(path)


def load_model(lake: Lake, name: str) -> PipelineModel | None:
    """Load the latest committed version of `name`, or return `None` if there is none."""
    latest_commit = files.get_latest_commit(lake.spark, lake.path(f"models/{name}"))
    return PipelineModel.load(latest_commit.path) if latest_commit else None

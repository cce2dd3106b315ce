"""Out-of-sample evaluation of the outcome model: walk-forward backtesting and calibration."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
)

from touchline.functions.instants import to_utc_date
from touchline.models.inputs import (
    OUTCOME_LABELS,
    OUTCOME_PROB_COLUMNS,
    build_standard_feature_exprs,
    build_training_examples,
)
from touchline.models.training import fit_classifier, log_loss, with_probabilities
from touchline.schemas import SEASON_COLUMNS
from touchline.sources.lake import Lake
from touchline.sources.tables import create_empty_df
from touchline.workspace import run_in_parallel, materialize

CALIBRATION_BINS = 10

_SCORE_COLUMNS = {
    "period_start": "date",
    **SEASON_COLUMNS,
    "fixture_id": "bigint",
    "outcome": "int",
    **dict.fromkeys(OUTCOME_PROB_COLUMNS, "double"),
    "train_rows": "bigint",
    "base_rate": "double",
}


def run_walk_forward_backtest(lake: Lake, matches: DataFrame) -> DataFrame:
    """Evaluate the outcome model on each half-year after refitting it on all earlier matches.

    Writes each test match's probabilities to the lake and returns metrics per period. The baseline
    always predicts the class frequencies of the training set.
    """
    half_year_start = expr("make_date(year(day), IF(month(day) <= 6, 1, 7), 1)")
    dated_examples = build_training_examples(matches).withColumn(
        "day", to_utc_date("fixture_ts_utc")
    )
    period = col("period_start")
    examples = materialize(
        dated_examples.withColumn("period_start", half_year_start),
        periods=collect_set(period),
    )

    def score_period(start: date) -> DataFrame:
        train_df = examples.rows.where(period < start)
        test_df = examples.rows.where(period == start)
        model = fit_classifier(
            train_df,
            build_standard_feature_exprs(),
            "outcome",
            len(OUTCOME_PROB_COLUMNS),
        )
        scored_df = with_probabilities(model, test_df, OUTCOME_PROB_COLUMNS)
        return scored_df.withColumns(_build_baseline_columns(train_df)).select(
            *_SCORE_COLUMNS
        )

    test_periods = sorted(examples.metrics["periods"])[1:]
    period_dfs = run_in_parallel(
        lake.spark, *(partial(score_period, start) for start in test_periods)
    )
    predictions = reduce(
        DataFrame.union, period_dfs, create_empty_df(lake.spark, _SCORE_COLUMNS)
    )
    saved_predictions = lake.result_table("predictions/backtest").write(predictions)

    probabilities = array(*OUTCOME_PROB_COLUMNS)
    predicted_class = array_position(probabilities, array_max(probabilities)) - 1
    return saved_predictions.groupBy("period_start", "train_rows").agg(
        F.count("*").alias("test_rows"),
        expr("-avg(ln(base_rate)) AS baseline_log_loss"),
        log_loss(OUTCOME_PROB_COLUMNS, "outcome").alias("model_log_loss"),
        avg((predicted_class == col("outcome")).cast("int")).alias("accuracy"),
    )


def _build_baseline_columns(train_df: DataFrame) -> dict[str, Column]:
    """Build columns for the training row count and the add-one smoothed prior of a row's outcome."""
    classes = range(len(OUTCOME_PROB_COLUMNS))
    counts = train_df.agg(
        *(count_if(col("outcome") == outcome) for outcome in classes)
    ).first()
    class_priors = [(count + 1) / (sum(counts) + len(classes)) for count in counts]
    return {
        "train_rows": lit(sum(counts)),
        "base_rate": get(lit(class_priors), "outcome"),
    }


def compute_calibration(
    predictions: DataFrame, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed rate per outcome and probability bin.

    `predictions` must contain each match's `label_1x2` and the `OUTCOME_PROB_COLUMNS`.
    """
    stack_args = ", ".join(
        f"'{label}', {name}"
        for label, name in zip(OUTCOME_LABELS, OUTCOME_PROB_COLUMNS)
    )
    unpivoted_df = predictions.selectExpr(
        "label_1x2", f"stack({len(OUTCOME_PROB_COLUMNS)}, {stack_args}) AS (outcome, p)"
    )
    bin_start = least(floor(col("p") * n_bins), lit(n_bins - 1)) / n_bins
    return unpivoted_df.groupBy("outcome", bin_start.alias("bin_start")).agg(
        F.count("*").alias("matches"),
        avg("p").alias("mean_probability"),
        expr("avg(int(label_1x2 = outcome)) AS observed_rate"),
    )

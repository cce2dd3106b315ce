"""Queries for model training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    anomalies,
    backtest,
    importance,
    predictions,
    styles,
    tuning,
)
from touchline.queries import inputs
from touchline.sources.lake import Lake


def predict_match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw or away win for the held-out latest season.

    The model is fitted on earlier seasons, saved and reloaded. One row per match with its label
    and three class probabilities.
    """
    return predictions.predict_holdout_outcomes(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def predict_over_25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict over 2.5 goals for the held-out latest season.

    The model is fitted on earlier seasons, saved and reloaded. One row per match with its label
    and probability.
    """
    return predictions.predict_holdout_over_25(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def predict_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home and away goals for the held-out latest season.

    Two Poisson regressions are fitted on earlier seasons, saved and reloaded. One row per match
    with actual and expected goals.
    """
    return predictions.predict_holdout_goals(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def score_upcoming_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outcome and over-2.5 probabilities for every unplayed fixture.

    Both models are trained on all finished matches. Predictions are stored by run date, so earlier
    forecasts are retained.
    """
    current_silver = inputs.read_current_silver(spark, data_dir)
    return predictions.publish_predictions(
        Lake.fresh(spark), current_silver, inputs.today()
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the outcome model, refitting every half-year.

    One row per half-year with the model's log loss and accuracy, and the loss of a baseline that
    always predicts the historical outcome rates.
    """
    return backtest.run_walk_forward_backtest(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def outcome_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcome model's predicted probabilities with observed frequencies.

    Probabilities can be used as odds only if they are well calibrated. One row per outcome and
    probability bin of width 0.1, on the held-out season.
    """
    return backtest.compute_calibration(predict_match_outcome(spark, data_dir))


def tune_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the form window length and regularisation, and keep the best outcome model.

    Candidates are validated on matches played after their training data. One row per candidate.
    """
    return tuning.tune_outcome(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance for the outcome and over-2.5 models.

    One row per model and feature, to show which features are worth maintaining.
    """
    return importance.compute_permutation_importance(
        Lake.fresh(spark), inputs.read_valid_matches(spark, data_dir)
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons by their scoring, conceding and draw patterns.

    Teams in the same cluster are comparable across leagues. One row per team season with at least
    five matches.
    """
    return styles.cluster_team_styles(inputs.read_valid_matches(spark, data_dir))


def silver_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silver partitions whose size, nulls or match scores suggest a bad API pull.

    This catches issues that no validation rule covers. One row per partition with its anomaly
    score and the signal responsible.
    """
    return anomalies.score_folder_anomalies(inputs.read_silver_history(spark, data_dir))

"""The pre-match models: outcome, over 2.5 goals and expected goals."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.errors import MissingInputError
from touchline.functions.outcomes import label_1x2
from touchline.models.inputs import (
    OUTCOME_PROB_COLUMNS,
    build_standard_feature_exprs,
    build_training_examples,
    with_history_features,
)
from touchline.models.training import (
    fit_classifier,
    hold_out_last_season,
    load_model,
    build_feature_stages,
    save_model,
    prepare_training_set,
    with_probabilities,
)
from touchline.models.tuning import EXTRA_WINDOW_LENGTHS
from touchline.plans import silver
from touchline.plans.features import KICK_OFF_COLUMNS
from touchline.schemas import FIXTURE_KEYS, SEASON_KEYS, SIDES, SILVER_COLUMNS
from touchline.sources.folders import FolderTable
from touchline.sources.lake import Lake
from touchline.workspace import run_in_parallel, materialize

_OVER_PROB_COLUMNS = (None, "p_over")


def train_outcome_model(lake: Lake, examples: DataFrame) -> PipelineModel:
    """Fit and save the home/draw/away classifier."""
    model = fit_classifier(
        examples, build_standard_feature_exprs(), "outcome", len(OUTCOME_PROB_COLUMNS)
    )
    return save_model(lake, "outcome", model)


def train_over_model(lake: Lake, examples: DataFrame) -> PipelineModel:
    """Fit and save the over-2.5-goals classifier."""
    model = fit_classifier(
        examples, build_standard_feature_exprs(), "label_ou25", len(_OVER_PROB_COLUMNS)
    )
    return save_model(lake, "over_25", model)


def train_goals_model(lake: Lake, examples: DataFrame) -> PipelineModel:
    """Fit and save a Poisson regression for each side's goals."""
    regressions = [
        GeneralizedLinearRegression(
            family="poisson",
            labelCol=f"goals_{side}",
            predictionCol=f"expected_{side}",
            regParam=1e-3,
            tol=1e-3,
        )
        for side in SIDES
    ]
    train_df, _ = prepare_training_set(
        examples, [f"goals_{side}" for side in SIDES], classes=4
    )
    model = Pipeline(
        stages=[*build_feature_stages(build_standard_feature_exprs()), *regressions]
    ).fit(train_df)
    return save_model(lake, "goals", model)


def predict_holdout_outcomes(lake: Lake, matches: DataFrame) -> DataFrame:
    """Predict outcome probabilities for the latest season with a model fitted on earlier ones."""
    matches = matches.where(label_1x2().isNotNull())
    train_df, test_df = hold_out_last_season(matches)
    predictions = with_probabilities(
        train_outcome_model(lake, train_df), test_df, OUTCOME_PROB_COLUMNS
    )
    return predictions.select(*FIXTURE_KEYS, "label_1x2", *OUTCOME_PROB_COLUMNS)


def predict_holdout_over_25(lake: Lake, matches: DataFrame) -> DataFrame:
    """Predict over-2.5 probabilities for the latest season with a model fitted on earlier ones."""
    train_df, test_df = hold_out_last_season(matches)
    predictions = with_probabilities(
        train_over_model(lake, train_df), test_df, _OVER_PROB_COLUMNS
    )
    return predictions.select(*FIXTURE_KEYS, "label_ou25", "p_over")


def predict_holdout_goals(lake: Lake, matches: DataFrame) -> DataFrame:
    """Predict expected goals for the latest season with a model fitted on earlier ones."""
    matches = silver.filter_plausible_scores(matches)
    train_df, test_df = hold_out_last_season(matches)
    predictions = train_goals_model(lake, train_df).transform(test_df)
    return predictions.select(
        *FIXTURE_KEYS, "goals_home", "goals_away", "expected_home", "expected_away"
    )


def get_prediction_table(lake: Lake) -> FolderTable:
    """Return the table of upcoming fixture predictions, partitioned by league, season and run date."""
    columns = {
        **{name: SILVER_COLUMNS[name] for name in ("fixture_id", *KICK_OFF_COLUMNS)},
        **dict.fromkeys((*OUTCOME_PROB_COLUMNS, "p_over"), "double"),
    }
    return lake.folder_table("predictions/fixtures", columns, never_null="fixture_id")


def publish_predictions(
    lake: Lake, current_fixtures: DataFrame, run_date: str, tuned: bool = False
) -> DataFrame:
    """Train on all matches, score every unplayed fixture and write the results under `run_date`.

    If `tuned` is set, outcomes are predicted by the latest model that `tune_outcome` saved.
    """
    tuned_model = load_model(lake, "outcome_tuned") if tuned else None
    if tuned and tuned_model is None:
        raise MissingInputError("No outcome model has been tuned in this lake yet.")
    matches = silver.filter_valid_matches(current_fixtures)
    train_df, upcoming_df = run_in_parallel(
        lake.spark,
        lambda: materialize(build_training_examples(matches)).rows,
        lambda: with_history_features(
            silver.filter_upcoming(current_fixtures),
            matches,
            EXTRA_WINDOW_LENGTHS if tuned else (),
        ),
    )
    outcome_model, over_model = run_in_parallel(
        lake.spark,
        lambda: tuned_model or train_outcome_model(lake, train_df),
        lambda: train_over_model(lake, train_df),
    )
    predictions = with_probabilities(
        over_model,
        with_probabilities(outcome_model, upcoming_df, OUTCOME_PROB_COLUMNS),
        _OVER_PROB_COLUMNS,
    )

    table = get_prediction_table(lake)
    run_date_lit = lit(run_date)
    table.replace(
        predictions.withColumn("dt", run_date_lit),
        current_fixtures.select(*SEASON_KEYS, run_date_lit.alias("dt")).distinct(),
    )
    return table.read().where(col("dt") == run_date_lit).drop("dt")

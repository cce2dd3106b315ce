"""Grid search over form window length and regularisation for the outcome model."""

from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile, unix_date

from touchline.errors import MissingInputError
from touchline.functions.instants import to_utc_date
from touchline.models.inputs import (
    OUTCOME_PROB_COLUMNS,
    build_standard_feature_exprs,
    build_training_examples,
)
from touchline.models.training import (
    fit_classifier,
    log_loss,
    save_model,
    with_probabilities,
)
from touchline.plans.form import FORM_LENGTH
from touchline.schemas import to_ddl
from touchline.sources.lake import Lake
from touchline.workspace import run_in_parallel, materialize

WINDOW_LENGTHS = (3, 5, 10)
EXTRA_WINDOW_LENGTHS = [length for length in WINDOW_LENGTHS if length != FORM_LENGTH]
REG_PARAMS = (0.001, 0.01, 0.1)
# Kick-off date quantiles at which the training and validation sets end.
SPLIT_QUANTILES = (0.6, 0.8)

_REPORT_COLUMNS = {
    "window_length": "int",
    "penalty": "double",
    "validation_log_loss": "double",
    "is_best": "boolean",
    "test_log_loss": "double",
}


class _Candidate(NamedTuple):
    window_length: int
    penalty: float

    def fit(self, examples: DataFrame) -> PipelineModel:
        feature_exprs = build_standard_feature_exprs(self.window_length)
        return fit_classifier(
            examples, feature_exprs, "outcome", len(OUTCOME_PROB_COLUMNS), self.penalty
        )


def tune_outcome(lake: Lake, matches: DataFrame) -> DataFrame:
    """Grid-search form window length and regularisation, and save the best outcome model.

    Matches are split chronologically into training (60%), validation (20%) and test (20%) sets.
    Only the best candidate is refitted on the first 80% and evaluated on the test set.
    """
    train_df, validation_df, test_df = _split_by_day(
        materialize(build_training_examples(matches, EXTRA_WINDOW_LENGTHS)).rows
    )

    def evaluate_candidate(candidate: _Candidate) -> float | None:
        return _evaluate_log_loss(candidate.fit(train_df), validation_df)

    candidates = [_Candidate(*params) for params in product(WINDOW_LENGTHS, REG_PARAMS)]
    losses = run_in_parallel(
        lake.spark,
        *(partial(evaluate_candidate, candidate) for candidate in candidates)
    )
    # If the validation set is empty, every loss is None and the first candidate is selected.
    _, best = min(zip(losses, candidates))
    model = save_model(lake, "outcome_tuned", best.fit(train_df.union(validation_df)))

    report_rows = [
        (
            *candidate,
            loss,
            candidate == best,
            _evaluate_log_loss(model, test_df) if candidate == best else None,
        )
        for candidate, loss in zip(candidates, losses)
    ]
    report_df = lake.spark.createDataFrame(report_rows, to_ddl(_REPORT_COLUMNS))
    return lake.result_table("reports/outcome_tuning").write(
        report_df.hint("rebalance")
    )


def _split_by_day(examples: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split at `SPLIT_QUANTILES`. Daily counts make exact, deterministic cut-offs cheap."""
    day = unix_date(to_utc_date("fixture_ts_utc"))
    daily_counts = examples.groupBy(day.alias("day")).count()
    cutoffs = daily_counts.agg(
        percentile("day", list(SPLIT_QUANTILES), col("count"))
    ).first()[0]
    if cutoffs is None:
        raise MissingInputError("There are no matches to tune a model on.")
    train_end, validation_end = cutoffs
    is_validation = (day > train_end) & (day <= validation_end)
    return (
        examples.where(day <= train_end),
        examples.where(is_validation),
        examples.where(day > validation_end),
    )


def _evaluate_log_loss(model: PipelineModel, examples: DataFrame) -> float | None:
    predictions = with_probabilities(model, examples, OUTCOME_PROB_COLUMNS)
    return predictions.agg(log_loss(OUTCOME_PROB_COLUMNS, "outcome")).first()[0]

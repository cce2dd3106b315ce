"""Queries that build and maintain the feature layer."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.all_layers import run_all_layers
from touchline.jobs.features import backfill_features, build_features, merge_features
from touchline.jobs.tasks import run_feature_tasks
from touchline.plans import features, silver
from touchline.queries import inputs
from touchline.schemas import SEASON_KEYS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_table


def silver_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from current silver.

    One row per finished match with its 1X2 and over-2.5 labels and both teams' pre-match last-five
    form and streaks. A CSV sample and a checks document are written for each partition.
    """
    lake = Lake.fresh(spark)
    build_features(
        lake, inputs.read_current_silver_as_stored(spark, data_dir), inputs.today()
    )
    return lake.features.read().drop("dt")


def pulls_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from logged API calls to features and their reports.

    Each stage reads only the previous stage's persisted output, and an interrupted run resumes
    where it stopped. Returns the stored feature rows.
    """
    return run_all_layers(
        inputs.read_pulls(spark, data_dir), Lake.fresh(spark).root, inputs.today()
    )


def feature_season_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested feature builds with strict validation and report each result.

    A season with no silver data, or with a full-time row missing its score, writes nothing and does
    not block other seasons. One row per request.
    """
    tasks = read_table(spark, data_dir, "season_tasks")
    return run_feature_tasks(
        Lake.fresh(spark), inputs.read_current_silver(spark, data_dir), tasks
    )


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each season's checks document and read it back as flat columns.

    The document records a feature partition's size, label counts and over-2.5 rate, so a bad build
    can be detected without scanning the data.
    """
    table = Lake.fresh(spark).feature_checks
    table.replace(
        features.build_feature_checks(
            features.build_feature_table(inputs.read_current_silver(spark, data_dir))
        )
    )
    return table.read().selectExpr(
        *SEASON_KEYS,
        "rows AS row_count",
        "cols AS column_count",
        *(
            f"zeroifnull(label_1x2_counts['{label}']) AS label_{label.lower()}_rows"
            for label in ("1", "X", "2", features.NULL_LABEL)
        ),
        *("ou25_rate", "some_home_cols", "some_away_cols"),
    )


def features_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table as of every silver partition date.

    Each partition is built only from that date's silver data, so experiments can be reproduced
    without later corrections.
    """
    lake = Lake.fresh(spark)
    backfill_features(lake, inputs.read_silver_history(spark, data_dir))
    return lake.feature_history.read()


def feature_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features from the previous silver partition, merge in the latest and list the changes.

    A corrected result also changes both teams' subsequent form. One row per inserted, updated or
    deleted fixture; only those rows are written.
    """
    lake = Lake.fresh(spark)
    history = inputs.read_silver_history(spark, data_dir)
    partitions = silver.build_folder_sequence(history)
    merge_features(lake, silver.filter_to_folders(history, partitions.where("age = 1")))
    return merge_features(
        lake, silver.filter_to_folders(history, partitions.where("age = 0"))
    )


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every full-time fixture, with nulls where the score is missing.

    One row per fixture with its goal margin, total goals, and 1X2 and over-2.5 labels. Unlike the
    feature table, it retains matches that cannot be labelled.
    """
    return features.label_fixtures(inputs.read_current_silver(spark, data_dir))


def upcoming_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training table's form features for upcoming fixtures.

    Using the same features avoids training-serving skew. One row per fixture that has not started,
    computed from strictly earlier results.
    """
    return features.build_upcoming_features(inputs.read_current_silver(spark, data_dir))

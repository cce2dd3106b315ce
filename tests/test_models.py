"""Tests for model holdout accuracy, data leakage and edge-case inputs."""

import numpy as np
import pytest

from tests.building import write_input_file, at, make_fixture, make_df
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    to_records,
    run_sql,
    values,
)
from tests.planted import make_synthetic_tables
from touchline.models.anomalies import score_folder_anomalies
from touchline.models.backtest import compute_calibration
from touchline.models.inputs import (
    OUTCOME_PROB_COLUMNS,
    RESULT_COLUMNS,
    build_standard_feature_exprs,
    build_training_examples,
    with_history_features,
)
from touchline.models.predictions import publish_predictions
from touchline.models.training import hold_out_last_season, load_model
from touchline.models.tuning import tune_outcome
from touchline.queries import inputs, models, streams
from touchline.schemas import FIXTURE_KEYS, FORM_FEATURES
from touchline.workspace import materialize


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("planted")
    for name, rows in make_synthetic_tables().items():
        write_input_file(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="module", params=["sf0.01", "planted"])
def data_dir(request, data_root, planted_dir) -> str:
    return planted_dir if request.param == "planted" else str(data_root / request.param)


@pytest.fixture(scope="module")
def matches(data_dir):
    sql = """-- uses: matches
             SELECT league, season, fixture_id, fixture_ts_utc::DATE AS day, goals_home, goals_away,
                    1 - sign(goals_home - goals_away) AS outcome,
                    (goals_home + goals_away > 2)::INTEGER AS over_line
             FROM matches"""
    return run_sql(data_dir, sql).to_pandas()


def log_loss_improvement(probabilities: np.ndarray, labels, train_labels) -> float:
    """Return the relative log loss reduction over always predicting the training class priors."""
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    priors = np.bincount(train_labels) / len(train_labels)
    true_class_probs = probabilities[np.arange(len(labels)), labels]
    return 1 - np.log(true_class_probs).mean() / np.log(priors[labels]).mean()


def split_scored_and_training(predictions, labels_pdf, join_keys=FIXTURE_KEYS):
    is_holdout = labels_pdf.season == labels_pdf.season.max()
    predictions = predictions.toArrow().to_pandas()
    scored_pdf = labels_pdf[is_holdout].merge(
        predictions, on=join_keys, suffixes=("", "_returned"), validate="1:1"
    )
    assert len(scored_pdf) == is_holdout.sum()
    return scored_pdf, labels_pdf[~is_holdout]


@pytest.mark.parametrize(
    ("scale", "least_gain"), [("planted", 0.15), ("sf0.01", 0.12), ("sf0.1", 0.15)]
)
def test_live_model_beats_base_rates(spark, data_root, planted_dir, scale, least_gain):
    data_dir = planted_dir if scale == "planted" else str(data_root / scale)
    sql = """-- uses: updates, states
        SELECT u.update_id, season, 1 - sign(s.goals_home - s.goals_away) AS outcome
        FROM updates u JOIN states s USING (league, season, fixture_id)
        WHERE u.status_short IN ('1H', 'HT', '2H') AND s.status_short = 'FT'
          AND u.status_elapsed + u.goals_home + u.goals_away + outcome IS NOT NULL"""
    predictions_df = streams.stream_live_outcome_scoring(spark, data_dir)
    scored_pdf, train_pdf = split_scored_and_training(
        predictions_df, run_sql(data_dir, sql).to_pandas(), "update_id"
    )
    assert (
        log_loss_improvement(
            scored_pdf[list(OUTCOME_PROB_COLUMNS)].to_numpy(),
            scored_pdf.outcome,
            train_pdf.outcome,
        )
        > least_gain
    )


def test_tuning_selects_candidate_with_lowest_validation_loss(spark, lake, data_root):
    matches_df = inputs.read_valid_matches(spark, str(data_root / "sf0.001"))
    best, *others = to_records(
        tune_outcome(lake, matches_df).orderBy("validation_log_loss")
    )
    assert best["is_best"] and 0 < best["test_log_loss"] < 1.2
    assert len(others) == 8 and not any(
        row["is_best"] or row["test_log_loss"] for row in others
    )
    sql_transformer, _, regression = load_model(lake, "outcome_tuned").stages
    assert (
        f"home_overall_l{best['window_length']}_gf_avg"
        in sql_transformer.getStatement()
    )
    assert regression.getRegParam() == best["penalty"]

    current_df = inputs.read_current_silver(spark, str(data_root / "sf0.001"))
    assert publish_predictions(lake, current_df, "2024-03-21", tuned=True).count() > 0
    assert load_model(lake, "outcome") is None


def test_feature_importance_covers_published_features_and_ranks_career_first(
    spark, data_dir
):
    ranked_pdf = (
        models.feature_importance(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    assert set(ranked_pdf.model) == {"outcome", "over_25"}
    for _, model_pdf in ranked_pdf.groupby("model"):
        assert sorted(model_pdf.feature) == sorted(
            set(build_standard_feature_exprs()) - set(FORM_FEATURES)
        )
        assert model_pdf.importance.is_monotonic_decreasing
        assert (
            "career" in model_pdf.feature.iloc[0]
            and model_pdf.importance.iloc[0] > 0.003
        )


def test_style_clusters_are_compact_and_independent_of_parallelism(
    spark, data_dir, monkeypatch
):
    clusters = models.team_style_clusters(spark, data_dir).toArrow()
    teams_pdf = clusters.to_pandas()
    standardized = teams_pdf[["gf_avg", "ga_avg", "draw_rate"]].apply(
        lambda v: (v - v.mean()) / v.std()
    )
    residuals = standardized - standardized.groupby(teams_pdf.cluster_id).transform(
        "mean"
    )
    assert set(teams_pdf.cluster_id) == set(range(6)) and teams_pdf.played.min() >= 5
    assert (
        np.square(residuals.to_numpy()).sum()
        < 0.42 * np.square(standardized.to_numpy()).sum()
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert_same_rows(models.team_style_clusters(other_session, data_dir), clusters)


def test_outlier_scores_are_damped_but_not_clipped(spark):
    history = [make_fixture(goals, goals, 0, (goals, 0)) for goals in (8, 9, 100)]
    upcoming = [make_fixture(200 + goals, goals, 0) for goals in (8, 9, 100)]
    features_df = with_history_features(
        *(make_df(spark, "silver_fixtures", rows) for rows in (upcoming, history))
    )
    for name in ("home_career_gf", "home_overall_l5_gf_avg"):
        (eight,), (nine,), (outlier,) = sorted(
            features_df.selectExpr(build_standard_feature_exprs()[name]).collect()
        )
        assert eight < nine < outlier < 3 * eight


def test_features_ignore_matches_at_or_after_kickoff(spark):
    history = [
        make_fixture(n, goals=(n % 3, 1), season=2022, league=n) for n in range(1, 5)
    ]

    def get_target_fixture_features(goals):
        simultaneous = make_fixture(9, goals=goals, fixture_ts_utc=at(10))
        rows = [
            *history,
            simultaneous,
            make_fixture(10, goals=goals),
            make_fixture(11, goals=goals),
        ]
        matches_df = make_df(spark, "silver_fixtures", rows)
        features_df = with_history_features(matches_df, matches_df).where(
            "fixture_id = 10"
        )
        return features_df.selectExpr(
            "home_career_played", *build_standard_feature_exprs().values()
        ).collect()

    assert get_target_fixture_features((5, 0)) == (
        baseline := get_target_fixture_features((0, 1))
    )
    assert baseline[0].home_career_played == 4


@pytest.mark.parametrize("group_rows", [10**6, 40])
def test_serving_features_match_training_features(spark, messy_dir, limits, group_rows):
    limits(group_rows)
    matches_df = inputs.read_valid_matches(spark, messy_dir)
    columns = [*FIXTURE_KEYS, *build_standard_feature_exprs()]
    serving_df = with_history_features(matches_df, matches_df).select(columns)
    assert_same_rows(serving_df, build_training_examples(matches_df).select(columns))


def test_training_examples_preserve_matches_without_join(spark, messy_dir):
    matches_df = materialize(
        inputs.read_valid_matches(spark, messy_dir).select(RESULT_COLUMNS)
    ).rows
    examples_df = build_training_examples(matches_df)
    plan = get_query_plan(examples_df)
    assert [plan.count(node) for node in ("Scan", "Exchange", "Join")] == [1, 2, 0]
    assert_same_rows(examples_df.select(RESULT_COLUMNS), matches_df)


def test_holdout_results_do_not_leak_into_training_examples(spark):
    # The old season's last match is played after the new season has begun.
    rows = [
        make_fixture(1, season=2022),
        make_fixture(2, season=2023),
        make_fixture(3, season=2022),
        make_fixture(4),
    ]
    train_df, test_df = hold_out_last_season(make_df(spark, "silver_fixtures", rows))
    assert values(train_df.fillna(0), "fixture_id", "home_career_played") == [
        (1, 0),
        (3, 1),
    ]
    assert values(test_df, "fixture_id", "home_career_played") == [(2, 1), (4, 3)]


def test_calibration_bins_every_forecast_once(spark):
    forecasts = [("1", 0.52, 0.24, 0.24), ("X", 0.58, 0.21, 0.21), ("1", 1.0, 0.0, 0.0)]
    calibration_df = compute_calibration(
        spark.createDataFrame(forecasts, ["label_1x2", *OUTCOME_PROB_COLUMNS])
    )
    assert values(calibration_df, *calibration_df.columns) == [
        ("1", 0.5, 2, pytest.approx(0.55), 0.5),
        ("1", 0.9, 1, 1.0, 1.0),
        ("2", 0.0, 1, 0.0, 0.0),
        ("2", 0.2, 2, pytest.approx(0.225), 0.0),
        ("X", 0.0, 1, 0.0, 0.0),
        ("X", 0.2, 2, pytest.approx(0.225), 0.5),
    ]


def test_predicts_uniform_probabilities_without_training_data(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "silver_fixtures", [make_fixture(1), make_fixture(2, goals=(100, 0))]
    )
    probabilities = (
        models.predict_match_outcome(spark, data_dir)
        .select(*OUTCOME_PROB_COLUMNS)
        .collect()
    )
    assert np.array(probabilities) == pytest.approx(np.full((2, 3), 1 / 3))


def test_anomalous_partitions_are_flagged_with_main_signal(spark):
    # Inject each fault into the latest date partition of one league.
    faults = {
        1: ("size", lambda rows: rows[:3]),
        2: (
            "missing_fields",
            lambda rows: [row | {"home_team_id": None} for row in rows],
        ),
        3: (
            "impossible_scores",
            lambda rows: [row | {"goals_home": 99} for row in rows],
        ),
        4: (
            "lost_results",
            lambda rows: [row | {"status_short": "NS"} for row in rows],
        ),
        5: (
            "goals",
            lambda rows: [row | {"goals_home": 0, "goals_away": 0} for row in rows],
        ),
    }
    rows = []
    for league in range(30):
        for day in range(1, 10):
            partition = {"league": league, "dt": f"2024-03-0{day}"}
            partition_rows = [
                make_fixture(n, goals=((n + league) % 4, n % 3), **partition)
                for n in range(20)
            ]
            rows += (
                faults[league][1](partition_rows)
                if day == 9 and league in faults
                else partition_rows
            )
    anomalies_df = score_folder_anomalies(
        make_df(spark, "silver_fixtures", rows)
    ).where("is_anomaly")
    assert sorted(
        map(tuple, anomalies_df.select("league", "dt", "main_signal").collect())
    ) == [(league, "2024-03-09", signal) for league, (signal, _) in faults.items()]


def test_daily_season_growth_is_not_flagged(spark):
    rows = [
        make_fixture(n, goals=(n % 3, 1), league=league, dt=f"2024-03-0{day}")
        for league in range(10)
        for day in range(1, 5)
        for n in range(3**day if league == 0 else 20)
    ]
    assert (
        score_folder_anomalies(make_df(spark, "silver_fixtures", rows))
        .where("is_anomaly")
        .isEmpty()
    )


def test_flags_truncated_first_partition_but_not_small_cup(spark):
    # League 0 is a three-match cup; league 1's 2022 season is deliberately truncated.
    rows = [
        make_fixture(
            n, n % 20, (n + 1 + n // 20) % 20, (n % 3, 1), league=league, season=season
        )
        for league in range(12)
        for season in (2021, 2022, 2023)
        for n in range(3 if league == 0 or (league, season) == (1, 2022) else 200)
    ]
    anomalies_df = score_folder_anomalies(
        make_df(spark, "silver_fixtures", rows)
    ).where("is_anomaly")
    assert values(anomalies_df, "league", "season", "main_signal") == [
        (1, 2022, "season_size")
    ]

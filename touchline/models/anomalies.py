"""Anomaly detection for silver partition folders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    try_divide,
    zeroifnull,
)

from touchline.plans.silver import (
    FULL_TIME_FILTER,
    PLAUSIBLE_SCORE_FILTER,
    HAS_SCORE_FILTER,
)
from touchline.schemas import FOLDER_KEYS, SEASON_KEYS
from touchline.workspace import materialize

ANOMALY_THRESHOLD = 4.0

# Defect name -> (SQL predicate for defective rows, column counting the rows it can apply to).
_DEFECT_RULES = {
    "missing_fields": (
        "fixture_id IS NULL OR fixture_ts_utc IS NULL OR home_team_id IS NULL"
        " OR away_team_id IS NULL OR status_short IS NULL",
        "row_count",
    ),
    "missing_scores": (
        f"{FULL_TIME_FILTER} AND NOT ({HAS_SCORE_FILTER})",
        "finished_rows",
    ),
    "impossible_scores": (
        f"{FULL_TIME_FILTER} AND NOT ({PLAUSIBLE_SCORE_FILTER})",
        "finished_rows",
    ),
}

# Minimum standard deviation per signal, since some signals are identical across most folders.
_MIN_STDDEV = {
    "size": 0.05,
    "season_size": 0.25,
    "lost_results": 0.02,
    "goals": 0.5,
    **dict.fromkeys(_DEFECT_RULES, 1.0),
}
# Added to row counts in loss ratios so that a single correction in a tiny cup is not flagged.
_SMOOTHING_COUNT = 10
# The distance between a normal distribution's 10th and 90th percentile, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_folder_anomalies(silver_df: DataFrame) -> DataFrame:
    """Score each folder by the largest absolute robust z-score among its signals.

    A season should only grow, so the signals are the rows and results lost since earlier snapshots,
    and the defects and goals relative to what the folder's row count predicts. A season that has
    been incomplete since its first snapshot is detected by comparison with the league's other
    seasons, adjusted for team count. Each signal's centre and spread are estimated across all
    folders from quantiles, which are robust to outliers.
    """
    signals_df = materialize(_compute_anomaly_signals(silver_df)).rows
    quantile_exprs = (
        percentile_approx(name, [0.1, 0.5, 0.9]).alias(name) for name in _MIN_STDDEV
    )
    quantiles = signals_df.agg(*quantile_exprs).first()

    z_scores = {}
    for name, min_stddev in _MIN_STDDEV.items():
        p10, median, p90 = quantiles[name] or (0.0, 0.0, 0.0)
        stddev = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, min_stddev)
        z_scores[f"{name}_score"] = F.abs(col(name) - median) / stddev
    top_signal = greatest(
        *(
            expr(f"struct({name}_score AS score, '{name}' AS signal)")
            for name in _MIN_STDDEV
        )
    )
    return (
        signals_df.withColumns(z_scores)
        .withColumn("worst", top_signal)
        .selectExpr(
            *FOLDER_KEYS,
            "row_count",
            "worst.score AS anomaly_score",
            f"worst.score > {ANOMALY_THRESHOLD} AS is_anomaly",
            "worst.signal AS main_signal",
            *z_scores,
        )
    )


def _compute_anomaly_signals(silver_df: DataFrame) -> DataFrame:
    """Return one row per folder with a column per signal. Signals are near 0 for normal folders."""
    total_goals_sql = f"IF({FULL_TIME_FILTER} AND {PLAUSIBLE_SCORE_FILTER}, goals_home + goals_away, NULL)"
    folder_stats = materialize(
        silver_df.groupBy(FOLDER_KEYS).agg(
            count("*").alias("row_count"),
            expr(f"count_if({FULL_TIME_FILTER}) AS finished_rows"),
            expr(f"count({total_goals_sql}) AS scored_rows"),
            expr(f"zeroifnull(sum({total_goals_sql})) AS goals"),
            *(
                expr(f"count_if({predicate}) AS {name}")
                for name, (predicate, _) in _DEFECT_RULES.items()
            ),
        ),
        **{
            name: expr(f"zeroifnull(try_divide(sum({name}), sum({denominator_col})))")
            for name, (_, denominator_col) in _DEFECT_RULES.items()
        },
    )

    def scaled_residual(name: str, expected: Column) -> Column:
        return (col(name) - expected) / sqrt(expected + 1)

    league_window = Window.partitionBy("league")
    season_window = Window.partitionBy(SEASON_KEYS).orderBy("dt")
    league_avg_goals = try_divide(
        F.sum("goals").over(league_window), F.sum("scored_rows").over(league_window)
    )
    peak_rows, peak_results = (
        F.max(name).over(season_window) for name in ("row_count", "finished_rows")
    )
    lost_rows = peak_rows - col("row_count")
    # Subtract lost rows so that a truncated folder is flagged for its size only.
    lost_results = greatest(peak_results - col("finished_rows") - lost_rows, lit(0))
    # Truncation also drops teams, so the team-adjusted estimate gets only half the weight.
    expected_rows = expr("(other_rows + other_rows_per_team * teams) / 2")
    signals = {
        "size": lost_rows / (peak_rows + _SMOOTHING_COUNT),
        "season_size": greatest(
            ln((expected_rows + _SMOOTHING_COUNT) / (peak_rows + _SMOOTHING_COUNT)),
            lit(0),
        ),
        "lost_results": lost_results / (peak_results + _SMOOTHING_COUNT),
        "goals": scaled_residual(
            "goals", zeroifnull(league_avg_goals) * col("scored_rows")
        ),
    }
    for name, (_, denominator_col) in _DEFECT_RULES.items():
        signals[name] = greatest(
            scaled_residual(name, folder_stats.metrics[name] * col(denominator_col)),
            lit(0.0),
        )
    return _with_other_season_stats(folder_stats.rows, silver_df).withColumns(signals)


def _with_other_season_stats(
    folder_stats: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Add each folder's team count and the mean peak size of the league's other seasons."""
    folder_teams = silver_df.selectExpr(
        *FOLDER_KEYS, "explode(array(home_team_id, away_team_id)) AS team"
    )
    team_counts = folder_teams.groupBy(FOLDER_KEYS).agg(
        count_distinct("team").alias("teams")
    )
    folder_stats = materialize(folder_stats.join(team_counts, FOLDER_KEYS)).rows
    season_stats = folder_stats.groupBy(SEASON_KEYS).agg(
        F.max("row_count").alias("rows"),
        expr("max(row_count) / greatest(max(teams), 1) AS rows_per_team"),
    )
    league_window = Window.partitionBy("league")
    leave_one_out_means = (
        try_divide(
            F.sum(name).over(league_window) - col(name),
            count("*").over(league_window) - 1,
        )
        for name in ("rows", "rows_per_team")
    )
    baselines = season_stats.select(*SEASON_KEYS, *leave_one_out_means).toDF(
        *SEASON_KEYS, "other_rows", "other_rows_per_team"
    )
    return folder_stats.join(baselines, SEASON_KEYS)

"""Approximate statistics from fixed-size, mergeable sketches, avoiding large shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    substring_index,
    try_add,
)

from touchline.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    format_utc_date,
)
from touchline.plans.silver import HAS_SCORE_FILTER
from touchline.plans.updates import identified

# HyperLogLog with 2^14 buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_silver_overview(silver: DataFrame) -> DataFrame:
    """Summarise silver per season and overall in a single pass.

    Reports row counts and estimates of distinct fixtures, distinct teams and goal quartiles.
    """
    home_sketch, away_sketch, fixture_sketch = (
        f"hll_sketch_agg({name}, {SKETCH_BITS})"
        for name in ("home_team_id", "away_team_id", "fixture_id")
    )
    return silver.rollup("season").agg(
        count("*").alias("row_count"),
        expr(f"count_if(NOT ({HAS_SCORE_FILTER})) AS null_goal_rows"),
        expr(f"hll_sketch_estimate({fixture_sketch}) AS fixtures"),
        expr(f"hll_sketch_estimate(hll_union({home_sketch}, {away_sketch})) AS teams"),
        *_approx_quantiles(try_add("goals_home", "goals_away"), "goals", [25, 50, 75]),
    )


def build_monthly_sketches(updates: DataFrame) -> DataFrame:
    """Build an HLL sketch of polled fixtures per league and UTC month, with the last poll time."""
    month = substring_index(format_utc_date("fetched_at"), "-", 2).alias("fetch_month")
    return (
        identified(updates)
        .groupBy("league", month)
        .agg(
            hll_sketch_agg("fixture_id", SKETCH_BITS).alias("sketch"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def merge_monthly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches per league and month. The merge is idempotent for previously seen polls."""
    return sketches.groupBy("league", "fetch_month").agg(
        hll_union_agg("sketch").alias("sketch"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct fixtures polled, using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("league").orderBy("fetch_month")
    )
    return sketches.select(
        "league",
        "fetch_month",
        hll_sketch_estimate("sketch").alias("month_fixtures"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_fixtures"),
        "last_fetched_at",
    )


def estimate_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate quantiles of update arrival delay in seconds, per league and overall."""
    delays = updates.selectExpr(
        "update_id",
        "league",
        f"(unix_micros(received_at) - unix_micros(fetched_at)) / {MICROS_PER_SECOND} AS delay",
    ).distinct()
    return delays.rollup("league").agg(
        count("*").alias("updates"),
        expr(f"count_if(delay > {MICROS_PER_DAY // MICROS_PER_SECOND}) AS over_a_day"),
        F.max("delay").alias("max_delay"),
        *_approx_quantiles(col("delay"), "delay", [50, 90, 99]),
    )


def _approx_quantiles(
    column: Column, prefix: str, percentiles: Sequence[int]
) -> list[Column]:
    """Build `<prefix>_p<percentile>` aggregates. They share one sketch, so they are monotonic."""
    quantiles = percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"{prefix}_p{p}") for index, p in enumerate(percentiles)
    ]

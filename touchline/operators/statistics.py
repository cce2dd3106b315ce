"""Exact descriptive statistics that shuffle value counts instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, try_divide

from touchline.operators.picking import top_n_per_key

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_histogram(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each `value` per key and column (`feature`); `seen` counts nulls, `weight` does not."""
    return (
        df.unpivot(list(keys), list(columns), "feature", "value")
        .groupBy(*keys, "feature", "value")
        .agg(count("*").alias("seen"), count("value").alias("weight"))
    )


def describe_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute summary statistics and exact quartiles per key and numeric column (`feature`).

    Rows are first aggregated into a histogram, so cost scales with a group's distinct values.
    `std` is the sample standard deviation. Quartiles use linear interpolation.
    """
    group_keys = [*keys, "feature"]
    cumulative_window = Window.partitionBy(group_keys).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_weight = F.sum("weight").over(full_window)
    cumulative_histogram = compute_histogram(df, keys, columns).withColumns(
        {
            "reached": F.sum("weight").over(cumulative_window),
            "total": total_weight,
            "mean": try_divide(
                F.sum(expr("double(value) * weight")).over(full_window), total_weight
            ),
        }
    )
    sum_of_squares = "sum(weight * pow(value - mean, 2))"
    return cumulative_histogram.groupBy(group_keys).agg(
        F.sum("weight").alias("value_count"),
        expr("sum(seen - weight) AS null_count"),
        F.max("mean").alias("mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1)) AS std"),
        F.min("value").alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
    )


def _quantile(probability: float) -> Column:
    rank = f"{probability}D * (total - 1)"
    lower = f"double(min(IF(reached > floor({rank}), value, NULL)))"
    upper = f"double(min(IF(reached > ceil({rank}), value, NULL)))"
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def compute_drift(
    df: DataFrame, period_column: str, columns: Sequence[str]
) -> DataFrame:
    """Measure each numeric column's distribution drift relative to the previous period.

    `ks_distance` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two
    cumulative distributions, from 0 (identical) to 1 (no overlap). Periods are consecutive
    integers, and drift is reported only when both periods have non-null values.
    """
    group_keys = [period_column, "feature"]
    stack_expr = (
        f"stack(2, {period_column}, weight, 0L, {period_column} + 1, 0L, weight)"
    )
    stacked_counts = (
        compute_histogram(df, [period_column], columns)
        .where("value IS NOT NULL")
        .selectExpr(
            "feature", "value", f"{stack_expr} AS ({period_column}, now, before)"
        )
    )
    cumulative_window = Window.partitionBy(group_keys).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_cdf, previous_cdf = (
        try_divide(F.sum(name).over(cumulative_window), F.sum(name).over(full_window))
        for name in ("now", "before")
    )
    return (
        stacked_counts.withColumn("gap", F.abs(current_cdf - previous_cdf))
        .groupBy(group_keys)
        .agg(
            F.sum("now").alias("value_count"),
            F.sum("before").alias("previous_count"),
            expr("try_divide(sum(value * now), sum(now)) AS mean"),
            expr("try_divide(sum(value * before), sum(before)) AS previous_mean"),
            F.max("gap").alias("ks_distance"),
        )
        .where("ks_distance IS NOT NULL")
    )


def top_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], n: int
) -> DataFrame:
    """Return the `n` most frequent combinations of `columns` per key.

    Combinations containing a null are excluded, and ties are broken by value.
    """
    value_counts = (
        df.dropna(subset=list(columns))
        .groupBy(*keys, *columns)
        .agg(count("*").alias("row_count"))
    )
    return top_n_per_key(value_counts, keys, [desc("row_count"), *columns], n)


def percentage(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half-even to two decimals.

    Uses integer arithmetic because doubles cannot represent ties exactly. Returns null when the
    denominator is zero.
    """
    denominator = f"nullif({denominator}, 0)"
    basis_points = f"({numerator} * 10000 div {denominator})"
    should_round_up = f"2 * ({numerator} * 10000 % {denominator}) + {basis_points} % 2 > {denominator}"
    return expr(f"({basis_points} + int({should_round_up})) / 100")

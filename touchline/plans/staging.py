"""Cast staged string rows to silver types and report losses from coercion and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    col,
    count,
    expr,
    format_string,
    isnotnull,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.coercion import read_number, parse_utc_timestamp, parse_bigint
from touchline.operators.picking import keep_last_per_key
from touchline.schemas import FOLDER_KEYS, INTEGER_FIELDS, SEASON_KEYS, SILVER_COLUMNS

ITEM_KEYS = ["object_key", "item_pos"]


def with_silver_types(df: DataFrame, all_iso_forms: bool = False) -> DataFrame:
    """Parse the ten integer fields from strings and add `fixture_ts_utc`.

    Unparseable values become null. `fractional_fields` lists the fields that held a non-integer
    number, since that indicates a provider error rather than a missing value.
    """
    number_refs = {
        name: f"_numbers[{index}]" for index, name in enumerate(INTEGER_FIELDS)
    }
    fractional_exprs = [
        f"IF({number_refs[name]}.fractional, '{name}', NULL)"
        for name in sorted(number_refs)
    ]
    parsed_cols = {
        "_numbers": transform(array(*INTEGER_FIELDS), read_number),
        "fixture_ts_utc": parse_utc_timestamp(col("fixture_date_utc"), all_iso_forms),
    }
    return df.withColumns(parsed_cols).selectExpr(
        *(
            f"{number_refs[name]}.value AS {name}" if name in number_refs else name
            for name in df.columns
        ),
        "fixture_ts_utc",
        f"array_compact(array({', '.join(fractional_exprs)})) AS fractional_fields",
    )


def cast_staged_rows(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate and cast staged items, adding `has_fraction`. `strict` fails on a fraction."""
    has_fraction = size("fractional_fields") > 0
    typed_df = with_silver_types(staged_df.distinct())
    if strict:
        message = format_string(
            "Fractional %s in item %d of %s",
            array_join("fractional_fields", ", "),
            "item_pos",
            "object_key",
        )
        typed_df = typed_df.where(assert_true(~has_fraction, message).isNull())
    return typed_df.select(
        *ITEM_KEYS, *FOLDER_KEYS, *SILVER_COLUMNS, has_fraction.alias("has_fraction")
    )


def count_coercion_losses(staged_df: DataFrame) -> DataFrame:
    """Count null, typed, fractional and unreadable values per season and coerced column.

    Values are pre-aggregated, so each distinct string is parsed once per season and column.
    """
    coerced_cols = ["fixture_date_utc", *INTEGER_FIELDS]
    value_counts = (
        staged_df.select(*ITEM_KEYS, *SEASON_KEYS, *coerced_cols)
        .distinct()
        .unpivot(SEASON_KEYS, coerced_cols, "column_name", "text")
        .groupBy(*SEASON_KEYS, "column_name", "text")
        .count()
    )
    is_date = col("column_name") == "fixture_date_utc"
    text = col("text")
    parse_status = (
        when(text.isNull(), "null")
        .when(is_date & parse_utc_timestamp(text).isNotNull(), "typed")
        .when(isnotnull("number.value"), "typed")
        .when(col("number.fractional"), "fractional")
        .otherwise("unreadable")
    )
    status_counts = (
        expr(f"sum(IF(fate = '{status}', count, 0)) AS {status}_values")
        for status in ("null", "typed", "fractional", "unreadable")
    )
    return (
        value_counts.withColumn("number", when(~is_date, read_number(text)))
        .withColumn("fate", parse_status)
        .groupBy(*SEASON_KEYS, "column_name")
        .agg(*status_counts, expr("min(IF(fate = 'typed', NULL, text)) AS example"))
    )


def get_latest_versions(staged_df: DataFrame) -> DataFrame:
    """Return each fixture's latest record per day, with a version count and a conflict flag."""
    result_cols = ["status_short", "goals_home", "goals_away"]
    items = staged_df.select(
        *FOLDER_KEYS, "fixture_id", *ITEM_KEYS, *result_cols
    ).distinct()
    result_struct = struct(*result_cols)
    return keep_last_per_key(
        items.withColumn("fixture_id", parse_bigint(col("fixture_id"))),
        [*FOLDER_KEYS, "fixture_id"],
        ITEM_KEYS,
        versions=count("*"),
        conflicting=F.min(result_struct) != F.max(result_struct),
    )

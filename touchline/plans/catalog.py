"""Derive the state of a data lake from its object listing, without reading any file contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    nullif,
    regexp_extract,
)

from touchline.functions.object_keys import (
    CHECKS_FILE,
    DATA_FILES,
    DATE_PATTERN,
    SAMPLE_FILES,
    is_season_key,
    parse_object_key,
)
from touchline.schemas import FOLDER_KEYS, SEASON_KEYS

LAYERS = ("bronze", "silver", "features")


def _filter_season_objects(objects: DataFrame, *layers: str) -> DataFrame:
    layer_filter = " OR ".join(
        f"startswith(object_key, '{layer}/')" for layer in layers
    )
    return (
        objects.where(layer_filter)
        .where(is_season_key())
        .withColumns(parse_object_key())
    )


def _extract_from_key_suffix(pattern: str) -> Column:
    return nullif(regexp_extract("tail", pattern, 1), lit(""))


def _is_file(filenames_by_layer: dict[str, str]) -> Column:
    """Check whether the object is its layer's named file, directly under the `dt` partition."""
    when_clauses = " ".join(
        f"WHEN '{layer}' THEN '{filename}'"
        for layer, filename in filenames_by_layer.items()
    )
    return expr(f"tail = concat('/dt=', dt, '/', CASE layer {when_clauses} END)")


def bronze_files(objects: DataFrame) -> DataFrame:
    """List each season's bronze files with partition values; `dt` is null outside a `dt=` path."""
    files = _filter_season_objects(objects, "bronze").withColumn(
        "dt", _extract_from_key_suffix("^/dt=([^/]*)/")
    )
    return files.select("object_key", *FOLDER_KEYS, "size_bytes")


def get_latest_bronze_days(objects: DataFrame) -> DataFrame:
    """Return each season's latest well-formed bronze date partition, its object count and size.

    The `dt=` segment may appear at any depth in the object key.
    """
    daily_stats = (
        _filter_season_objects(objects, "bronze")
        .groupBy(
            *SEASON_KEYS,
            _extract_from_key_suffix(f"/dt=({DATE_PATTERN})/").alias("day"),
        )
        .agg(count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
    )
    return daily_stats.groupBy(SEASON_KEYS).agg(
        F.max("day").alias("latest_dt"),
        count("day").alias("day_count"),
        expr("zeroifnull(max_by(objects, day)) AS latest_objects"),
        expr("zeroifnull(max_by(bytes, day)) AS latest_bytes"),
        expr("sum(IF(day IS NULL, objects, 0)) AS undated_objects"),
    )


def get_latest_table_days(objects: DataFrame) -> DataFrame:
    """Return each season's latest silver and feature partitions and which files they contain.

    Readers select `latest_dt`; `readable_dt` is the latest partition that has a data file.
    """
    file_predicates = {
        "data": _is_file(DATA_FILES),
        "sample": _is_file(SAMPLE_FILES),
        "checks": _is_file(dict.fromkeys(DATA_FILES, CHECKS_FILE)),
    }
    partitions = (
        _filter_season_objects(objects, *DATA_FILES)
        .where("contains(tail, '/dt=')")
        .withColumn("dt", regexp_extract("tail", "/dt=([^/]*)", 1))
        .groupBy("layer", *FOLDER_KEYS)
        .agg(
            *(
                bool_or(predicate).alias(file_type)
                for file_type, predicate in file_predicates.items()
            )
        )
    )
    return partitions.groupBy("layer", *SEASON_KEYS).agg(
        F.max("dt").alias("latest_dt"),
        count("*").alias("dt_count"),
        *(
            max_by(file_type, "dt").alias(f"has_{file_type}")
            for file_type in file_predicates
        ),
        expr("max(IF(data, dt, NULL)) AS readable_dt"),
    )


def compute_freshness(objects: DataFrame) -> DataFrame:
    """Report each season's latest date per layer, next job to run and size of older partitions."""
    is_data_file = expr("layer = 'bronze' AND endswith(tail, '.json')") | _is_file(
        DATA_FILES
    )
    partitions = (
        _filter_season_objects(objects, *LAYERS)
        .withColumn("dt", _extract_from_key_suffix(rf"^/dt=({DATE_PATTERN})/[^/]*\z"))
        .where(isnotnull("dt") & is_data_file)
        .groupBy("layer", *FOLDER_KEYS)
        .agg(F.sum("size_bytes").alias("bytes"))
    )
    dt_exprs = {layer: f"IF(layer = '{layer}', dt, NULL)" for layer in LAYERS}
    latest_bytes = " + ".join(
        f"zeroifnull(max_by(bytes, {dt_expr}))" for dt_expr in dt_exprs.values()
    )
    season_stats = partitions.groupBy(SEASON_KEYS).agg(
        *(expr(f"max({dt_expr}) AS {layer}_dt") for layer, dt_expr in dt_exprs.items()),
        expr(f"sum(bytes) - ({latest_bytes}) AS superseded_bytes"),
    )
    return season_stats.selectExpr(
        *SEASON_KEYS,
        *(f"{layer}_dt" for layer in LAYERS),
        """CASE WHEN bronze_dt > coalesce(silver_dt, '') THEN 'silver'
                WHEN silver_dt > coalesce(features_dt, '') THEN 'features'
                WHEN bronze_dt IS NULL THEN 'land'
                ELSE 'none' END AS next_job""",
        "superseded_bytes",
    )

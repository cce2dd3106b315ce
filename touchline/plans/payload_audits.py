"""Audits of raw provider payloads for decoding errors, schema drift and out-of-scope items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    schema_of_variant,
    struct,
    transform,
)

from touchline.functions import payloads
from touchline.functions.coercion import parse_bigint
from touchline.plans.bronze import SNAPSHOT_KEYS, documents, explode_items
from touchline.schemas import SEASON_KEYS
from touchline.workspace import materialize

_ANY_OBJECT = "struct<_:boolean>"
_SCOPE_FIELDS = payloads.build_string_schema(
    ["league.id", "league.season", "fixture.status.short"]
)
_JSON_TYPE_EXPR = """CASE substring_index(schema_of_variant(value), '<', 1)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def audit_decoding(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's size, UTF-8 validity, envelope shape and item counts."""
    items = payloads.extract_envelope_items(col("document"), col("shape"), _ANY_OBJECT)
    return (
        documents(snapshots)
        .withColumn("items", coalesce(items, array()))
        .selectExpr(
            *SNAPSHOT_KEYS,
            "bigint(octet_length(body)) AS size_bytes",
            "NOT is_valid_utf8(string(body)) AS invalid_utf8",
            "shape",
            "bigint(size(items)) AS item_count",
            "bigint(size(items) - size(array_compact(items))) AS non_object_items",
        )
    )


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Profile each field path and JSON type in the items, with counts and first/last seen dates.

    A snapshot's items have few distinct schemas, so only one representative item per schema is
    traversed. The traversal is breadth-first, one nesting level per iteration, to any depth.
    """
    source_keys = ["object_key", "dt"]
    objects = (
        explode_items(documents(snapshots), source_keys, "variant")
        .groupBy(*source_keys, schema_of_variant("item").alias("structure"))
        .agg(count("*").alias("items"), first("item").alias("value"))
        .withColumn("field_path", lit(None).cast("string"))
    )
    levels = []
    while objects is not None:
        fields = objects.selectExpr(
            *source_keys,
            "items",
            "field_path",
            "explode(try_cast(value AS map<string, variant>))",
        ).selectExpr(
            *source_keys,
            "items",
            "concat_ws('.', field_path, key) AS field_path",
            f"{_JSON_TYPE_EXPR} AS json_type",
            "value",
        )
        level = materialize(fields, deeper=F.expr("count_if(json_type = 'object')"))
        levels.append(level.rows.drop("value"))
        objects = (
            level.rows.where("json_type = 'object'")
            if level.metrics["deeper"]
            else None
        )
    field_keys = ["field_path", "json_type"]
    occurrences = F.sum("items").alias("items")
    by_object = (
        reduce(DataFrame.union, levels)
        .groupBy(*field_keys, *source_keys)
        .agg(occurrences)
    )
    by_day = by_object.groupBy(*field_keys, "dt").agg(
        occurrences, count("*").alias("objects")
    )
    return by_day.groupBy(field_keys).agg(
        F.sum("items").alias("occurrences"),
        F.sum("objects").alias("object_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def audit_pull_scope(pulls: DataFrame) -> DataFrame:
    """Count the items outside the requested league, season or status for each successful call."""
    document = col("document")
    items_schema = f"array<{_SCOPE_FIELDS}>"
    items = coalesce(
        *(
            payloads.get_json_field(document, p, items_schema)
            for p in payloads.ANSWER_PATHS
        )
    )
    checks = transform(
        items,
        lambda item: struct(
            parse_bigint(item["league"]["id"])
            .eqNullSafe(col("league"))
            .alias("league"),
            parse_bigint(item["league"]["season"])
            .eqNullSafe(col("season"))
            .alias("season"),
            (
                isnull("status")
                | item["fixture"]["status"]["short"].eqNullSafe(col("status"))
            ).alias("status"),
        ),
    )

    def build_count_expr(condition: str) -> str:
        return f"bigint(array_size(filter(checks, ok -> {condition})))"

    counts = {
        "item_count": build_count_expr("true"),
        "wrong_league": build_count_expr("NOT ok.league"),
        "wrong_season": build_count_expr("NOT ok.season"),
        "wrong_status": build_count_expr("NOT ok.status"),
        "in_scope": build_count_expr("ok.league AND ok.season AND ok.status"),
    }
    # Deduplicate pulls after counting so that only the counts are shuffled.
    return (
        pulls.where("http_status = 200")
        .withColumn("document", payloads.parse_json_document(col("body")))
        .withColumn("checks", checks)
        .groupBy("pull_id", *SEASON_KEYS)
        .agg(*(F.expr(f"max({expr}) AS {name}") for name, expr in counts.items()))
        .where("item_count IS NOT NULL")
    )

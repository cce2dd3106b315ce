"""Parse raw JSON snapshots into typed fixtures.

Snapshots are rows of `object_key`, `league`, `season`, `dt` and `body`. Each body is parsed once
into Spark's variant type, which accepts arbitrarily structured JSON.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, posexplode_outer

from touchline.functions import payloads
from touchline.functions.object_keys import is_date_partition
from touchline.operators.picking import keep_last_per_key
from touchline.plans.silver import filter_to_folders, latest_folders
from touchline.plans.staging import ITEM_KEYS, with_silver_types
from touchline.schemas import (
    FOLDER_KEYS,
    ITEM_FIELDS,
    PROVENANCE_COLUMNS,
    SILVER_COLUMNS,
)

SNAPSHOT_KEYS = ["object_key", *FOLDER_KEYS]

_ITEM_TYPE = payloads.build_string_schema(path for _, path, _ in ITEM_FIELDS)


def filter_dated_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots in date partitions, dropping those with a custom or missing `dt`."""
    return snapshots.where(is_date_partition())


def get_latest_days(snapshots: DataFrame) -> DataFrame:
    """Return the latest date partition of each season."""
    return latest_folders(filter_dated_snapshots(snapshots))


def get_source_days(snapshots: DataFrame, dt: str | None = None) -> DataFrame:
    """Return the partitions to build silver from: `dt` if given, else each season's latest date."""
    if not dt:
        return get_latest_days(snapshots)
    return snapshots.where(col("dt") == dt).select(FOLDER_KEYS).distinct()


def filter_to_source_days(snapshots: DataFrame, dt: str | None = None) -> DataFrame:
    """Keep snapshots in the partitions from `get_source_days`, including those with no items."""
    return filter_to_folders(snapshots, get_source_days(snapshots, dt))


def documents(snapshots: DataFrame) -> DataFrame:
    """Add the parsed `document` and its envelope `shape`, ignoring invalid UTF-8 and any BOM."""
    text, document = col("_text"), col("document")
    return (
        snapshots.withColumn("_text", payloads.drop_invalid_utf8(col("body")))
        .withColumn("_text", payloads.strip_byte_order_mark(text))
        .withColumn("document", payloads.parse_json_document(text))
        .withColumn("shape", payloads.detect_envelope_shape(document))
        .drop("_text")
    )


def explode_items(
    parsed: DataFrame, keep_columns: Sequence[str], item_type: str
) -> DataFrame:
    """Explode each document's item array into `item_pos` and `item`.

    A document with no items yields one row with a null position.
    """
    items = payloads.extract_envelope_items(col("document"), col("shape"), item_type)
    return parsed.select(
        *keep_columns, posexplode_outer(items).alias("item_pos", "item")
    )


def decode(snapshots: DataFrame) -> DataFrame:
    """Decode snapshots into typed items (`is_item`) and parse errors (`fault`).

    `fault` is 'empty_body', 'unparsable_body', 'non_object_item' or 'fractional_integer'. An item
    with a fractional value in an integer field is kept, with that field set to null.
    """
    parsed = documents(snapshots).withColumn("is_empty", octet_length("body") == 0)
    flattened = explode_items(
        parsed, [*SNAPSHOT_KEYS, "shape", "is_empty"], _ITEM_TYPE
    ).selectExpr(
        *SNAPSHOT_KEYS,
        "item_pos",
        "item IS NOT NULL AS is_item",
        """CASE WHEN is_empty THEN 'empty_body'
                WHEN shape = 'unparsable' THEN 'unparsable_body'
                WHEN item IS NULL AND item_pos IS NOT NULL THEN 'non_object_item' END AS fault""",
        *(f"item.{path} AS {name}" for name, path, _ in ITEM_FIELDS),
    )
    error_type = expr("IF(size(fractional_fields) > 0, 'fractional_integer', fault)")
    return with_silver_types(flattened, all_iso_forms=True).withColumn(
        "fault", error_type
    )


def items(decoded: DataFrame) -> DataFrame:
    """Return the typed items of decoded snapshots with their provenance."""
    return decoded.where("is_item").select(*ITEM_KEYS, *FOLDER_KEYS, *SILVER_COLUMNS)


def extract_errors(decoded: DataFrame) -> DataFrame:
    """Return parse errors. Bronze is immutable, so the object key identifies the original body."""
    return decoded.where("fault IS NOT NULL").select(
        *ITEM_KEYS, *FOLDER_KEYS, "fault", "fractional_fields"
    )


def build_silver_rows(decoded: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the latest record per partition and fixture, by object key and then array position.

    Existing `stored` rows are ranked by the same provenance columns, so a late-arriving snapshot
    cannot overwrite a newer one. Items without a valid id are deduplicated as one fixture.
    """
    records = items(decoded).withColumnsRenamed(
        dict(zip(ITEM_KEYS, PROVENANCE_COLUMNS))
    )
    if stored is not None:
        records = records.unionByName(stored)
    latest_records = keep_last_per_key(
        records, [*FOLDER_KEYS, "fixture_id"], list(PROVENANCE_COLUMNS)
    )
    return latest_records.select(*FOLDER_KEYS, *SILVER_COLUMNS, *PROVENANCE_COLUMNS)

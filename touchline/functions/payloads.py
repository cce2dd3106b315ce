"""Decode JSON payloads and extract the item array from their envelopes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    make_valid_utf8,
    replace,
    substr,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

# JSON path of a snapshot's item array, keyed by envelope shape.
ITEM_PATHS = {
    "data_response": ".data.response",
    "data_list": ".data",
    "response": ".response",
    "list": "",
}
# Possible item array paths in a raw API response, before it is wrapped in an envelope.
ANSWER_PATHS = (ITEM_PATHS["response"], ITEM_PATHS["list"])

_BYTE_ORDER_MARK = "\ufeff"
_REPLACEMENT_CHAR = "\ufffd"


def drop_invalid_utf8(body: Column) -> Column:
    """Decode the body as UTF-8, dropping invalid bytes."""
    text = body.cast("string")
    # make_valid_utf8 replaces bad bytes with U+FFFD, so JSON-escape existing ones to keep them.
    escaped = replace(text, lit(_REPLACEMENT_CHAR), lit(r"\ufffd"))
    repaired = replace(make_valid_utf8(escaped), lit(_REPLACEMENT_CHAR))
    return coalesce(try_validate_utf8(text), repaired)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def parse_json_document(text: Column) -> Column:
    """Parse text containing exactly one JSON value, returning null for anything else.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash as a sentinel. The sentinel parses as the second
    element only if the text is one complete value with no trailing content. Read the result with
    `get_json_field`, `detect_envelope_shape` and `extract_envelope_items`.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    valid_documents = F.filter(
        array(try_parse_json(wrapped)),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return get(valid_documents, 0)


def get_json_field(document: Column, path: str, sql_type: str) -> Column:
    """Return the value at `path` (such as '.data.response') as `sql_type`; null if not castable."""
    return try_variant_get(document, f"$[0]{path}", sql_type)


def get_array_length(document: Column, path: str) -> Column:
    """Return the length of the array at `path` without decoding elements; null if not an array."""
    return array_size(get_json_field(document, path, "array<boolean>")).cast("bigint")


def detect_envelope_shape(document: Column) -> Column:
    """Return the envelope shape: an `ITEM_PATHS` key, 'other' (no item array) or 'unparsable'.

    A `data` field, even a null one, takes precedence over its sibling fields.
    """

    def has_item_array(shape: str) -> Column:
        return get_array_length(document, ITEM_PATHS[shape]).isNotNull()

    return (
        when(document.isNull(), "unparsable")
        .when(has_item_array("data_response"), "data_response")
        .when(has_item_array("data_list"), "data_list")
        .when(get_json_field(document, ".data", "variant").isNotNull(), "other")
        .when(has_item_array("response"), "response")
        .when(has_item_array("list"), "list")
        .otherwise("other")
    )


def extract_envelope_items(document: Column, shape: Column, item_type: str) -> Column:
    """Extract the item array for a known shape. Elements not matching `item_type` become null."""
    return coalesce(
        *(
            when(shape == name, get_json_field(document, path, f"array<{item_type}>"))
            for name, path in ITEM_PATHS.items()
        )
    )


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a nested struct schema with a string field for each dotted path."""
    child_paths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        child_paths.setdefault(name, []).extend([rest] if rest else [])
    fields = (
        f"`{name}`:{build_string_schema(rest) if rest else 'string'}"
        for name, rest in child_paths.items()
    )
    return f"struct<{','.join(fields)}>"

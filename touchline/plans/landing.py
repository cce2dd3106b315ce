"""Classify logged API calls and wrap successful responses in envelopes for the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    isnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    substring_index,
    to_json,
    unix_micros,
    when,
)

from touchline.functions import payloads
from touchline.functions.instants import (
    MICROS_PER_SECOND,
    format_iso_timestamp,
    format_utc_date,
)
from touchline.functions.object_keys import build_snapshot_key
from touchline.operators.picking import keep_last_per_key
from touchline.operators.sizing import broadcast_if_small
from touchline.schemas import FOLDER_KEYS, SEASON_KEYS

# The endpoint recorded in each envelope, and the maximum characters kept from a rejected body.
ENDPOINT = "fixtures"
MAX_DETAIL_LENGTH = 300


def classify_pulls(pulls: DataFrame) -> DataFrame:
    """Deduplicate pulls, drop the body, and add the UTC date `dt`, the number of logged `copies`,
    the `outcome` ('landed' or the failure reason) and, for failed calls, the `detail`.
    """
    status = col("http_status")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(payloads.parse_json_document(col("body")).isNull(), "bad_body")
        .otherwise("landed")
    )
    detail = when(col("outcome") != "landed", substring("body", 1, MAX_DETAIL_LENGTH))
    return (
        pulls.withColumns({"dt": format_utc_date("fetched_at"), "outcome": outcome})
        .withColumn("detail", detail)
        .groupBy(
            "pull_id", *FOLDER_KEYS, "fetched_at", "http_status", "outcome", "detail"
        )
        .agg(count("*").alias("copies"))
    )


def get_rejected_pulls(classified_pulls: DataFrame) -> DataFrame:
    """Return one row per failed call, with its HTTP status and truncated body."""
    return classified_pulls.where("outcome <> 'landed'").drop("copies")


def summarise_pull_status(pulls: DataFrame) -> DataFrame:
    """Summarise API calls per season, with a `verdict` on whether it must be pulled again.

    The verdict is the first that applies: 'never_landed', 'latest_day_empty' (silver uses only
    the latest landed day, and no response on that day had items), 'last_call_failed' or 'ok'.
    """
    response = col("answer")
    item_count = coalesce(
        *(payloads.get_array_length(response, p) for p in payloads.ANSWER_PATHS)
    )
    parsed = when(col("http_status") == 200, payloads.parse_json_document(col("body")))
    calls = pulls.withColumn("answer", parsed).select(
        "pull_id",
        *SEASON_KEYS,
        "fetched_at",
        response.isNotNull().alias("landed"),
        (item_count > 0).alias("has_items"),
    )
    season_stats = (
        calls.distinct()
        .groupBy(SEASON_KEYS)
        .agg(
            count("*").alias("calls"),
            expr("count_if(NOT landed) AS failed_calls"),
            F.max("fetched_at").alias("last_call_at"),
            expr("max(IF(landed, fetched_at, NULL)) AS last_landed_at"),
            expr("max(IF(has_items, fetched_at, NULL)) AS last_items_at"),
        )
    )
    verdict = (
        when(isnull("last_landed_at"), "never_landed")
        .when(
            ~format_utc_date("last_items_at").eqNullSafe(
                format_utc_date("last_landed_at")
            ),
            "latest_day_empty",
        )
        .when(col("last_call_at") > col("last_landed_at"), "last_call_failed")
        .otherwise("ok")
    )
    return season_stats.withColumn("verdict", verdict)


def select_pulls_to_land(
    classified_pulls: DataFrame, keep_retries: bool = False
) -> DataFrame:
    """Select the pulls to store as snapshots, each with its `object_key` and folder.

    Keys have one-second resolution, and the latest pull per key is kept. With `keep_retries`, the
    key also includes the microsecond and pull id, so every pull gets its own snapshot. Suffixed
    keys sort before the plain key, so a retry never supersedes the latest pull of that second.
    """
    micros = pmod(unix_micros("fetched_at"), lit(MICROS_PER_SECOND))
    object_key = build_snapshot_key(
        format_string("-%06d_%019d", micros, "pull_id") if keep_retries else None
    )
    landed_pulls = classified_pulls.where("outcome = 'landed'").select(
        object_key.alias("object_key"), *FOLDER_KEYS, "pull_id", "fetched_at", "copies"
    )
    return keep_last_per_key(landed_pulls, ["object_key"], ["fetched_at", "pull_id"])


def build_envelopes(pulls: DataFrame, selected_pulls: DataFrame) -> DataFrame:
    """Build a single-line JSON `document` for each of `selected_pulls`, with its folder.

    Deduplication shuffles only the bodies of pulls that were logged more than once.
    """
    bodies = pulls.join(
        broadcast_if_small(
            selected_pulls.select("pull_id", "object_key", "dt", "copies")
        ),
        "pull_id",
    )
    deduplicated_df = bodies.where("copies = 1").union(
        bodies.where("copies > 1").distinct()
    )
    return deduplicated_df.select(*FOLDER_KEYS, _envelope_json().alias("document"))


def _envelope_json() -> Column:
    header = struct(
        "object_key",
        "pull_id",
        lit(ENDPOINT).alias("endpoint"),
        struct("league", "season", "status").alias("params"),
        format_iso_timestamp("fetched_at").alias("fetched_at_utc"),
    )
    json_prefix = regexp_replace(
        to_json(header, {"ignoreNullFields": "false"}), r"\}\z", ""
    )
    # Embed the response without reserialising it. Valid JSON has line breaks only between tokens.
    response = regexp_replace("body", r"[\r\n]", " ")
    return concat(json_prefix, lit(',"data":'), response, lit("}"))


def extract_document_ids() -> dict[str, Column]:
    """Extract `object_key` and `pull_id` from the start of a stored document without parsing it."""
    pull_id = regexp_extract(
        substring_index("document", '"', 7), r'"pull_id":(-?\d+)', 1
    )
    return {
        "object_key": substring_index(substring_index("document", '"', 4), '"', -1),
        "pull_id": pull_id.try_cast("bigint"),
    }


def documents_to_snapshots(documents: DataFrame) -> DataFrame:
    """Convert stored documents to snapshot rows."""
    return documents.withColumns(extract_document_ids()).selectExpr(
        "object_key", *FOLDER_KEYS, "document AS body"
    )


def extract_document_metadata(documents: DataFrame) -> DataFrame:
    """Extract each stored document's envelope metadata and the length of its `data.response`."""
    parsed = col("parsed")
    field_specs = {
        "object_key": (".object_key", "string"),
        "pull_id": (".pull_id", "bigint"),
        "endpoint": (".endpoint", "string"),
        "status": (".params.status", "string"),
        "fetched_at_utc": (".fetched_at_utc", "timestamp"),
    }
    return documents.withColumn(
        "parsed", payloads.parse_json_document(col("document"))
    ).select(
        *FOLDER_KEYS,
        *(
            payloads.get_json_field(parsed, *spec).alias(name)
            for name, spec in field_specs.items()
        ),
        payloads.get_array_length(parsed, payloads.ITEM_PATHS["data_response"]).alias(
            "item_count"
        ),
    )

"""The lake's object key layout: `<layer>/fixtures/league=<id>/season=<year>/dt=<day>/<file>`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lit,
    substr,
    substring_index,
)

from touchline.functions.instants import format_compact_timestamp, format_utc_date

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

# Fixed file names within each date partition of a legacy file-based lake.
DATA_FILES = {"silver": "fixtures.parquet", "features": "features.parquet"}
SAMPLE_FILES = {"silver": "fixtures_sample.csv", "features": "features_sample.csv"}
CHECKS_FILE = "checks.json"

_SEASON_KEY = r"^[a-z]+/fixtures/league=\d{1,18}/season=\d{1,18}/"


def is_date_partition(column: str = "dt") -> Column:
    """Check whether a partition value is formatted as a date, unlike ad hoc names such as 'tmp'."""
    return col(column).rlike(rf"^{DATE_PATTERN}\z")


def is_season_key(column: str = "object_key") -> Column:
    """Check whether an object key is under a season partition of any layer."""
    return col(column).rlike(_SEASON_KEY)


def parse_object_key(column: str = "object_key") -> dict[str, Column]:
    """Parse a key into layer, league, season and `tail` (the rest, with its leading slash)."""

    def get_prefix(num_segments: int) -> Column:
        return substring_index(column, "/", num_segments)

    return {
        "layer": get_prefix(1),
        "league": substring_index(get_prefix(3), "=", -1).try_cast("bigint"),
        "season": substring_index(get_prefix(4), "=", -1).try_cast("bigint"),
        "tail": substr(column, length(get_prefix(4)) + 1),
    }


def build_snapshot_key(suffix: Column | None = None) -> Column:
    """Build a pull's bronze object key from its league, season and `fetched_at`."""
    return format_string(
        "bronze/fixtures/league=%d/season=%d/dt=%s/fixtures_snapshot_%s%s.json",
        "league",
        "season",
        format_utc_date("fetched_at"),
        format_compact_timestamp("fetched_at"),
        lit("") if suffix is None else suffix,
    )

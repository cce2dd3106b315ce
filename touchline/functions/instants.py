"""UTC date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, lit, pmod, translate, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_start(column: str, interval_micros: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned interval."""
    micros = f"unix_micros({column})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {interval_micros}))")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of the timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def format_utc_date(column: str) -> Column:
    """Format the UTC date as `yyyy-MM-dd`, as used for date partition values."""
    return to_utc_date(column).cast("string")


def format_compact_timestamp(column: str) -> Column:
    """Format the timestamp as `yyyyMMddTHHmmss` in UTC."""
    return translate(_format_iso_seconds(column), "-:", "")


def format_iso_timestamp(column: str) -> Column:
    """Format the timestamp as ISO-8601 in UTC, with microsecond precision."""
    micros = pmod(unix_micros(column), lit(MICROS_PER_SECOND))
    return format_string("%s.%06d+00:00", _format_iso_seconds(column), micros)


def _format_iso_seconds(column: str) -> Column:
    utc_ntz_expr = (
        f"timestampadd(SECOND, unix_seconds({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(f"replace(string({utc_ntz_expr}), ' ', 'T')")

"""Parse integers and timestamps from provider strings. Unparsable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

_INTEGER_PATTERN = r"^-?\d{1,18}\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_MICROS_PER_MINUTE = 60_000_000
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
# Formats Spark can cast directly. Its cast does not support offsets beyond 18 hours.
_CASTABLE_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-](0\d|1[0-7]):\d\d)\z"
)
_COMMON_ISO_PATTERN = rf"^{_DATE_PATTERN}({_TIME_PATTERN}{_OFFSET_PATTERN}?)?\z"
_FULL_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-](?:[01]\d|2[0-3]))(?::?([0-5]\d))?)?)?\z"
)


def read_number(text: Column) -> Column:
    """Parse a numeric string into `struct<value: bigint, fractional: boolean>`.

    `value` is set for integers that fit in 64 bits, regardless of notation ('12.0', ' +012',
    '1.2e1'). `fractional` flags non-integer numbers. The digits are inspected directly because
    casting through a double would corrupt ids above 2^53.
    """

    def make_result(value: Column, fractional: bool = False) -> Column:
        return struct(
            value.try_cast("bigint").alias("value"), lit(fractional).alias("fractional")
        )

    digits = regexp_replace(text, r"[eE].*|\D", "")
    last_nonzero_pos = length(regexp_extract(digits, "^.*[1-9]", 0))
    decimal_places = length(regexp_extract(text, r"\.(\d*)", 1))
    exponent = zeroifnull(regexp_extract(text, r"[eE](.*)", 1).try_cast("double"))
    trailing_zeros = length(digits) - last_nonzero_pos
    null_value = lit(None)
    return (
        when(text.isNull() | text.rlike(_INTEGER_PATTERN), make_result(text))
        .when(~text.rlike(_NUMBER_PATTERN), make_result(null_value))
        .when(last_nonzero_pos == 0, make_result(lit(0)))
        .when(
            decimal_places > exponent + trailing_zeros,
            make_result(null_value, fractional=True),
        )
        .otherwise(make_result(text.try_cast("decimal(20,0)")))
    )


def parse_bigint(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it is not one."""
    return read_number(text)["value"]


def parse_utc_timestamp(text: Column, all_iso_forms: bool = False) -> Column:
    """Parse `text` as a timestamp. The time defaults to midnight and the offset to UTC.

    Accepts a valid `yyyy-MM-dd`, optionally with `HH:mm:ss`, a fraction and `Z` or `+HH:mm`. With
    `all_iso_forms`, also accepts ISO-8601's reduced-precision and basic (no separators) calendar
    formats. The result is independent of the session time zone.
    """

    def extract_group(group: int, default: str = "") -> Column:
        extracted = regexp_extract(text, _FULL_ISO_PATTERN, group)
        return regexp_replace(extracted, "^$", default) if default else extracted

    wall_clock_ts = format_string(
        "%s-%s-%sT%s:%s:%s.%sZ",
        *(extract_group(group) for group in (1, 2, 3)),
        *(extract_group(group, "00") for group in (4, 5, 6, 7)),
    ).try_cast("timestamp")
    offset = concat_ws(":", extract_group(8, "00"), extract_group(9, "00")).try_cast(
        "interval hour to minute"
    )
    pattern = _FULL_ISO_PATTERN if all_iso_forms else _COMMON_ISO_PATTERN
    micros = unix_micros(wall_clock_ts) - offset.cast("bigint") * _MICROS_PER_MINUTE
    direct_cast = when(
        text.rlike(_CASTABLE_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )
    return direct_cast.when(text.rlike(pattern), timestamp_micros(micros))

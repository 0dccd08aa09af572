"""Column functions for ``timestamp`` and ``timestamp_ntz`` values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    from_utc_timestamp,
    lit,
    negative,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from vouchline.functions.literals import MAX_BIGINT, as_column
from vouchline.functions.text import strip

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted ISO 8601 formats: a date, a date and time, or a date and time with a UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Unsupported formats and invalid values return null."""
    text, stripped, full_pattern = (
        as_column(text),
        strip(text),
        _DATE_PATTERN + _TIME_PATTERN + _OFFSET_PATTERN,
    )
    with_offset = (
        when(text.rlike(rf"\A{full_pattern}\z"), text).when(
            text.rlike(rf"\A{_PADDING_PATTERN}{_DATE_PATTERN}{_PADDING_PATTERN}\z"),
            concat(stripped, lit("T00:00:00Z")),
        )
        # Append Z as the default offset. The regex drops it if the value already has an offset.
        .otherwise(
            regexp_extract(concat(stripped, lit("Z")), rf"\A({full_pattern})Z?\z", 1)
        )
    )
    return with_offset.try_cast("timestamp")


def to_utc_datetime(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_local_datetime(timestamp: Column | str, zone: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in a per-row time zone, which must be valid or null."""
    return to_utc_datetime(from_utc_timestamp(timestamp, as_column(zone)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_datetime(timestamp).cast("date")


def format_datetime(timestamp_ntz: Column | str) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds. Null becomes an empty string.

    ``date_format`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    text = concat_ws("", timestamp_ntz)
    return substring_index(text, ".", 1)


def format_month(timestamp_ntz: Column | str) -> Column:
    """Format a ``timestamp_ntz`` or date as ``yyyy-MM``. Null becomes an empty string."""
    return substring(format_datetime(timestamp_ntz), 1, 7)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_to_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units using exact integer floor division."""
    unit = lit(micros_per_unit)
    return call_function("div", micros - pmod(micros, unit), unit)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_to_units(micros_between(start, end), MICROS_PER_SECOND)


def asc_time_key(timestamp: Column | str) -> Column:
    """Return a non-null integer sort key that orders timestamps ascending, with nulls last."""
    return coalesce(unix_micros(timestamp), lit(MAX_BIGINT))


def desc_time_key(timestamp: Column | str) -> Column:
    """Return a non-null integer sort key that orders timestamps descending, with nulls last."""
    return coalesce(negative(unix_micros(timestamp)), lit(MAX_BIGINT))

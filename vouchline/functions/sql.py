"""DuckDB reference SQL for the scalar cleaning rules.

Each package has a module like this one that defines its expected query results as single-node SQL over the raw
tables, referenced by their source names. The Spark code never runs this SQL; the tests compare the two results.
"""

from collections.abc import Iterable

from vouchline.functions.text import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CASED_LETTER_CLASSES = r"\p{Lu}\p{Ll}\p{Lt}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def with_ctes(query: str, **ctes: str) -> str:
    """Prefix ``query`` with a WITH clause that defines one CTE per keyword argument."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\n{query}"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def text(column: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {column} NOT IN {MISSING_TOKENS} THEN {column} END"


def strip_sql(value: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_present_sql(value: str) -> str:
    """Return SQL that checks that an ID is not null, blank or 'nan'."""
    return f"coalesce({strip_sql(value)} NOT IN ('', 'nan'), false)"


def clean_label_sql(column: str) -> str:
    """Return SQL that trims a label and converts it to title case."""
    tokens = f"regexp_extract_all({strip_sql(column)}, '[{_CASED_LETTER_CLASSES}]+|[^{_CASED_LETTER_CLASSES}]+')"
    title_cased = (
        f"list_transform({tokens}, lambda piece: upper(piece[1]) || lower(piece[2:]))"
    )
    return f"CASE WHEN {column} NOT IN {MISSING_TOKENS} THEN coalesce(array_to_string({title_cased}, ''), '') END"


def time(column: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp."""
    trimmed = strip_sql(column)
    naive_timestamp = f"try_cast(regexp_extract({trimmed}, '^{_DATE_PATTERN}({_TIME_PATTERN})?') AS TIMESTAMP)"
    offset = rf"regexp_extract({trimmed}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT)"
    is_iso = rf"regexp_full_match({trimmed}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|[+-](0\d|1[0-8]):[0-5]\d)?)?')"
    return f"CASE WHEN {is_iso} THEN {naive_timestamp} - to_minutes(coalesce({offset_minutes}, 0)) END"


def parse_boolean_sql(column: str) -> str:
    """Return SQL that strictly parses a boolean, with null for unrecognized values."""
    return f"""CASE WHEN {column} IN ('true', 'True', 'TRUE', '1') THEN true
        WHEN {column} IN ('false', 'False', 'FALSE', '0') THEN false END"""


def valid_timezone_sql(zone_name: str) -> str:
    """Return SQL that replaces unrecognized time zone names with null."""
    return f"CASE WHEN {zone_name} IN (SELECT zones.name FROM pg_timezone_names() zones) THEN {zone_name} END"


def clean_timezone_sql(column: str) -> str:
    """Return SQL that trims a time zone name, falling back to title case if it is unrecognized."""
    return (
        f"coalesce({valid_timezone_sql(strip_sql(column))}, {clean_label_sql(column)})"
    )


def local_time_sql(utc_timestamp: str, valid_timezone: str) -> str:
    """Return SQL that converts a UTC timestamp to local time in the given time zone."""
    return f"timezone({valid_timezone}, timezone('UTC', {utc_timestamp}))"


def micros_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of microseconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def total(value: str, condition: str = "true") -> str:
    """Return SQL for the BIGINT sum of ``value`` over the rows matching ``condition``, or 0 if none match."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)::BIGINT"

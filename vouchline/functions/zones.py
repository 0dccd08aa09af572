"""Time zone name validation. Spark raises on an unknown zone, so names are validated before any conversion."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import when

from vouchline.functions.literals import as_column, is_one_of
from vouchline.functions.text import strip, title_case

# IANA names that Spark supports but Java does not list.
_EXTRA_TIMEZONE_NAMES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


@cache
def zone_names() -> tuple[str, ...]:
    """Return the IANA time zone names that Spark supports. Queries the JVM, since Python's list may be newer."""
    zone_ids_str = (
        SparkSession.active()
        .sql("SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')")
        .first()[0]
    )
    names = {
        name
        for name in zone_ids_str.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return tuple(sorted(names.union(_EXTRA_TIMEZONE_NAMES)))


def repair_zone(text: Column | str) -> Column:
    """Strip a time zone name and title-case it unless it is already valid: ``UTC`` must not become ``Utc``."""
    name = strip(text)
    return when(is_one_of(name, zone_names()), name).otherwise(title_case(name))


def usable_zone(zone: Column | str) -> Column:
    """Return the zone if it exactly matches an IANA name, else null. Offsets and abbreviations like ``WIB`` do not."""
    zone = as_column(zone)
    return when(is_one_of(zone, zone_names()), zone)

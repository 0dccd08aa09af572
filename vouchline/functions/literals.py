"""Helpers for literals in query plans. Each is sent to the JVM as one JSON string, which Spark constant-folds."""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    crc32,
    from_json,
    get,
    inline,
    lit,
)
from pyspark.sql.types import StructType

MAX_BIGINT = 2**63 - 1

_NUM_BUCKETS = 64


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit(list)``, this takes one JVM call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_one_of(column: Column | str, values: Sequence[str]) -> Column:
    """Check whether ``column`` exactly matches one of ``values``. Null input returns null.

    Avoids ``isin``, which adds a JVM call and a plan node per value. Long lists are bucketed by CRC32 hash.
    """
    column = as_column(column)
    if len(values) < _NUM_BUCKETS:
        return array_contains(array_literal(values, "string"), column)
    buckets = [[] for _ in range(_NUM_BUCKETS)]
    for value in values:
        buckets[zlib.crc32(value.encode()) % _NUM_BUCKETS].append(value)
    bucket_index = (crc32(column) % _NUM_BUCKETS).cast("int")
    return array_contains(
        get(array_literal(buckets, "array<string>"), bucket_index), column
    )


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Backtick-quote an arbitrary column name for use in ``select`` and SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from metadata rows without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, row_type.simpleString()))
    )

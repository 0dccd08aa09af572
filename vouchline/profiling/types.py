"""Type inference for CSV columns that have no schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, every, expr

from vouchline.functions.literals import is_one_of, quote_identifier
from vouchline.functions.text import (
    FALSE_TOKENS,
    TRUE_TOKENS,
    null_if_missing,
    parse_flag,
    parse_integer,
)
from vouchline.sources.catalog import read_extract_files
from vouchline.sources.extracts import split_records

_NARROWEST_TYPE = """
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double'
        WHEN boolean_count THEN 'boolean'
        ELSE 'string'
    END
"""

_PARSERS = {
    "bigint": parse_integer,
    "double": lambda value: value.cast("double"),
    "boolean": parse_flag,
}


def _type_checks(value: Column) -> dict[str, Column]:
    """Return a predicate per type that tests whether a raw value matches it, narrowest type first."""
    return {
        "bigint": value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
        "double": value.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"),
        "boolean": is_one_of(value, TRUE_TOKENS + FALSE_TOKENS),
    }


def cast_to_inferred_types(
    df: DataFrame, columns: Sequence[str], integer_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast each string column in ``columns`` to the narrowest type that fits all its values, inferred in one scan.

    ``integer_columns`` are expected to hold integers, including ones written like ``2.0``. A column with any
    unparseable value remains a string, so no data is lost.
    """
    cols = {name: col(quote_identifier(name)) for name in (*columns, *integer_columns)}
    checks = {
        (name, dtype): every(matches)
        for name in columns
        for dtype, matches in _type_checks(cols[name]).items()
    }
    checks |= {
        (name, "bigint"): count(cols[name]) == count(parse_integer(cols[name]))
        for name in integer_columns
    }
    if not checks:
        return df
    valid_casts = [
        candidate
        for candidate, passed in zip(
            checks, df.agg(*checks.values()).first(), strict=True
        )
        if passed
    ]
    return df.withColumns(
        {name: _PARSERS[dtype](cols[name]) for name, dtype in reversed(valid_casts)}
    )


def infer_types(cells_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every raw ``value`` of each ``column_name``, with match counts per type.

    A single non-matching value rules out a type, so the counts show which columns almost qualified for one.
    """
    value = col("value")
    type_checks = _type_checks(value)
    type_counts_df = (
        cells_df.withColumn("value", null_if_missing(value))
        .groupBy("column_name")
        .agg(
            count(value).alias("value_count"),
            count_if(type_checks["bigint"]).alias("integer_count"),
            count_if(type_checks["double"]).alias("number_count"),
            count_if(type_checks["boolean"]).alias("boolean_count"),
        )
    )
    return type_counts_df.withColumn("inferred_type", expr(_NARROWEST_TYPE))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the follow-up extracts from all accepted records, with match counts per type."""
    accepted_df = split_records(read_extract_files(spark, data_dir)).where(
        "problem IS NULL"
    )
    name_value_pairs_expr = """transform(
        array_distinct(header),
        name -> struct(name AS column_name, cells[int(array_position(header, name)) - 1] AS value))"""
    return infer_types(accepted_df.selectExpr(f"inline({name_value_pairs_expr})"))

"""Row filters that block predicate pushdown or raise on invalid data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on a SQL condition using the already computed columns, preventing predicate pushdown.

    Spark pushes a plain filter below a projection by inlining the expression of each referenced column. Scans
    cannot use predicates on parsed timestamps or time zone conversions, and every reference repeats the parsing.
    A generator that emits zero or one row filters the same way but is not moved by the optimizer.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def raise_on_invalid_rows(
    df: DataFrame, is_invalid: Column, error_message: Column
) -> DataFrame:
    """Pass all rows through, failing with ``error_message`` when a row is read for which ``is_invalid`` is true."""
    return df.where(assert_true(~is_invalid.eqNullSafe(True), error_message).isNull())

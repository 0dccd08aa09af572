"""Aggregation helpers that reduce history to one row per key.

These are plain aggregates, so they also work unchanged on streaming DataFrames. With map-side partial
aggregation, a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.internal import InternalFunction


def first_non_null(column: str, order_by: str) -> Column:
    """Aggregate function: return the non-null value with the smallest ``order_by``, or null if there is none."""
    return expr(f"min_by({column}, if({column} IS NULL, NULL, {order_by})) AS {column}")


def last_non_null(column: str, order_by: str) -> Column:
    """Aggregate function: return the non-null value with the largest ``order_by``, or null if there is none."""
    return expr(f"max_by({column}, if({column} IS NULL, NULL, {order_by})) AS {column}")


def smallest_n_values(value: Column, n: int) -> Column:
    """Aggregate function: return an array of the ``n`` smallest non-null values, buffering at most ``n`` per group."""
    # Spark 4.1 has this aggregate built in, but does not expose it in ``functions``.
    return InternalFunction.collect_top_k(value, n, reverse=True)


def max_row_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by`` values. Nulls sort lowest."""
    other_cols = [
        name for name in frame.columns if name not in keys and name not in order_by
    ]
    max_rows = frame.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.select(
        *(name if name in keys else f"_winner.{name}" for name in frame.columns)
    )


def aggregate(
    frame: DataFrame, keys: Sequence[str | Column], **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate expression, aliased to its keyword argument name."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items())
    )

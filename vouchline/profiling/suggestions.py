"""Column constraint suggestions from dirty data.

A constraint is suggested when nearly all values satisfy it, and is reported with its violation count.
Requiring 100% support would yield almost no suggestions on a raw export.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from vouchline.functions.text import HASH_PATTERN, label, parse_flag
from vouchline.functions.times import parse_instant
from vouchline.functions.zones import repair_zone, usable_zone
from vouchline.operators.cells import unpivot_to_cells
from vouchline.operators.collapse import aggregate
from vouchline.profiling.inputs import select_source_data
from vouchline.sources.catalog import DataFolder
from vouchline.sources.schemas import SOURCE_TABLES
from vouchline.sources.scratch import materialize

MIN_SUPPORT = {"required": 0.98, "unique": 0.98, "format": 0.95, "allowed_values": 0.95}
# A value must meet both thresholds to count as a category rather than a data entry error.
MIN_CATEGORY_SHARE = 0.01
MIN_CATEGORY_ROWS = 3


def _format_checks(value: Column) -> dict[str, Column]:
    """Return a predicate for each supported format. Earlier formats take precedence on ties."""
    return {
        "hash": value.rlike(HASH_PATTERN),
        "integer": value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
        "date": value.rlike(r"\A[0-9-]{10}\z") & parse_instant(value).isNotNull(),
        "time": parse_instant(value).isNotNull(),
        "flag": parse_flag(value).isNotNull(),
        "zone": value.rlike("/|UTC") & usable_zone(repair_zone(value)).isNotNull(),
        "upper_case": value.rlike(r"\A\p{Lu}\P{Ll}*+\z"),
    }


def draft_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest ``required``, ``unique``, ``format`` and ``allowed_values`` constraints for the named tables.

    ``definition`` holds the format name or the allowed values. ``support`` is the fraction of ``checked_rows``
    that satisfy the constraint. ``required`` checks all rows; the other constraints check only non-null rows.
    """
    cells = unpivot_to_cells(tables)
    value_counts_df = materialize(
        cells.value_counts().select(
            "column_no", cells.text().alias("text"), "row_count"
        )
    )
    column_stats_df = materialize(_summarise_columns(value_counts_df))
    # Timestamps are unique only by coincidence, so they are not suggested as keys.
    candidates_expr = """stack(4,
        'required', 'a value on every row', total_rows, filled,
        'unique', 'no value twice', filled, if(is_mostly_times, 0, distinct_values),
        'format', format, filled, format_rows,
        'allowed_values', categories, filled, category_rows
    ) AS (constraint_name, definition, checked_rows, obeying)"""
    min_support = create_map(
        *(lit(item) for pair in MIN_SUPPORT.items() for item in pair)
    )
    return (
        column_stats_df.join(
            _find_frequent_categories(value_counts_df, column_stats_df),
            "column_no",
            "left",
        )
        .join(cells.names(), "column_no")
        .selectExpr("table_name", "column_name", candidates_expr)
        .selectExpr(
            "*",
            "checked_rows - obeying AS violations",
            "try_divide(obeying, checked_rows) AS support",
        )
        .where(col("support") >= min_support[col("constraint_name")])
        .drop("obeying")
    )


def _summarise_columns(value_counts_df: DataFrame) -> DataFrame:
    """Compute each column's counts and its dominant format, if one meets the minimum support."""
    format_scores = [
        struct(
            F.sum(when(matches, col("row_count")).otherwise(0)).alias("rows"),
            lit(-index).alias("preference"),
            lit(name).alias("name"),
        )
        for index, (name, matches) in enumerate(_format_checks(col("text")).items())
    ]
    column_stats_df = value_counts_df.groupBy("column_no").agg(
        expr("sum(row_count) AS total_rows"),
        expr("sum(if(text IS NULL, 0, row_count)) AS filled"),
        expr("count(text) AS distinct_values"),
        greatest(*format_scores).alias("best"),
    )
    return column_stats_df.selectExpr(
        "* EXCEPT (best)",
        f"if(best.rows >= filled * {MIN_SUPPORT['format']}, best.name, NULL) AS format",
        "best.rows AS format_rows",
        "best.name IN ('date', 'time') AND best.rows > filled / 2 AS is_mostly_times",
    )


def _find_frequent_categories(
    value_counts_df: DataFrame, column_stats_df: DataFrame
) -> DataFrame:
    """Find each column's frequent categories after normalising case and surrounding whitespace."""
    # Only free text and integer codes can be categorical. Safe to broadcast: at most one row per column.
    eligible_df = broadcast(
        column_stats_df.where("format IS NULL OR format IN ('integer', 'upper_case')")
    )
    normalised_df = (
        value_counts_df.where("text IS NOT NULL")
        .join(eligible_df, "column_no")
        .withColumn("text", label("text"))
    )
    category_counts_df = aggregate(
        normalised_df, ["column_no", "filled", "text"], row_count="sum(row_count)"
    )
    frequent_df = category_counts_df.where(
        f"row_count >= greatest({MIN_CATEGORY_ROWS}, filled * {MIN_CATEGORY_SHARE})"
    )
    # collect_list is bounded: a column has at most 1 / MIN_CATEGORY_SHARE frequent categories.
    return aggregate(
        frequent_df,
        ["column_no"],
        categories="array_join(array_sort(collect_list(struct(try_cast(text AS bigint), text))).text, ' | ')",
        category_rows="sum(row_count)",
    )


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest column constraints for the source tables, each with its support and violation count."""
    return draft_constraints(
        select_source_data(DataFolder(spark, data_dir), SOURCE_TABLES)
    )

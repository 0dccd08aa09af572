"""Exact column profiles.

Each table is scanned once regardless of its width, and values are pre-aggregated before the only large shuffle.
A heavily skewed value therefore contributes only one row per task.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from vouchline.functions.literals import MAX_BIGINT, quote_identifier
from vouchline.functions.text import value_shape
from vouchline.operators.cells import Cells, unpivot_to_cells
from vouchline.operators.collapse import aggregate, smallest_n_values
from vouchline.operators.ranking import top_per_group
from vouchline.profiling.inputs import select_source_data, unpivot_text_columns
from vouchline.sources.catalog import DataFolder, parquet_path

FILE_ORDER_COLUMN = "_file_order"
SAMPLE_COUNT = 3
TOP_VALUE_COUNT = 5

# Min/max placeholders in a printed profile, for all-null columns and unorderable types respectively.
NULL_PLACEHOLDER = "nan"
UNORDERABLE_PLACEHOLDER = "N/A"


def profile_tables(
    tables: Mapping[str, DataFrame],
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Profile named tables of any schema, returning one row per column in table and column order.

    Min and max are computed in the column's native type and then cast to string; both are null if the column
    has no non-null values. Samples are the first three distinct values ordered by :data:`FILE_ORDER_COLUMN`, or
    the three smallest if the table lacks that column. ``null_pct`` is rounded half-even to two decimals.

    ``keep`` is applied to the small per-partition summary that feeds both the statistics and the samples. Pass
    ``checkpoint`` to stop Spark from planning the table scans twice.
    """
    ordered_tables = {
        name: (
            df
            if FILE_ORDER_COLUMN in df.columns
            else df.withColumn(FILE_ORDER_COLUMN, lit(0))
        )
        for name, df in tables.items()
    }
    cells = unpivot_to_cells(ordered_tables, keep=[FILE_ORDER_COLUMN])
    value_counts_df = cells.value_counts(
        expr(f"nvl(min({FILE_ORDER_COLUMN}), {MAX_BIGINT}) AS first_seen")
    )
    summary_df = keep(_summarize_partitions(cells, value_counts_df))
    return (
        cells.names()
        .join(_aggregate_statistics(cells, summary_df), "column_no", "left")
        .join(_collect_sample_values(cells, summary_df), "column_no", "left")
        .fillna(
            {"total_rows": 0, "null_count": 0, "distinct_count": 0, "sample_values": ""}
        )
        .coalesce(1)
        .sortWithinPartitions("column_no")
        .selectExpr(
            "table_name",
            "column_name",
            "data_type",
            "total_rows",
            "null_count",
            "double(bround(cast(null_count AS decimal(16)) * 100 / greatest(total_rows, 1), 2)) AS null_pct",
            "distinct_count",
            "min_value",
            "max_value",
            "sample_values",
        )
    )


def _summarize_partitions(cells: Cells, value_counts_df: DataFrame) -> DataFrame:
    """Reduce value counts to the earliest values per column and partition, with partition totals on the first row.

    Statistics and samples both derive from this summary, so the counts are read and aggregated once, with no sort.
    """
    sample_candidate = when(~expr(cells.is_null), struct("first_seen", *cells.slots))
    totals = struct(
        expr("sum(row_count) AS total_rows"),
        expr(f"sum(if({cells.is_null}, row_count, 0)) AS null_count"),
        expr(f"count_if(NOT {cells.is_null}) AS distinct_count"),
        *(F.min(slot).alias(f"least_{slot}") for slot in cells.slots),
        *(F.max(slot).alias(f"greatest_{slot}") for slot in cells.slots),
    )
    return (
        value_counts_df.groupBy("column_no", spark_partition_id())
        .agg(
            smallest_n_values(sample_candidate, SAMPLE_COUNT).alias("earliest"),
            array(totals).alias("totals"),
        )
        .selectExpr("column_no", "inline(arrays_zip(earliest, totals))")
        .select("column_no", "earliest.*", "totals.*")
    )


def _aggregate_statistics(cells: Cells, summary_df: DataFrame) -> DataFrame:
    unorderable_indices = [
        i
        for i, column in enumerate(cells.columns)
        if column.data_type != column.slot_type
    ]
    when_unorderable = when(
        col("column_no").isin(unorderable_indices), UNORDERABLE_PLACEHOLDER
    )
    return summary_df.groupBy("column_no").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "null_count", "distinct_count")
        ),
        when_unorderable.otherwise(cells.text("min(least_{})")).alias("min_value"),
        when_unorderable.otherwise(cells.text("max(greatest_{})")).alias("max_value"),
    )


def _collect_sample_values(cells: Cells, summary_df: DataFrame) -> DataFrame:
    order_by = [expr(cells.is_null), "first_seen", *cells.slots]
    samples_df = top_per_group(
        summary_df, ["column_no"], order_by, SAMPLE_COUNT, "place"
    ).withColumn("text", cells.text())
    concat_expr = (
        "array_join(array_sort(collect_list(struct(place, text))).text, ' | ')"
    )
    return aggregate(samples_df, ["column_no"], sample_values=concat_expr)


def profile_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Profile one Parquet table. Min/max are doubles if numeric, else strings, with timestamps truncated to seconds."""
    df = spark.read.parquet(path)

    def has_type(*types: type) -> Column:
        return col("column_name").isin(
            [field.name for field in df.schema if isinstance(field.dataType, types)]
        )

    def as_number(bound_col: str) -> Column:
        return when(has_type(NumericType), col(bound_col)).cast("double")

    def as_text(bound_col: str) -> Column:
        truncated_timestamp = when(
            has_type(TimestampType, TimestampNTZType),
            substring_index(bound_col, ".", 1),
        )
        return truncated_timestamp.when(~has_type(NumericType), col(bound_col))

    # Parquet is columnar, so scanning each column in its own tasks reads no data twice and keeps its counts dense.
    return profile_tables(
        {name: df.select(quote_identifier(name)) for name in df.columns}
    ).select(
        "column_name",
        "data_type",
        "total_rows",
        "null_count",
        "distinct_count",
        as_number("min_value").alias("min_number"),
        as_number("max_value").alias("max_number"),
        as_text("min_value").alias("min_text"),
        as_text("max_value").alias("max_text"),
        "sample_values",
    )


def get_top_values(
    tables: Mapping[str, DataFrame], top_n: int = TOP_VALUE_COUNT
) -> DataFrame:
    """Return each column's most frequent values and their share of all rows, breaking ties lexicographically."""
    cells = unpivot_to_cells(tables)
    values_df = cells.rows.select("column_no", cells.text().alias("cell_value"))
    value_counts_df = aggregate(
        values_df, ["column_no", "cell_value"], row_count="count(*)"
    )
    totals_df = aggregate(value_counts_df, ["column_no"], total_rows="sum(row_count)")
    # Rank nulls last and filter them out afterwards, so the ranking and the totals share one shuffle.
    order_by = [isnull("cell_value"), desc("row_count"), "cell_value"]
    return (
        top_per_group(value_counts_df, ["column_no"], order_by, top_n, "value_rank")
        .where("cell_value IS NOT NULL")
        .join(totals_df, "column_no")
        .join(cells.names(), "column_no")
        .selectExpr(
            "table_name",
            "column_name",
            "value_rank",
            "cell_value",
            "row_count",
            "row_count / total_rows AS share",
        )
    )


def profile_value_formats(cells: Cells) -> DataFrame:
    """Count each text column's values by format pattern, with the minimum value as an example."""
    patterns_df = cells.rows.where("value IS NOT NULL").withColumn(
        "shape", value_shape("value")
    )
    pattern_counts_df = aggregate(
        patterns_df, ["column_no", "shape"], row_count="count(*)", example="min(value)"
    )
    # Safe to broadcast: the lookup has one row per column.
    profile_df = pattern_counts_df.join(broadcast(cells.names()), "column_no")
    return profile_df.select(
        "table_name", "column_name", "shape", "row_count", "example"
    )


def profile_table(
    spark: SparkSession, data_dir: str, table_name: str = "lineitem"
) -> DataFrame:
    """Profile a Parquet table in ``data_dir`` without a predefined schema."""
    return profile_parquet(spark, parquet_path(data_dir, table_name))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each source column, to detect hot keys and placeholder values."""
    return get_top_values(select_source_data(DataFolder(spark, data_dir)))


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of each text column, to detect mixed timestamp formats and unhashed PII."""
    return profile_value_formats(unpivot_text_columns(DataFolder(spark, data_dir)))

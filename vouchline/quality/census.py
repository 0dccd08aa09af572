"""Size, grain and key skew statistics for each source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from vouchline.functions.literals import create_literal_df
from vouchline.functions.text import null_if_missing
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import union_all
from vouchline.sources.catalog import DataFolder, Tables


def summarise_source_tables(tables: Tables) -> DataFrame:
    """Return one row per raw table, including empty tables. Counts are aggregated by row, then key, then table."""
    combined_df = union_all(
        raw_df.select(
            lit(index).alias("table_no"),
            null_if_missing(expr(f"string({table.key})")).alias("key"),
            expr(
                f"array({', '.join(f'string({name})' for name in table.columns)}) AS cells"
            ),
        )
        for index, (table, raw_df) in enumerate(tables.items())
    )
    row_counts_df = aggregate(
        combined_df, ["table_no", "key", "cells"], copies="count(*)"
    )
    key_counts_df = aggregate(
        row_counts_df, ["table_no", "key"], copies="sum(copies)", versions="count(*)"
    )
    table_stats_df = aggregate(
        key_counts_df,
        ["table_no"],
        row_count="sum(copies)",
        distinct_rows="sum(versions)",
        missing_keys="sum(if(key IS NULL, copies, 0))",
        distinct_keys="count(key)",
        max_rows_per_key="max(if(key IS NULL, 0, copies))",
    )
    metadata_rows = [
        (index, table.name, table.key) for index, table in enumerate(tables)
    ]
    metadata_df = create_literal_df(
        combined_df.sparkSession,
        metadata_rows,
        "table_no int, table_name string, key_column string",
    )
    return (
        metadata_df.join(table_stats_df, "table_no", "left").drop("table_no").fillna(0)
    )


def source_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's total and distinct rows, missing and distinct keys, and maximum rows per key."""
    return summarise_source_tables(DataFolder(spark, data_dir))

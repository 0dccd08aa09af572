"""Profiling jobs that write one CSV of column statistics for the available sources or for arbitrary tables."""

import logging
from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchline.profiling.columns import (
    FILE_ORDER_COLUMN,
    NULL_PLACEHOLDER,
    profile_tables,
)
from vouchline.profiling.types import cast_to_inferred_types
from vouchline.session import run_concurrently
from vouchline.sources.catalog import (
    ensure_csv_folder,
    parquet_path,
    read_source,
    normalise_nulls,
)
from vouchline.sources.csv_files import read_csv, write_csv
from vouchline.sources.folders import join_path, exists
from vouchline.sources.schemas import (
    ROW_POSITION,
    SOURCE_TABLES,
    ColumnKind,
    SourceTable,
)
from vouchline.sources.scratch import checkpoint, create_scratch_folder

log = logging.getLogger(__name__)

PROFILE_NAME = "source_profile.csv"
TABLE_PROFILE_NAME = "table_profile.csv"


def read_available_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the sources in a folder with their file order, keyed by table name. Missing sources are logged.

    Declared text columns remain strings. A declared integer column remains a string only if it contains a
    non-integer value. The types of undeclared CSV columns are inferred.
    """

    def read_if_exists(table: SourceTable) -> DataFrame | None:
        path = join_path(data_dir, table.file_name)
        if exists(spark, parquet_path(data_dir, table.name)):
            df = normalise_nulls(read_source(spark, data_dir, table))
        elif exists(spark, path):
            df = read_csv(spark, path, FILE_ORDER_COLUMN)
            undeclared_columns = [
                name
                for name in df.columns
                if name not in (*table.columns, FILE_ORDER_COLUMN)
            ]
            integer_columns = [
                name
                for name in table.columns_of(ColumnKind.INTEGER)
                if name in df.columns
            ]
            df = cast_to_inferred_types(
                normalise_nulls(df), undeclared_columns, integer_columns
            )
        else:
            log.warning("Skipping %s. Source file not found: %s", table.name, path)
            return None
        if (table.order_column, "bigint") in df.dtypes:
            df = df.withColumn(FILE_ORDER_COLUMN, col(table.order_column))
        return df.drop(ROW_POSITION)

    dfs = run_concurrently(spark, read_if_exists, SOURCE_TABLES)
    return {
        table.name: df
        for table, df in zip(SOURCE_TABLES, dfs, strict=True)
        if df is not None
    }


def read_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``*.parquet`` path as is, or any other path as CSV with inferred types and a file order column."""
    if PurePosixPath(path).suffix == ".parquet":
        return spark.read.parquet(path)
    df = normalise_nulls(read_csv(spark, path, FILE_ORDER_COLUMN))
    return cast_to_inferred_types(
        df, [name for name in df.columns if name != FILE_ORDER_COLUMN]
    )


def _write_column_profile(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    profile_df = checkpoint(
        profile_tables(tables, keep=checkpoint).fillna(
            NULL_PLACEHOLDER, ["min_value", "max_value"]
        )
    )
    write_csv(profile_df, path)
    return profile_df


def write_profile(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame | None:
    """Write a CSV profile of a folder's raw sources and return it. If there are none, write nothing and return None."""
    tables = read_available_sources(spark, data_dir)
    if not tables:
        log.warning("No source file found in %s; no profile is written", data_dir)
        return None
    return _write_column_profile(tables, join_path(output_dir, PROFILE_NAME))


def write_table_profile(
    spark: SparkSession, tables: Sequence[str], output_dir: str
) -> DataFrame:
    """Write a CSV profile of CSV or Parquet tables and return it. Each table is named after its file or folder."""
    table_names = [PurePosixPath(path).stem for path in tables]
    if len(set(table_names)) < len(table_names):
        raise ValueError(
            f"The tables need different names, but have {', '.join(table_names)}"
        )
    dfs = run_concurrently(spark, lambda path: read_any_table(spark, path), tables)
    return _write_column_profile(
        dict(zip(table_names, dfs, strict=True)),
        join_path(output_dir, TABLE_PROFILE_NAME),
    )


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job on CSV and return null, distinct, range and sample statistics per source column."""
    profile_df = write_profile(
        spark,
        ensure_csv_folder(spark, data_dir),
        create_scratch_folder(spark, "profile"),
    )
    if profile_df is None:
        raise FileNotFoundError(f"No source file found in {data_dir}")
    return profile_df

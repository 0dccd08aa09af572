"""Catalog of the raw tables in a data folder, each stored as ``<table>.parquet`` or as a CSV export."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from vouchline.functions.literals import quote_identifier
from vouchline.functions.text import null_if_missing
from vouchline.session import run_concurrently
from vouchline.sources.csv_files import (
    conform_to_schema,
    read_csv,
    cast_integer_columns,
    write_csv,
)
from vouchline.sources.folders import join_path, exists
from vouchline.sources.schemas import SOURCE_TABLES, SourceTable
from vouchline.sources.scratch import create_scratch_folder

Tables = Mapping[SourceTable, DataFrame]


class DataFolder(Tables):
    """Mapping of a folder's raw source tables. Tables load lazily, so a job requires only the ones it uses."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Sequence[SourceTable] = SOURCE_TABLES,
    ):
        self._spark = spark
        self._path = path
        self._sources = sources
        self._opened: dict[SourceTable, DataFrame] = {}

    def __getitem__(self, table: SourceTable) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_source(self._spark, self._path, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[SourceTable]:
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)


def parquet_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in a data folder."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read a raw source from Parquet if present, otherwise from its CSV export as strings, recording file order."""
    path = parquet_path(data_dir, table.name)
    if exists(spark, path):
        return spark.read.schema(table.schema).parquet(path)
    # History tables without ids fall back to line position, but a lookup table's id is its key and cannot be generated.
    order_column = None if table.order_column == table.key else table.order_column
    return read_csv(spark, join_path(data_dir, table.file_name), order_column)


def read_source(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read a raw source and conform it to its declared schema. A missing file raises an error with its path."""
    stored_df = read_as_stored(spark, data_dir, table)
    return conform_to_schema(
        cast_integer_columns(stored_df, join_path(data_dir, table.file_name), table),
        table,
    )


def read_sources(spark: SparkSession, data_dir: str) -> Tables:
    """Open all seven raw sources concurrently, failing fast if any is missing."""
    dfs = run_concurrently(
        spark, lambda table: read_source(spark, data_dir, table), SOURCE_TABLES
    )
    return dict(zip(SOURCE_TABLES, dfs, strict=True))


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follow-up extracts of the referral table, one row per received CSV file."""
    schema = "file_id bigint, file_name string, content string"
    return spark.read.schema(schema).parquet(parquet_path(data_dir, "referral_files"))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual fraud review outcomes, one row per reviewed referral."""
    schema = "referral_id string, reviewed_at timestamp, is_fraud boolean"
    return spark.read.schema(schema).parquet(parquet_path(data_dir, "referral_reviews"))


def export_csv_sources(
    spark: SparkSession, data_dir: str, output_dir: str, compression: str | None = None
) -> None:
    """Export the sources present in a data folder to CSV with values unchanged. Never overwrites existing files."""

    def export_table(table: SourceTable) -> None:
        output_path = join_path(output_dir, table.file_name)
        csv_path = join_path(data_dir, table.file_name)
        if exists(spark, parquet_path(data_dir, table.name)):
            write_csv(
                read_as_stored(spark, data_dir, table),
                output_path,
                "errorifexists",
                compression,
            )
        elif exists(spark, csv_path):
            write_csv(
                read_csv(spark, csv_path), output_path, "errorifexists", compression
            )

    run_concurrently(spark, export_table, SOURCE_TABLES)


def ensure_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Return a folder of CSV sources: ``data_dir`` itself, or a compressed scratch export if it contains Parquet."""
    if not any(
        exists(spark, parquet_path(data_dir, table.name)) for table in SOURCE_TABLES
    ):
        return data_dir
    csv_dir = create_scratch_folder(spark, "csv")
    export_csv_sources(spark, data_dir, csv_dir, "gzip")
    return csv_dir


def normalise_nulls(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column, leaving other values unchanged."""
    return raw_df.withColumns(
        {
            name: _normalise_null_column(name)
            for name, data_type in raw_df.dtypes
            if data_type == "string"
        }
    )


@cache
def _normalise_null_column(name: str) -> Column:
    return null_if_missing(quote_identifier(name))

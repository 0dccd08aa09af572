"""Quarantine non-empty source cells that fail to parse and would be silently lost during cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from vouchline.functions.text import first_number, null_if_missing
from vouchline.functions.zones import usable_zone
from vouchline.operators.joins import union_all
from vouchline.plans.cleaning import cleaned_column
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REWARDS, ColumnKind, SourceTable
from vouchline.sources.scratch import create_scratch_folder, write_parquet

QUARANTINE_NAME = "unreadable_cells.parquet"


def _build_parse_checks(table: SourceTable) -> list[tuple[str, str, Column]]:
    """Return (column name, problem code, parsed value) for each column to parse. The value is null on failure."""
    return [
        *(
            (name, "bad_time", cleaned_column(name, ColumnKind.TIME))
            for name in table.columns_of(ColumnKind.TIME)
        ),
        *(
            (name, "bad_flag", cleaned_column(name, ColumnKind.FLAG))
            for name in table.columns_of(ColumnKind.FLAG)
        ),
        *(
            (name, "bad_zone", usable_zone(cleaned_column(name, ColumnKind.ZONE)))
            for name in table.columns_of(ColumnKind.ZONE)
        ),
        *(
            [("reward_value", "no_number", first_number("reward_value"))]
            if table is REWARDS
            else []
        ),
    ]


def _find_unparseable_in_table(table: SourceTable, raw_df: DataFrame) -> DataFrame:
    cell_structs = [
        struct(
            lit(name).alias("column_name"),
            when(parsed_value.isNull(), col(name)).alias("raw_value"),
            lit(problem).alias("problem"),
        )
        for name, problem, parsed_value in _build_parse_checks(table)
    ]
    row_key = expr(f"string({table.row_id}) AS row_key")
    return raw_df.select(
        lit(table.name).alias("table_name"), row_key, inline(array(*cell_structs))
    )


def find_unparseable_cells(tables: Tables) -> DataFrame:
    """Return the distinct unparseable timestamp, boolean, time zone and reward cells, with their raw values."""
    cells_df = union_all(
        _find_unparseable_in_table(table, raw_df) for table, raw_df in tables.items()
    )
    return cells_df.where(null_if_missing("raw_value").isNotNull()).distinct()


def write_quarantine(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the unparseable cells in ``data_dir``, and return the written table."""
    return write_parquet(
        find_unparseable_cells(DataFolder(spark, data_dir)),
        join_path(output_dir, QUARANTINE_NAME),
    )


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source cell that cleaning would lose, with the reason, so the data owner can fix it."""
    return write_quarantine(spark, data_dir, create_scratch_folder(spark, "quarantine"))

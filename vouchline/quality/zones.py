"""Impute missing and invalid time zones, which otherwise leave report timestamps empty and invalidate rewards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from vouchline.functions.zones import usable_zone
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.plans.cleaning import cleaned_column
from vouchline.session import run_concurrently
from vouchline.sources.catalog import DataFolder, Tables, parquet_path
from vouchline.sources.folders import as_uri
from vouchline.sources.schemas import (
    LEADS,
    MEMBERS,
    TRANSACTIONS,
    ColumnKind,
    SourceTable,
)
from vouchline.sources.scratch import materialize, create_scratch_folder, write_parquet

# The (club column, time zone column) pair of each table that has both.
CLUB_TIMEZONE_COLUMNS = {
    MEMBERS: ("homeclub", "timezone_homeclub"),
    LEADS: ("preferred_location", "timezone_location"),
    TRANSACTIONS: ("transaction_location", "timezone_transaction"),
}


def _clean_club_timezone_columns(table: SourceTable) -> dict[str, Column]:
    club_column, timezone_column = CLUB_TIMEZONE_COLUMNS[table]
    return {
        "club": cleaned_column(club_column, ColumnKind.CODE),
        "old_zone": cleaned_column(timezone_column, ColumnKind.ZONE),
    }


def extract_club_timezones(tables: Tables) -> DataFrame:
    """Return distinct ``table_name``, ``row_key``, ``club`` and ``old_zone`` rows with an ``is_usable`` flag."""
    timezones_df = union_all(
        tables[table]
        .withColumns(_clean_club_timezone_columns(table))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.row_id}) AS row_key",
            "club",
            "old_zone",
        )
        for table in CLUB_TIMEZONE_COLUMNS
    )
    return timezones_df.distinct().withColumn(
        "is_usable", usable_zone("old_zone").isNotNull()
    )


def find_majority_timezones(timezones_df: DataFrame) -> DataFrame:
    """Return each ``club``'s ``new_zone`` and its ``support``, if one time zone has over half of its valid rows."""
    counts_df = aggregate(
        timezones_df.where("is_usable AND club IS NOT NULL"),
        ["club", "old_zone"],
        votes="count(*)",
    )
    most_frequent_df = aggregate(
        counts_df,
        ["club"],
        new_zone="max_by(old_zone, votes)",
        most="max(votes)",
        total="sum(votes)",
    )
    return most_frequent_df.where("2 * most > total").selectExpr(
        "club", "new_zone", "most / total AS support"
    )


def impute_timezones(
    raw_df: DataFrame, table: SourceTable, majority_df: DataFrame
) -> DataFrame:
    """Replace each missing or invalid time zone in a raw table with the club's majority time zone, if it has one."""
    _, timezone_column = CLUB_TIMEZONE_COLUMNS[table]
    imputed = coalesce(
        when(usable_zone("old_zone").isNull(), col("new_zone")), timezone_column
    )
    return (
        salted_lookup_join(
            raw_df.withColumns(_clean_club_timezone_columns(table)), majority_df, "club"
        )
        .withColumn(timezone_column, imputed)
        .select(raw_df.columns)
    )


def write_repaired_sources(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write repaired copies of the three tables in the data folder layout, and return the rows that needed repair."""
    if as_uri(spark, data_dir) == as_uri(spark, output_dir):
        raise ValueError(
            "The repaired tables need a folder of their own, as they would replace the sources"
        )
    tables = DataFolder(spark, data_dir)
    timezones_df = materialize(extract_club_timezones(tables))
    majority_df = materialize(find_majority_timezones(timezones_df))

    def write_table(table: SourceTable) -> None:
        write_parquet(
            impute_timezones(tables[table], table, majority_df),
            parquet_path(output_dir, table.name),
        )

    run_concurrently(spark, write_table, CLUB_TIMEZONE_COLUMNS)
    return salted_lookup_join(
        timezones_df.where("NOT is_usable").drop("is_usable"), majority_df, "club"
    )


def repair_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row without a valid time zone, along with the club's majority time zone imputed for it."""
    return write_repaired_sources(
        spark, data_dir, create_scratch_folder(spark, "repaired")
    )

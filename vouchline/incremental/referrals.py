"""Incremental updates to the referral table from follow-up extracts."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vouchline.operators.collapse import max_row_per_key
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.extracts import parse_accepted_referrals
from vouchline.sources.catalog import read_extract_files
from vouchline.sources.extracts import split_records
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRAL_FIELDS
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)
from vouchline.sources.stored import UpsertTable

BACKLOG_BATCHES = 2


def get_referral_table(spark: SparkSession, store_dir: str) -> UpsertTable:
    """Return the table that stores each referral's latest version with its source file and line number."""
    return UpsertTable(spark, join_path(store_dir, "referrals"), ["referral_id"])


def newest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per referral, breaking ties by highest file ID, then highest line number.

    Taking the maximum makes merges idempotent and independent of batch order.
    """
    return max_row_per_key(
        versions, ["referral_id"], ["updated_at", "file_id", "line_no"]
    )


def get_merged_files_table(table: UpsertTable) -> UpsertTable:
    """Return the table that tracks the ``file_id`` of every extract merged into a referral table."""
    return UpsertTable(table.spark, join_path(table.path, "merged_files"), ["file_id"])


def merge_new_files(
    table: UpsertTable, files_df: DataFrame, num_batches: int = BACKLOG_BATCHES
) -> None:
    """Merge all unprocessed extracts, including late arrivals, in up to ``num_batches`` ranges of ``file_id``.

    If a run fails after a merge but before recording its files, the next run repeats the merge, which is idempotent.
    """
    merged_files_table = get_merged_files_table(table)
    new_ids_df = files_df.select("file_id")
    if merged_files_table.next_batch_no() > 0:
        new_ids_df = materialize(
            new_ids_df.join(merged_files_table.read(), "file_id", "left_anti")
        )
        files_df = files_df.join(new_ids_df, "file_id", "left_semi")
    min_id, max_id = new_ids_df.agg(F.min("file_id"), F.max("file_id")).first()
    bounds = {
        min_id + (max_id + 1 - min_id) * index // num_batches
        for index in range(num_batches + 1)
        if min_id is not None
    }
    for start, end in pairwise(sorted(bounds)):
        in_batch = col("file_id").between(start, end - 1)
        table.merge(
            parse_accepted_referrals(split_records(files_df.where(in_batch))),
            newest_versions,
        )
        merged_files_table.upsert(
            new_ids_df.where(in_batch), merged_files_table.next_batch_no()
        )
    release_materialized(new_ids_df)


def initialize_referral_table(table: UpsertTable, referrals_df: DataFrame) -> None:
    """Seed a new table with cleaned referrals, which have no source extract. No-op if already initialized."""
    if table.next_batch_no() == 0:
        table.upsert(
            referrals_df.selectExpr(
                *REFERRAL_FIELDS, "bigint(NULL) AS file_id", "bigint(NULL) AS line_no"
            ),
            0,
        )


def update_referrals(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Merge new extracts from ``data_dir`` into the referral table and return its rows."""
    table = get_referral_table(spark, store_dir)
    initialize_referral_table(table, clean_referrals(spark, data_dir))
    merge_new_files(table, read_extract_files(spark, data_dir))
    return table.read().select(*REFERRAL_FIELDS, "file_id", "line_no")


def upsert_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all follow-up extracts into a new scratch table and return each referral's latest version."""
    return update_referrals(
        spark, data_dir, create_scratch_folder(spark, "store")
    ).drop("line_no")

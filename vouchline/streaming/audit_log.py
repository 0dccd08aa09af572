"""Streaming ingestion and compaction of the audit log."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.times import to_utc_date
from vouchline.plans.cleaning import clean_table
from vouchline.plans.history import collapse_logs
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRAL_LOGS
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.stored import BatchTable, UpsertTable
from vouchline.streaming.job import StreamJob, count_row_occurrences
from vouchline.streaming.replay import replay


class LogIngest(StreamJob):
    """Cleans audit entries and appends each exactly once, regardless of duplicate or late delivery."""

    sources = (REFERRAL_LOGS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._entries = BatchTable(spark, join_path(folder, "entries"))

    def changes(self, streams: Tables) -> DataFrame:
        return count_row_occurrences(clean_table(streams[REFERRAL_LOGS], REFERRAL_LOGS))

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        new_entries_df = batch_df.where("is_new").select(
            *REFERRAL_LOGS.columns, to_utc_date("created_at").alias("log_date")
        )
        self._entries.write(new_entries_df, batch_no)

    def result(self) -> DataFrame:
        return self._entries.read()


class LogCollapse(StreamJob):
    """Maintains one compacted audit state per referral. A late row updates only the columns it ranks first for."""

    sources = (REFERRAL_LOGS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = UpsertTable(
            spark, join_path(folder, "states"), ["user_referral_id"]
        )

    def changes(self, streams: Tables) -> DataFrame:
        return collapse_logs(clean_table(streams[REFERRAL_LOGS], REFERRAL_LOGS))

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._states.upsert(batch_df, batch_no)

    def result(self) -> DataFrame:
        return self._states.read()


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit log in ``data_dir`` and return its cleaned, deduplicated entries."""
    return replay(
        LogIngest(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )


def stream_collapse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit log in ``data_dir`` and return the compacted audit state of each referral."""
    return replay(
        LogCollapse(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )

"""Base class and helpers for streaming jobs with a file source, a checkpoint and a persisted result."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from vouchline.operators.collapse import aggregate
from vouchline.session import is_local, temporary_defaults
from vouchline.sources.catalog import Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import SourceTable

MAX_BATCH_BYTES = 256 * 2**30

# Without watermarks, state outgrows the heap. With changelog checkpointing, a commit writes only the batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Reads raw Parquet files as they arrive in ``<input_dir>/<table name>/`` and maintains a result in ``folder``.

    Spark retries an interrupted micro-batch with the same batch number. Batch writes are idempotent, so a job can
    be stopped and restarted at any point.
    """

    sources: Sequence[SourceTable]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, streams: Tables) -> DataFrame:
        """Build the streaming query over the raw sources."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch of the query's output to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval`` (e.g. ``5 minutes``) or, if unset, stop once caught up."""
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
        streams = {
            table: self.spark.readStream.schema(table.schema)
            .options(**options)
            .parquet(join_path(input_dir, table.name))
            for table in self.sources
        }
        writer = (
            self.changes(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with temporary_defaults(self.spark, settings):
            return writer.start()


def count_row_occurrences(stream_df: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row of a batch with its running count (``copies``) and an ``is_new`` flag.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation pre-aggregates them
    before the shuffle. On a stream, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return aggregate(
        timestamped_df,
        stream_df.columns,
        copies="count(*)",
        is_new="min(batch_time) = max(batch_time)",
    )

"""Backfill a streaming job from stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from vouchline.sources.catalog import Tables
from vouchline.sources.folders import join_path, exists, make_folder, move
from vouchline.sources.scratch import create_scratch_folder
from vouchline.streaming.job import StreamJob

REPLAY_BATCH_COUNT = 3


def split_into_batches(df: DataFrame, batch_count: int) -> list[str]:
    """Randomly split ``df`` into ``batch_count`` scratch Parquet folders in a single pass and return their paths."""
    spark = df.sparkSession
    staging_dir = join_path(create_scratch_folder(spark, "deliveries"), "rows")
    df.withColumn("delivery", floor(rand(seed=0) * batch_count)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    folders = [
        join_path(staging_dir, f"delivery={batch_no}")
        for batch_no in range(batch_count)
    ]
    for folder in folders:
        if not exists(spark, folder):
            df.limit(0).write.parquet(folder)
    return folders


def replay(
    job: StreamJob, tables: Tables, batch_count: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Replay full raw tables through a new job in ``batch_count`` batches and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as a scheduled job would.
    """
    input_dir = create_scratch_folder(job.spark, "inbox")
    staged_folders = {
        table: split_into_batches(tables[table], batch_count) for table in job.sources
    }
    for batch_no in range(batch_count):
        for table, folders in staged_folders.items():
            make_folder(job.spark, join_path(input_dir, table.name))
            move(
                job.spark,
                folders[batch_no],
                join_path(input_dir, table.name, f"delivery-{batch_no}"),
            )
        job.start(input_dir).awaitTermination()
    return job.result()

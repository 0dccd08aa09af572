"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vouchline.session import is_local
from vouchline.sources.folders import join_path, make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by :func:`materialize` to the callback that deletes its folder.
_CLEANUP_CALLBACKS = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unconfigured."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if root_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root_dir = _make_scratch_path(tempfile.gettempdir(), "session")
        make_temporary_folder(spark, root_dir)
    if current_dir is None or urlparse(root_dir).path.rstrip("/") not in current_dir:
        context.setCheckpointDir(root_dir)
    return root_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint root and return its path. It is deleted on application exit."""
    path = _make_scratch_path(get_checkpoint_root(spark), purpose)
    make_temporary_folder(spark, path)
    return path


def _make_scratch_path(parent: str, purpose: str) -> str:
    return join_path(parent, f"vouchline-{purpose}-{uuid.uuid4().hex}")


def write_parquet(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as Parquet and return a DataFrame that reads the written files."""
    frame.write.parquet(path, mode="overwrite", compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back, truncating its lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    Size estimates would otherwise multiply with every self-join in an iterative job.
    """
    folder = _make_scratch_path(get_checkpoint_root(frame.sparkSession), "step")
    cleanup = make_temporary_folder(frame.sparkSession, folder)
    materialized_df = write_parquet(frame, join_path(folder, "rows"), compression)
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous state it was derived from."""
    materialized_df = materialize(next_df)
    release_materialized(previous_df)
    return materialized_df


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, preserving its partitioning and ordering."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def computed_once(frames: Sequence[DataFrame]) -> Iterator[None]:
    """Persist the DataFrames for the duration of a ``with`` block so that each is computed only once.

    Like shuffle files, the data is stored on executor-local disk and recomputed if an executor is lost. Unlike a
    scratch table, it retains its partitioning. DataFrames that the caller has already cached are left unchanged.
    """
    persisted = [
        frame.persist(StorageLevel.DISK_ONLY)
        for frame in frames
        if frame.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for frame in persisted:
            frame.unpersist()

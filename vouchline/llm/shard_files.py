"""Commit protocol for writing a table as ordered custom-format files, tolerating failed and retried tasks.

1. Rows are range-partitioned into shards. Boundaries depend only on the data, so reruns are byte-identical.
2. Each task attempt writes its files under unique hidden names and returns a list of them.
3. Spark materializes that list, keeping one attempt per task. Only the listed files are renamed.
4. The manifest is written last. A folder without one is incomplete, and readers use only the files it lists.

Executors access the folder through ``pyarrow.fs``, which supports local paths, HDFS, S3 and GCS.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from vouchline.llm.frames import compute_num_parts, stage
from vouchline.llm.tasks import arrow_schema, ship_package
from vouchline.operators.slicing import Position, find_slice_index
from vouchline.sources.folders import as_uri, join_path, list_names, make_folder

MANIFEST_FILE = "manifest.parquet"
MANIFEST_BASE_SCHEMA = "name string, n_bytes bigint, sha256 string"

# Small tables get up to SMALL_SHARD_COUNT shards. Large ones get shards of SHARD_BYTES, or larger once at MAX_SHARDS.
MIN_SHARD_BYTES = 2 << 20
SHARD_BYTES = 128 << 20
SMALL_SHARD_COUNT = 24
MAX_SHARDS = 1 << 16

_SAMPLES_PER_SHARD = 16
_BUFFER_BYTES = 1 << 20


def compute_shard_boundaries(
    sizes_df: DataFrame, keys: Sequence[str]
) -> list[Position]:
    """Compute range boundaries on the non-null integer ``keys`` that give shards of similar total ``size``.

    Rows are sampled by key hash with probability proportional to their size, targeting 16 samples per shard.
    """
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    num_shards = min(
        max(
            compute_num_parts(total_bytes, SHARD_BYTES),
            min(compute_num_parts(total_bytes, MIN_SHARD_BYTES), SMALL_SHARD_COUNT),
        ),
        MAX_SHARDS,
    )
    if num_shards == 1:
        return []
    bytes_per_sample = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
    sampled_df = (
        sizes_df.where(pmod(xxhash64(*keys), bytes_per_sample) < col("size"))
        .select(*keys)
        .distinct()
    )
    samples = sorted(map(tuple, sampled_df.collect()))
    return sorted(
        {
            samples[len(samples) * shard // num_shards]
            for shard in range(1, num_shards)
            if samples
        }
    )


def repartition_by_shard(
    frame: DataFrame, keys: Sequence[str], boundaries: Sequence[Position]
) -> DataFrame:
    """Add a ``shard`` column and repartition to one partition per shard."""
    return frame.withColumn(
        "shard", find_slice_index(keys, boundaries)
    ).repartitionById(len(boundaries) + 1, "shard")


class StagedFile:
    """A file that one task attempt writes under a temporary name."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self.size = 0
        self._staged_name = f".{name}.{uuid.uuid4().hex}.tmp"
        self._digest = hashlib.sha256()
        file_system, path = FileSystem.from_uri(join_path(folder, self._staged_name))
        self._stream = file_system.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        )

    def write(self, data: bytes) -> None:
        """Append to the file."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def close(self, **extra_fields: int) -> dict:
        """Close the file and return its manifest entry."""
        self._stream.close()
        entry = {
            "name": self.name,
            "n_bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }
        return entry | extra_fields | {"staged_name": self._staged_name}


def write_files(
    df: DataFrame,
    path: str,
    write_fn: Callable[[str, Iterable[pa.RecordBatch]], Iterator[dict]],
    extra_schema: str,
) -> DataFrame:
    """Run ``write_fn`` on each partition, commit the staged files that it yields, and return the manifest.

    ``extra_schema`` is the DDL for additional manifest columns. ``path`` must be new or empty, as existing files
    are never overwritten.
    """
    spark = df.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, path)
    ship_package(spark)
    folder = as_uri(spark, path)
    schema = f"{MANIFEST_BASE_SCHEMA}, {extra_schema}, staged_name string"
    batch_schema = arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(list(write_fn(folder, batches)), batch_schema)

    committed_df = stage(df.mapInArrow(write_partition, schema)).mapInArrow(
        partial(_commit_staged_files, folder), schema
    )
    committed_df.drop("staged_name").write.parquet(join_path(path, MANIFEST_FILE))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's manifest, which has one row per committed file."""
    return spark.read.parquet(join_path(path, MANIFEST_FILE))


def repartition_manifest(files: DataFrame) -> DataFrame:
    """Repartition the manifest based on the listed files' size, as Spark would otherwise use the manifest's own."""
    num_files, total_bytes = files.agg(count("*"), F.sum("n_bytes")).first()
    num_partitions = max(
        compute_num_parts(total_bytes or 0, SHARD_BYTES),
        2 * files.sparkSession.sparkContext.defaultParallelism,
    )
    return files.repartition(max(min(num_partitions, num_files), 1))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a committed file for random-access reads within a task."""
    file_system, path = FileSystem.from_uri(join_path(folder, name))
    return file_system.open_input_file(path)


def _commit_staged_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename staged files to their final names. Idempotent: a retry skips files that are already renamed."""
    file_system, path = FileSystem.from_uri(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            if (
                file_system.get_file_info(join_path(path, entry["name"])).type
                == FileType.NotFound
            ):
                file_system.move(
                    join_path(path, entry["staged_name"]),
                    join_path(path, entry["name"]),
                )
        yield batch

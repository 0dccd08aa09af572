"""Helpers for running vectorised Python functions over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchline.sources.folders import as_uri, join_path, write_new_file
from vouchline.sources.scratch import create_scratch_folder

# Intermediate arrays use roughly 30x the memory of the input text.
SLICE_BYTES = 2 << 20
# Larger batches would just be buffered in both the JVM and the Python worker until they are sliced.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED_CONTEXTS = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = as_uri(spark, create_scratch_folder(spark, "code"))
    uri = join_path(folder, f"{folder.rpartition('/')[2]}.zip")
    write_new_file(spark, uri, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists, using the column order and types of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices that exceed :data:`SLICE_BYTES` by at most one row.

    A row's size is the length of its ``size_column`` value, or the value itself for an integer column.
    """
    for batch in batches:
        sizes = batch[size_column]
        if not pa.types.is_integer(sizes.type):
            sizes = (
                pc.list_value_length(sizes)
                if pa.types.is_list(sizes.type)
                else pc.binary_length(sizes)
            )
        sizes = sizes.fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of rows and return its output as a DataFrame with the given ``schema``."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            yield to_record_batch(func(batch), output_schema)

    return df.mapInArrow(process_batches, schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    drop: Sequence[str] = (),
    sized_by: str = "text",
) -> DataFrame:
    """Add or replace the columns that ``func`` computes for each slice of rows, omitting input columns in ``drop``."""
    ship_package(df.sparkSession)
    added_schema = arrow_schema(added_ddl)
    passthrough_cols = [
        name for name in df.columns if name not in (*drop, *added_schema.names)
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            columns = (
                batch.select(passthrough_cols).columns
                + to_record_batch(func(batch), added_schema).columns
            )
            yield pa.RecordBatch.from_arrays(
                columns, passthrough_cols + added_schema.names
            )

    return df.mapInArrow(
        process_batches,
        StructType(
            [
                *(df.schema[name] for name in passthrough_cols),
                *StructType.fromDDL(added_ddl),
            ]
        ),
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over ``data``, with values delimited by consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets. This is the inverse of :func:`to_binary_array`."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

"""Shuffle large numbers of small records by packing them into one row per shard and batch.

With one row per record, the row overhead would be several times the record size. Instead, each field is a binary
column holding the concatenated values of all records in the row.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vouchline.llm.tasks import (
    Columns,
    arrow_schema,
    to_binary_array,
    flatten_binary,
    ship_package,
    to_record_batch,
)

# Packed values never repeat and are never filtered on, so dictionary encoding and column statistics are wasted work.
PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def build_packed_schema(*fields: str) -> str:
    """Return the DDL schema for packed rows with the given fields."""
    return ", ".join(["shard int", *(f"{name} binary" for name in fields)])


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard. All bits are mixed, so hashes with bits in common still spread evenly."""
    return (
        (keys * np.uint64(0x9E3779B97F4A7C15) >> 32) * np.uint64(num_shards) >> 32
    ).astype(np.min_scalar_type(num_shards))


def pack(shard_ids: np.ndarray, fields: Mapping[str, np.ndarray]) -> Columns:
    """Pack records into one row per non-empty shard, preserving record order within each row."""
    sort_indices = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[sort_indices])
    columns = {"shard": shard_ids[sort_indices[starts]].astype(np.int32)}
    for name, values in fields.items():
        bytes_per_record = values.itemsize * int(np.prod(values.shape[1:]))
        data = values.take(sort_indices, axis=0).ravel().view(np.uint8)
        columns[name] = to_binary_array(
            data, bytes_per_record * np.append(starts, len(sort_indices))
        )
    return columns


def pack_shard(rows: pa.Table, fields: Mapping[str, np.ndarray]) -> Columns:
    """Pack records into a single row in the same shard as ``rows``, which needs no sorting."""
    data = {name: values.ravel().view(np.uint8) for name, values in fields.items()}
    columns = {
        name: to_binary_array(values, np.array([0, len(values)]))
        for name, values in data.items()
    }
    return {"shard": [rows["shard"][0].as_py()]} | columns


def unpack_field(rows: pa.Table | pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    """Unpack one field of all records in ``rows`` into a flat array."""
    return flatten_binary(rows[name])[0].view(dtype)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return each 64-bit hash's index in ``known_keys``, or -1. A hash table on the low bits resolves most keys."""
    if not len(known_keys):
        return np.full(len(keys), -1)
    hash_table = np.zeros(2 << len(known_keys).bit_length(), np.int32)
    slots = known_keys.view(np.int64) & (len(hash_table) - 1)
    known_indices = np.arange(len(known_keys), dtype=np.int32)
    hash_table[slots] = known_indices
    hash_table[slots[hash_table.take(slots) != known_indices]] = -1
    indices = hash_table.take(keys.view(np.int64) & (len(hash_table) - 1))
    collisions = np.flatnonzero(hash_table.take(slots) < 0)
    unresolved = np.flatnonzero(indices < 0)
    indices[unresolved] = collisions[
        pc.index_in(keys[unresolved], pa.array(known_keys[collisions]))
        .fill_null(0)
        .to_numpy()
    ]
    return np.where(known_keys.take(indices) == keys, indices, -1)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group's Arrow table to produce the output rows."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda rows: pa.table(to_record_batch(func(rows), output_schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames by ``keys`` and pass both sides to ``func``."""
    ship_package(left.sparkSession)
    output_schema = arrow_schema(schema)
    cogroups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogroups.applyInArrow(
        lambda left_rows, right_rows: pa.table(
            to_record_batch(func(left_rows, right_rows), output_schema)
        ),
        schema,
    )

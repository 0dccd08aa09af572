"""Parquet tables that incremental and streaming jobs update one numbered batch at a time.

Each batch is written to its own folder and is committed only once Spark writes the ``_SUCCESS`` marker. An
interrupted write therefore leaves the previous state readable, and retrying a batch overwrites the earlier attempt.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from vouchline.operators.joins import bloom_prefilter
from vouchline.sources.folders import join_path, exists, list_names, make_folder
from vouchline.sources.scratch import materialize, release_materialized

_BATCH_COLUMN = "batch_no"
_TOMBSTONE_COLUMN = "is_retired"

CombineFn = Callable[[DataFrame], DataFrame]


class BatchTable:
    """An append-only table that any Parquet reader can load as a table partitioned by ``batch_no``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order, optionally only those below ``before``."""
        partition_dirs = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        batch_nos = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        batch_nos = [
            batch_no for batch_no in batch_nos if before is None or batch_no < before
        ]
        # Batches are written sequentially, so only the latest can be incomplete.
        while batch_nos and not exists(
            self.spark, join_path(self._folder(batch_nos[-1]), "_SUCCESS")
        ):
            batch_nos.pop()
        return batch_nos

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads the written files."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(batch_no), mode="overwrite")
        self._schema = df.schema
        return self.read([batch_no])

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(self.batches() if batches is None else batches).drop(
            _BATCH_COLUMN
        )

    def read_numbered(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` partition column."""
        if not batches:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*map(self._folder, batches))

    def _folder(self, batch_no: int) -> str:
        return join_path(self.path, f"{_BATCH_COLUMN}={batch_no}")


class UpsertTable:
    """A merge-on-read table that supports batch upserts and has one current row per non-null key.

    Each batch writes only its changed rows, since updating hashed keys in place would rewrite every file of a large
    table. After ``max_changes`` change batches, the next batch compacts the table into a new snapshot. Folders older
    than the two latest snapshots are never read again and can be left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._max_changes = max_changes
        self._snapshots = BatchTable(spark, join_path(path, "snapshots"))
        self._changes = BatchTable(spark, join_path(path, "changes"))

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max(self._layers(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before batch ``before``."""
        return self._read(before, lambda layer_df: layer_df)

    def _read(
        self, before: int | None, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`read`, but restricted to the keys that pass ``key_filter``."""
        layers = self._layers(before)
        snapshot_df = key_filter(self._snapshots.read(layers[:1]))
        change_batches = layers[1:]
        if not change_batches:
            return snapshot_df
        changes_df = key_filter(self._changes.read_numbered(change_batches))
        if len(change_batches) > 1:
            # A key has at most one row per batch, so each window partition has at most ``max_changes`` rows.
            recency_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(_BATCH_COLUMN))
            )
            changes_df = changes_df.withColumn("_recency", recency_rank).where(
                "_recency = 1"
            )
        return self._replace(snapshot_df, changes_df.drop(_BATCH_COLUMN, "_recency"))

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert ``df``, replacing existing rows with matching keys. Keys must be unique within ``df``."""
        layers = self._layers(batch_no)
        if not layers:
            self._snapshots.write(df, batch_no)
            return
        changes_df = self._changes.write(df, batch_no)
        if len(layers) > self._max_changes:
            self._snapshots.write(
                self._replace(self.read(batch_no), changes_df), batch_no
            )

    def merge(self, df: DataFrame, combine: CombineFn) -> None:
        """Combine ``df`` with the existing rows that match its keys, and upsert the result.

        ``combine`` must reduce its input to one row per key, and must accept its own output as input.
        """
        batch_no = self.next_batch_no()
        if batch_no == 0:
            self.upsert(combine(df), batch_no)
            return
        df = materialize(combine(df))
        # Drop unaffected rows during the scan to avoid shuffling them, even if the batch is too large to broadcast.
        candidates_df = self._read(
            None, lambda layer_df: bloom_prefilter(layer_df, df, self.keys)
        )
        self.upsert(
            combine(df.unionByName(candidates_df.join(df, self.keys, "left_semi"))),
            batch_no,
        )
        release_materialized(df)

    def merge_deliveries(
        self, deliveries: Mapping[str, DataFrame], combine: CombineFn
    ) -> None:
        """Merge named deliveries in order, skipping those that an earlier run marked as merged.

        A failure between a merge and writing its marker repeats the merge, so ``combine`` must ignore duplicate rows.
        """
        merged_names = set(self.receipts())
        for name, df in deliveries.items():
            if name not in merged_names:
                self.merge(df, combine)
                make_folder(
                    self.spark, join_path(self.path, "receipts", quote(name, safe=""))
                )

    def receipts(self) -> list[str]:
        """Return the names of the deliveries merged so far."""
        return [
            unquote(name)
            for name in list_names(self.spark, join_path(self.path, "receipts"))
        ]

    def _layers(self, before: int | None = None) -> list[int]:
        """Return the batch numbers of the latest snapshot and all subsequent change batches."""
        snapshots = self._snapshots.batches(before)
        if not snapshots:
            return []
        return [
            snapshots[-1],
            *(
                batch_no
                for batch_no in self._changes.batches(before)
                if batch_no > snapshots[-1]
            ),
        ]

    def _replace(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            existing_df.join(updates_df, self.keys, "left_anti")
        )


class TimedTable:
    """A table that supports batch inserts and deletes, optimized for time-range reads.

    A delete writes a copy of the row as a tombstone, so filters apply equally to both and can be pushed down to the
    Parquet files, which are sorted by ``time``. Every ``fan_in``-th batch compacts the preceding ones into its own
    folder, and likewise for each power of ``fan_in``. Both rewrites per row and folders per read therefore grow
    logarithmically. Batches must be numbered consecutively from 0.
    """

    def __init__(self, spark: SparkSession, path: str, time: str, fan_in: int = 8):
        self._folders = BatchTable(spark, path)
        self._time = time
        self._fan_in = fan_in

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max(self._folders.batches(), default=-1) + 1

    def read(self, before: int, condition: Column | str = "true") -> DataFrame:
        """Read the rows that match ``condition`` and were live just before batch ``before``."""
        return self._remaining(
            self._folders.read(self._in_use(before)).where(condition), retired=False
        )

    def write(self, added: DataFrame, retired: DataFrame, batch_no: int) -> None:
        """Write one batch of inserts and deletes. Each ``retired`` row must exactly match a stored row."""
        df = added.withColumn(_TOMBSTONE_COLUMN, lit(False)).unionByName(
            retired.withColumn(_TOMBSTONE_COLUMN, lit(True))
        )
        if batches_to_compact := sorted(
            set(self._in_use(batch_no)) - set(self._in_use(batch_no + 1))
        ):
            df = df.unionByName(self._folders.read(batches_to_compact))
            live_df, tombstones_df = (
                self._remaining(df, flag).withColumn(_TOMBSTONE_COLUMN, lit(flag))
                for flag in (False, True)
            )
            df = live_df.union(tombstones_df).repartitionByRange(self._time)
        self._folders.write(df.sortWithinPartitions(self._time), batch_no)

    def _in_use(self, before: int) -> list[int]:
        """Return the batches whose folders, after compaction, cover all batches below ``before``."""
        batches, span = [], 1
        while before:
            while before % (span * self._fan_in) == 0:
                span *= self._fan_in
            batches.append(before - 1)
            before -= span
        return batches

    @staticmethod
    def _remaining(df: DataFrame, retired: bool) -> DataFrame:
        """Return the rows without a matching tombstone or, if ``retired``, the tombstones without a matching row."""
        selected_df, opposite_df = (
            df.where(col(_TOMBSTONE_COLUMN) == flag).drop(_TOMBSTONE_COLUMN)
            for flag in (retired, not retired)
        )
        return selected_df.exceptAll(opposite_df)

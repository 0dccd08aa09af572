"""Sample-based range partitioning into slices of similar size.

A row's position is a tuple of integer sort keys, and its slice index is the number of boundaries at or before that
position. The boundaries are literals in the query plan, so slice assignment is stable across passes and task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    count,
    expr,
    lit,
    try_element_at,
    when,
)

from vouchline.functions.literals import array_literal

MIN_SLICE_ROWS_KEY = "spark.vouchline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
_SAMPLES_PER_SLICE = 8
_MIN_SAMPLES = 512

Position = tuple[int, ...]


@dataclass(frozen=True)
class PositionSample:
    """Sorted ``positions`` sampled from ``row_count`` rows, with ``spacing`` samples per slice."""

    positions: Sequence[Position]
    spacing: int
    row_count: int

    @property
    def cuts(self) -> Sequence[Position]:
        """The ascending boundaries at which a new slice starts; fewer than two per shuffle partition."""
        return self.positions[self.spacing :: self.spacing]


def sample_positions(positions: DataFrame) -> PositionSample:
    """Sample a DataFrame of non-null integer columns in one pass, targeting two slices per shuffle partition.

    Takes one position from each of 16 hash buckets per shuffle partition, which bounds the rows sent to the driver.
    """
    conf = positions.sparkSession.conf
    max_slices = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(max_slices * _SAMPLES_PER_SLICE, _MIN_SAMPLES)
    columns = ", ".join(positions.columns)
    samples = (
        positions.selectExpr(
            "*",
            f"pmod(hash({columns}), {num_buckets}) AS _bucket",
            f"xxhash64({columns}) AS _draw",
        )
        .groupBy("_bucket")
        .agg(
            count("*"), *(expr(f"min_by({name}, _draw)") for name in positions.columns)
        )
        .collect()
    )
    row_count = sum(row[1] for row in samples)
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = max(min(row_count // min_slice_rows, max_slices), 1)
    return PositionSample(
        sorted(tuple(row[2:]) for row in samples),
        math.ceil(len(samples) / num_slices) or 1,
        row_count,
    )


def find_slice_index(
    columns: Sequence[Column | str], boundaries: Sequence[Position]
) -> Column:
    """Return the slice index of the position in ``columns``, using binary search over ``boundaries``."""
    position = array(*columns)
    boundary_array = array_literal(boundaries, "array<bigint>")
    strides = array_literal(
        (2**bit for bit in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(boundary_array, next_index) <= position, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_index)

"""Row numbering and top-k selection without sending a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    xxhash64,
)

from vouchline.functions.literals import MAX_BIGINT, array_literal
from vouchline.operators.joins import GrainError
from vouchline.operators.slicing import sample_positions, find_slice_index
from vouchline.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order: str,
    row_id: str,
    output_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Sort by the integer column ``order`` and number the rows 1 to N in a new first column, ``output_col``.

    Ties are broken by a hash of ``row_id``. Each slice is sorted in its own partition, checkpointed with a
    sequential counter, and then offset by the sizes of the preceding slices. This takes one shuffle and leaves
    the result sorted for writing.

    If ``df`` is ``source`` with extra columns joined on, only the cheaper ``source`` is sampled for the slice
    boundaries, and :class:`GrainError` is raised unless both have the same row count.
    """
    sort_keys = {
        "_order": expr(f"nvl(bigint({order}), {MAX_BIGINT})"),
        "_tie": xxhash64(row_id),
    }
    sample = sample_positions(
        (df if source is None else source).withColumns(sort_keys).select(*sort_keys)
    )
    indexed_df = checkpoint(
        df.withColumns(sort_keys)
        .withColumn("_slice", find_slice_index(list(sort_keys), sample.cuts))
        .drop(*sort_keys)
        .repartitionById(len(sample.cuts) + 1, "_slice")
        .sortWithinPartitions(*sort_keys.values())
        .withColumn("_counter", monotonically_increasing_id())
    )
    offsets = [0] * (len(sample.cuts) + 1)
    row_count = 0
    for slice_index, min_counter, slice_size in sorted(
        indexed_df.groupBy("_slice").agg(F.min("_counter"), count("*")).collect()
    ):
        offsets[slice_index] = row_count + 1 - min_counter
        row_count += slice_size
    if row_count != sample.row_count:
        raise GrainError(sample.row_count, row_count)
    row_number = col("_counter") + get(array_literal(offsets, "bigint"), "_slice")
    return indexed_df.withColumn(output_col, row_number).selectExpr(
        output_col, *df.columns
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a small rank limit before the shuffle, so each map task sends at most ``limit`` rows
    per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).where(f"{rank_col} <= {limit}")

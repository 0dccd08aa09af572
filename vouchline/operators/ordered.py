"""Skew-tolerant window functions over ordered groups, where one group may hold most of the table.

``Window.partitionBy(key)`` sends a whole group to one task. This module samples the data to find large groups
and range-partitions them into slices of similar size. The window runs on each slice. Each slice of a large
group is also aggregated into one summary row, and the summaries supply the carry-over from the other slices:
the running row count, the preceding value, and so on. Sampling only affects load balancing; any slice boundaries
give the same exact result. A row's slice depends only on the row itself, so task retries are deterministic.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from vouchline.functions.literals import as_column
from vouchline.operators.slicing import sample_positions, find_slice_index
from vouchline.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, split into steps that evaluate it per slice and combine the results."""

    value: Column
    over_rows: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    over_summaries: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
    return WindowMeasure(
        as_column(value),
        over_rows=lambda column, window: F.sum(column).over(_cumulative_frame(window)),
        summarise=lambda column, _: F.sum(column),
        over_summaries=lambda column, window: F.sum(column).over(
            _preceding_frame(window)
        ),
        combine=lambda own, carried: own + zeroifnull(carried),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a ``bigint``."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum of ``value`` over the whole group. ``value`` must not be null."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowMeasure(
        as_column(value),
        apply_window,
        lambda column, _: F.sum(column),
        apply_window,
        _coalesce_carried,
    )


def group_size() -> WindowMeasure:
    """Return the number of rows in the group."""
    return group_sum(lit(1))


def max_before(value: Column | str) -> WindowMeasure:
    """Return the maximum of ``value`` over all preceding rows."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(_preceding_frame(window))

    return WindowMeasure(
        as_column(value),
        apply_window,
        lambda column, _: F.max(column),
        apply_window,
        greatest,
    )


def last_before(value: Column | str) -> WindowMeasure:
    """Return the last non-null ``value`` before this row. A struct yields the previous row, including null fields."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(_preceding_frame(window))

    def summarise(column: Column, position: Column) -> Column:
        return max_by(column, when(column.isNotNull(), position))

    return WindowMeasure(
        as_column(value), apply_window, summarise, apply_window, coalesce
    )


def first_value(value: Column | str) -> WindowMeasure:
    """Return ``value`` from the group's first row. ``value`` must not be null."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return first(column).over(_cumulative_frame(window))

    return WindowMeasure(
        as_column(value), apply_window, min_by, apply_window, _coalesce_carried
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return ``value`` from the next row, or null on the group's last row. ``value`` must not be null."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return lead(column).over(window)

    return WindowMeasure(as_column(value), apply_window, min_by, apply_window, coalesce)


def _coalesce_carried(own: Column, carried: Column) -> Column:
    return coalesce(carried, own)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups, with large groups split into slices. Created by :func:`ordered_groups`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: Column | None

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far, without the internal columns."""
        return self.frame.drop("_group", "_slice", *self.order)

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows. Later measures see only the remaining rows and reuse the same shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def stored(self) -> "OrderedGroups":
        """Truncate the lineage before another measure, which reads its input twice if any group is sliced."""
        return (
            self
            if self.is_sliced is None
            else replace(self, frame=materialize(self.frame))
        )

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure, named after its keyword argument."""
        window = Window.partitionBy("_group", *self.keys, "_slice").orderBy(*self.order)
        df = self.frame.withColumns(
            {name: m.over_rows(m.value, window) for name, m in measures.items()}
        )
        if self.is_sliced is not None:
            # There are at most two summaries per boundary, so the broadcast is at most four rows per shuffle partition.
            carried = broadcast(self._carried(measures))
            df = (
                df.join(
                    carried, struct(*self.keys, "_slice") == col("_carried_to"), "left"
                )
                .withColumns(
                    {
                        n: m.combine(col(n), col(f"_carried_{n}"))
                        for n, m in measures.items()
                    }
                )
                .drop(*carried.columns)
            )
        return replace(self, frame=df)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """For each slice of a large group, compute each measure's carry-over from the group's other slices."""
        position = struct(*self.order)
        summaries = (
            self.frame.where(self.is_sliced)
            .groupBy("_group", *self.keys, "_slice")
            .agg(
                *(
                    m.summarise(m.value, position).alias(f"_own_{name}")
                    for name, m in measures.items()
                )
            )
        )
        slice_window = Window.partitionBy("_group", *self.keys).orderBy("_slice")
        return summaries.select(
            struct(*self.keys, "_slice").alias("_carried_to"),
            *(
                m.over_summaries(col(f"_own_{n}"), slice_window).alias(f"_carried_{n}")
                for n, m in measures.items()
            ),
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    distinct: bool = False,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (empty for one global group) and order each group. Runs one sampling job.

    ``order`` lists non-null integer or boolean sort keys, ascending; see ``asc_time_key`` for timestamps. If
    ``distinct`` is true, identical rows are deduplicated.
    """
    sort_keys = {
        f"_order_{index}": as_column(key).cast("bigint")
        for index, key in enumerate(order)
    }
    keyed_df = df.withColumns(
        {"_group": xxhash64(*keys) if keys else lit(0).cast("bigint"), **sort_keys}
    )
    position_cols = ["_group", *sort_keys]
    sample = sample_positions(keyed_df.select(*position_cols))
    # Only split groups that are larger than one slice.
    samples_per_group = Counter(group for group, *_ in sample.positions)
    boundaries = [
        boundary
        for boundary in sample.cuts
        if samples_per_group[boundary[0]] > sample.spacing
    ]
    is_sliced, slice_index = None, lit(0)
    if boundaries:
        is_sliced = expr(
            f"_group IN ({', '.join(dict.fromkeys(f'{boundary[0]}L' for boundary in boundaries))})"
        )
        slice_index = when(
            is_sliced, find_slice_index(position_cols, boundaries)
        ).otherwise(0)
    sliced_df = (keyed_df.distinct() if distinct else keyed_df).withColumn(
        "_slice", slice_index
    )
    return OrderedGroups(sliced_df, tuple(keys), tuple(sort_keys), is_sliced)

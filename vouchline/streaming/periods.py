"""Build predicates for the time ranges a batch covers, suitable for Parquet predicate pushdown."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vouchline.functions.times import MICROS_PER_DAY, floor_to_units

# Maximum number of ranges per predicate. Beyond this, the closest ranges are merged, which only reads extra rows.
MAX_DAY_RANGES = 32


def collect_epoch_days(df: DataFrame, micros_column: str) -> list[int]:
    """Collect the sorted, distinct UTC epoch days of a microsecond column. The result is bounded by the date range."""
    return sorted(
        day
        for (day,) in df.select(floor_to_units(col(micros_column), MICROS_PER_DAY))
        .distinct()
        .collect()
    )


def build_overlap_condition(
    start_column: str, end_column: str, days: list[int], before: int = 0, after: int = 0
) -> str:
    """Build a SQL predicate for intervals that overlap any of ``days``, padded by ``before`` and ``after`` microseconds."""
    if not days:
        return "false"
    gaps = [
        (end, start)
        for end, start in pairwise(days)
        if (start - end - 1) * MICROS_PER_DAY > before + after
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    )
    starts = [days[0], *(start for _, start in widest_gaps)]
    ends = [*(end for end, _ in widest_gaps), days[-1]]
    range_conditions = (
        f"{end_column} >= {start * MICROS_PER_DAY - before} AND {start_column} < {(end + 1) * MICROS_PER_DAY + after}"
        for start, end in zip(starts, ends, strict=True)
    )
    return f"({' OR '.join(range_conditions)})"

"""Per-key row counts over sliding time windows."""

from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.ordered import ordered_groups, running_sum

Span = tuple[int, int]


def moving_counts(
    df: DataFrame, key: str, time_col: str, row_id: str, spans: Mapping[str, Span]
) -> DataFrame:
    """For each row at time t and named span ``(start, end)``, count the same key's rows in ``(t + start, t + end]``.

    Spans are in microseconds. The result has ``row_id``, ``key``, ``time_col`` and the counts; rows with a null
    key or time are excluded from both the output and the counts.

    Uses a sweep line: each row emits a +1 event where it enters a span, a -1 event where it leaves, and a probe
    that reads the running sums. The work is linear even for dense bursts, and ``ordered_groups`` slices hot keys.
    """

    def build_event_sql(offset: int, probe_id: str, deltas: Mapping[str, int]) -> str:
        fields = ", ".join(f"{deltas.get(name, 0)} AS {name}_step" for name in spans)
        return f"struct(unix_micros({time_col}) + {offset} AS moment, {probe_id} AS {row_id}, {fields})"

    # A row at time t is counted by the rows with times in [t - end, t - start).
    deltas_by_offset = defaultdict(Counter)
    for name, (start, end) in spans.items():
        deltas_by_offset[-end][name] += 1
        deltas_by_offset[-start][name] -= 1
    event_exprs = [
        build_event_sql(0, row_id, {}),
        *(
            build_event_sql(offset, "NULL", deltas)
            for offset, deltas in deltas_by_offset.items()
        ),
    ]
    events = (
        filter_without_pushdown(df, f"{key} IS NOT NULL AND {time_col} IS NOT NULL")
        .selectExpr(
            key,
            time_col,
            f"xxhash64({row_id}) AS tie",
            f"inline(array({', '.join(event_exprs)}))",
        )
        .selectExpr("*", f"{row_id} IS NOT NULL AS is_probe")
    )
    # Probes sort after deltas with the same timestamp. The hash tiebreaker lets one timestamp span several slices.
    ordered_events = ordered_groups(events, [key], ["moment", "is_probe", "tie"])
    running_counts = ordered_events.measure(
        **{name: running_sum(f"{name}_step") for name in spans}
    )
    return running_counts.rows.where("is_probe").select(row_id, key, time_col, *spans)

"""Month-over-month drift in column value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, trunc

from vouchline.functions.times import format_month, to_utc_date
from vouchline.operators.cells import unpivot_to_cells
from vouchline.operators.collapse import aggregate
from vouchline.plans.cleaning import clean_referrals

MONITORED_COLUMNS = (
    "referral_source",
    "referrer_id",
    "referral_reward_id",
    "user_referral_status_id",
)

# Emits each row twice: once for its own month, and once as the baseline for the next month.
_CURRENT_AND_NEXT_MONTH_EXPR = (
    "stack(2, month, true, add_months(month, 1), false) AS (month, is_own)"
)


def compute_monthly_drift(
    df: DataFrame, timestamp_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and distinct counts and month-over-month drift per UTC ``month`` and column.

    Drift is the total variation distance between the two months' distributions, treating null as a value: 0 if
    identical, 1 if disjoint, and null if the previous month has no rows. Rows with a null timestamp are ignored.
    """
    monthly_df = df.select(
        trunc(to_utc_date(timestamp_col), "month").alias("month"), *columns
    )
    cells = unpivot_to_cells({"table": monthly_df}, keep=["month"])
    value_counts_df = aggregate(
        cells.rows.selectExpr("column_no", *cells.slots, _CURRENT_AND_NEXT_MONTH_EXPR),
        ["month", "column_no", *cells.slots],
        now="count_if(is_own)",
        before="count_if(NOT is_own)",
    )
    monthly_totals_df = aggregate(
        monthly_df.selectExpr(_CURRENT_AND_NEXT_MONTH_EXPR),
        ["month"],
        row_count="count_if(is_own)",
        rows_before="count_if(NOT is_own)",
    )
    # Safe to broadcast: at most one row per calendar month, and years are limited to four digits.
    drift_df = aggregate(
        value_counts_df.join(
            broadcast(monthly_totals_df.where("row_count > 0")), "month"
        ),
        ["month", "column_no", "row_count"],
        null_count=f"sum(if({cells.is_null}, now, 0))",
        distinct_count=f"count_if(now > 0 AND NOT {cells.is_null})",
        drift="sum(abs(now / row_count - try_divide(before, rows_before))) / 2",
    )
    return drift_df.join(cells.names(), "column_no").select(
        format_month("month").alias("month"),
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "drift",
    )


def profile_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly changes in the null rates and value distributions of the monitored referral columns."""
    drift_df = compute_monthly_drift(
        clean_referrals(spark, data_dir), "referral_at", MONITORED_COLUMNS
    )
    return drift_df.withColumnRenamed("month", "referral_month")

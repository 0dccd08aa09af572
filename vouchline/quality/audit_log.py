"""Audit log checks: reconciliation against referrals and detection of late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from vouchline.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.ordered import max_before, ordered_groups
from vouchline.plans.cleaning import clean_referral_logs, clean_referrals
from vouchline.plans.history import log_priority_order

ALLOWED_LATENESS_SECONDS = 3_600

_RECONCILIATION_OUTCOME = """
    CASE
        WHEN logged_transactions = 0 THEN if(transaction_id IS NULL, 'neither', 'referral_only')
        WHEN transaction_id IS NULL THEN 'log_only'
        WHEN logged_transactions = 1 AND transaction_id = source_transaction_id THEN 'agree'
        ELSE 'conflict'
    END
"""


def reconcile_payments(referrals_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Compare each cleaned referral's transaction with its log's top-priority transaction and distinct count."""
    payment_events_df = logs_df.where(
        "user_referral_id IS NOT NULL AND source_transaction_id IS NOT NULL"
    )
    logged_payments_df = aggregate(
        payment_events_df.withColumn("priority", struct(*log_priority_order())),
        [col("user_referral_id").alias("referral_id")],
        source_transaction_id="min_by(source_transaction_id, priority)",
        logged_transactions="count(DISTINCT source_transaction_id)",
    )
    joined_df = referrals_df.select("referral_id", "transaction_id").join(
        logged_payments_df, "referral_id", "left"
    )
    return joined_df.fillna({"logged_transactions": 0}).withColumn(
        "outcome", expr(_RECONCILIATION_OUTCOME)
    )


def find_late_rows(
    logs_df: DataFrame, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Return distinct cleaned log rows that lag the max event time of earlier arrivals beyond the allowed lateness."""
    timestamped_df = filter_without_pushdown(
        logs_df.select("id", "user_referral_id", "created_at"), "created_at IS NOT NULL"
    )
    arrivals = ordered_groups(timestamped_df, [], ["id"], distinct=True).measure(
        newest_before=max_before("created_at")
    )
    late_df = arrivals.rows.where(
        micros_between("created_at", "newest_before")
        > allowed_lateness_seconds * MICROS_PER_SECOND
    )
    return late_df.withColumn(
        "late_seconds", seconds_between("created_at", "newest_before")
    )


def reconcile_log_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each referral's transaction with the transactions recorded in its audit log."""
    return reconcile_payments(
        clean_referrals(spark, data_dir), clean_referral_logs(spark, data_dir)
    )


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit log rows that arrived over an hour late, to help size the refresh lookback window."""
    return find_late_rows(clean_referral_logs(spark, data_dir))

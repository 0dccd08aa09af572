"""Approximate percentiles of the delay between a referral and its audit events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.times import seconds_between
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import salted_lookup_join
from vouchline.plans.cleaning import clean_referral_logs, clean_referrals

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

_GRANT_STATE_EXPR = "CASE is_reward_granted WHEN true THEN 'granted' WHEN false THEN 'not_granted' ELSE 'unknown' END"


def estimate_log_delays(logs_df: DataFrame, referrals_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in whole seconds from a referral to its distinct log rows, per grant state."""
    distinct_logs_df = logs_df.drop("source_transaction_id").distinct()
    referral_times_df = referrals_df.selectExpr(
        "referral_id AS user_referral_id", "referral_at"
    )
    delays_df = salted_lookup_join(
        distinct_logs_df, referral_times_df, "user_referral_id", "inner"
    ).select(
        expr(f"{_GRANT_STATE_EXPR} AS grant_state"),
        seconds_between("referral_at", "created_at").alias("delay"),
    )
    fractions = ", ".join(f"{p / 100}D" for p in PERCENTILES)
    percentiles_df = aggregate(
        filter_without_pushdown(delays_df, "delay IS NOT NULL"),
        ["grant_state"],
        log_rows="count(*)",
        delays=f"percentile_approx(delay, array({fractions}), {PERCENTILE_ACCURACY})",
    )
    explode_expr = (
        f"inline(arrays_zip(array{PERCENTILES}, delays)) AS (percentile, delay_seconds)"
    )
    return percentiles_df.selectExpr("*", explode_expr).select(
        "grant_state", "percentile", "log_rows", "delay_seconds"
    )


def approx_log_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the delay from referral to audit event, per grant state."""
    return estimate_log_delays(
        clean_referral_logs(spark, data_dir), clean_referrals(spark, data_dir)
    )

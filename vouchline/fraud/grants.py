"""Reward grant and revocation history derived from the audit log."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.times import asc_time_key
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.ordered import last_before, ordered_groups
from vouchline.plans.cleaning import clean_referral_logs


def count_grant_changes(logs_df: DataFrame) -> DataFrame:
    """Count ``is_reward_granted`` transitions, in time order, for each referral granted at least once.

    Cleaned log rows with a null referral ID, timestamp or grant flag are ignored.
    """
    non_null_df = logs_df.drop("source_transaction_id").dropna(
        subset=["user_referral_id", "is_reward_granted"]
    )
    valid_logs_df = filter_without_pushdown(non_null_df, "created_at IS NOT NULL")
    ordered_logs = ordered_groups(
        valid_logs_df,
        ["user_referral_id"],
        [asc_time_key("created_at"), "id"],
        distinct=True,
    )
    summary_df = aggregate(
        ordered_logs.measure(was_granted=last_before("is_reward_granted")).rows,
        ["user_referral_id"],
        grants="count_if(is_reward_granted AND was_granted IS NOT TRUE)",
        revocations="count_if(was_granted AND NOT is_reward_granted)",
        first_granted_at="min(if(is_reward_granted, created_at, NULL))",
    )
    return summary_df.where("grants > 0").selectExpr(
        "*", "grants > revocations AS is_granted_now"
    )


def reward_grant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reward's first grant time, grant and revocation counts, and current state."""
    return count_grant_changes(clean_referral_logs(spark, data_dir))

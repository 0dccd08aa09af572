"""Reward settlement: compute the free days to pay out or claw back where grants differ from the written policy."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.fraud.grants import count_grant_changes
from vouchline.fraud.policy import IS_REWARD_DUE
from vouchline.fraud.reasons import FAILS_ONLY_ON_DATA_GAPS
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import salted_lookup_join
from vouchline.plans.cleaning import clean_referral_logs
from vouchline.plans.rules import load_assessed_referrals
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import materialize, create_scratch_folder, write_parquet

CORRECTIONS_NAME = "reward_corrections.parquet"

_CORRECTION_EXPR = f"""
    CASE
        WHEN ({IS_REWARD_DUE}) = nvl(is_granted_now, false) THEN NULL
        WHEN {IS_REWARD_DUE} THEN 'pay'
        WHEN {FAILS_ONLY_ON_DATA_GAPS} THEN 'hold'
        ELSE 'take_back'
    END
"""
_ADJUSTMENT_EXPR = "CASE correction WHEN 'pay' THEN reward_days WHEN 'take_back' THEN -reward_days ELSE 0 END"


def find_corrections(assessed_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return rewards that are due but not granted, or granted but not due, with each referrer's net adjustment.

    A granted reward that fails the rules only because of missing data is put on hold rather than clawed back.
    """
    grants_df = count_grant_changes(logs_df).selectExpr(
        "user_referral_id AS referral_id", "is_granted_now"
    )
    classified_df = (
        assessed_df.where("has_reward")
        .join(grants_df, "referral_id", "left")
        .selectExpr(
            "referral_id",
            "referrer_id",
            f"{_CORRECTION_EXPR} AS correction",
            "reward_days",
        )
    )
    corrections_df = materialize(
        filter_without_pushdown(classified_df, "correction IS NOT NULL").selectExpr(
            "*", f"{_ADJUSTMENT_EXPR} AS adjustment_days"
        )
    )
    net_adjustments_df = aggregate(
        corrections_df, ["referrer_id"], referrer_net_days="sum(adjustment_days)"
    )
    return salted_lookup_join(corrections_df, net_adjustments_df, "referrer_id")


def write_corrections(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write and return the corrections, overwriting the previous output so that none is issued twice."""
    corrections_df = find_corrections(
        load_assessed_referrals(spark, data_dir), clean_referral_logs(spark, data_dir)
    )
    return write_parquet(corrections_df, join_path(output_dir, CORRECTIONS_NAME))


def settle_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free days to pay out, claw back or hold where granted rewards differ from what the rules allow."""
    return write_corrections(
        spark, data_dir, create_scratch_folder(spark, "settlement")
    )

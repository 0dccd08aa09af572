"""Per-referrer metrics: referral velocity and summary scorecards."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.text import blank_if_missing
from vouchline.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from vouchline.operators.collapse import aggregate
from vouchline.operators.moving import moving_counts
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.rules import load_assessed_referrals

VELOCITY_WINDOWS = {
    "last_hour": (-MICROS_PER_HOUR, 0),
    "last_day": (-MICROS_PER_DAY, 0),
}


def score_referrers(assessed_df: DataFrame) -> DataFrame:
    """Aggregate assessed referrals to one row per referrer, including referrers with no member record."""
    return aggregate(
        assessed_df.where("referrer_id IS NOT NULL"),
        [
            "referrer_id",
            blank_if_missing("referrer_homeclub").alias("referrer_homeclub"),
        ],
        referrals="count(*)",
        successful="count_if(is_successful)",
        invalid="count_if(NOT is_business_logic_valid)",
        invalid_share="count_if(NOT is_business_logic_valid) / count(*)",
        referee_phones="count(DISTINCT referee_phone)",
        valid_days="sum(if(is_business_logic_valid, reward_days, 0))",
        invalid_days="sum(if(is_business_logic_valid, 0, reward_days))",
        first_referral_at="min(referral_at)",
        last_referral_at="max(referral_at)",
    )


def referral_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each referral, count its referrer's referrals in the trailing hour and day, including itself."""
    referrals_df = clean_referrals(spark, data_dir)
    return moving_counts(
        referrals_df, "referrer_id", "referral_at", "referral_id", VELOCITY_WINDOWS
    )


def referrer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each referrer's volume, successes, rule violations and reward days for investigators."""
    return score_referrers(load_assessed_referrals(spark, data_dir))

"""Detection of reused payments, repeated referee phone numbers and self-referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from vouchline.functions.text import is_present
from vouchline.functions.times import asc_time_key, seconds_between
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.operators.ordered import (
    first_value,
    last_before,
    ordered_groups,
    row_number,
)
from vouchline.plans.cleaning import clean_members, clean_referrals
from vouchline.plans.rules import EARNS_REWARD_CONDITION, load_assessed_referrals


def find_reused_payments(assessed_df: DataFrame) -> DataFrame:
    """Find transaction keys shared by multiple referrals, with the rewards accepted for each.

    Keys with no matching transaction are included.
    """
    claims_df = assessed_df.where(is_present("transaction_key"))
    payments_df = aggregate(
        claims_df.withColumn(
            "claim_order", struct(asc_time_key("referral_at"), "row_pos")
        ),
        ["transaction_key"],
        referrals="count(*)",
        referrers="count(DISTINCT referrer_id)",
        first_referral_id="min_by(referral_id, claim_order)",
        accepted_rewards=f"count_if({EARNS_REWARD_CONDITION})",
        accepted_days=f"sum(if({EARNS_REWARD_CONDITION}, reward_days, 0))",
    )
    return payments_df.where("referrals > 1")


def find_repeated_phones(referrals_df: DataFrame) -> DataFrame:
    """Find cleaned referrals that repeat a referee phone number, with that number's first and previous referral."""
    claim_columns = ("referral_id", "referrer_id", "referral_at")
    with_phone_df = referrals_df.where("referee_phone IS NOT NULL").select(
        "referee_phone", "row_pos", *claim_columns
    )
    ordered_claims = ordered_groups(
        with_phone_df, ["referee_phone"], [asc_time_key("referral_at"), "row_pos"]
    ).measure(
        claim_no=row_number(),
        first_referral_id=first_value("referral_id"),
        previous=last_before(struct(*claim_columns)),
    )
    return ordered_claims.rows.where("claim_no > 1").select(
        "referral_id",
        "referee_phone",
        "claim_no",
        "first_referral_id",
        expr("previous.referral_id AS previous_referral_id"),
        expr("coalesce(referrer_id = previous.referrer_id, false) AS same_referrer"),
        seconds_between("previous.referral_at", "referral_at").alias("gap_seconds"),
    )


def with_self_referral_flags(
    referrals_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Add flags for a referee who matches the referrer's ID or any phone in the referrer's cleaned snapshots."""
    member_phones_df = members_df.selectExpr(
        "user_id AS referrer_id", "phone_number AS referee_phone", "true AS same_phone"
    )
    return salted_lookup_join(
        referrals_df, member_phones_df.distinct(), ["referrer_id", "referee_phone"]
    ).withColumns(
        {
            "same_id": expr("coalesce(referee_id = referrer_id, false)"),
            "same_phone": expr("same_phone IS NOT NULL"),
        }
    )


def reused_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments claimed by multiple referrals, which row-level rules can reward more than once."""
    return find_reused_payments(load_assessed_referrals(spark, data_dir))


def repeated_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrals of a previously referred phone number: duplicate submissions and competing claims."""
    return find_repeated_phones(clean_referrals(spark, data_dir))


def self_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-referrals, matched on member ID or on any current or historical phone number."""
    flagged_df = with_self_referral_flags(
        clean_referrals(spark, data_dir), clean_members(spark, data_dir)
    )
    return flagged_df.where("same_id OR same_phone").select(
        "referral_id", "referrer_id", "same_id", "same_phone"
    )

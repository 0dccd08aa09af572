"""Member reports: reward ledger, referrer cohort retention and SCD Type 2 account history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from vouchline.functions.times import format_month, asc_time_key, to_utc_date
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.ordered import (
    last_before,
    next_value,
    ordered_groups,
    row_number,
    running_sum,
)
from vouchline.plans.cleaning import clean_members, clean_referrals
from vouchline.plans.rules import load_assessed_referrals, filter_earned_rewards
from vouchline.sources.scratch import materialize

VERSIONED_FIELDS = ("phone_number", "homeclub", "membership_expired_date", "is_deleted")


def build_ledger(assessed_df: DataFrame) -> DataFrame:
    """Build a ledger of valid earned rewards, numbered per referrer in payment order, with a running balance."""
    rewards_df = materialize(
        filter_earned_rewards(assessed_df).selectExpr(
            "referral_id",
            "referrer_id",
            "row_pos",
            "transaction_at AS earned_at",
            "reward_days",
        )
    )
    entries = ordered_groups(
        rewards_df, ["referrer_id"], [asc_time_key("earned_at"), "row_pos"]
    ).measure(entry_no=row_number(), balance_days=running_sum("reward_days"))
    return entries.rows.select(
        "referral_id",
        "referrer_id",
        "entry_no",
        "earned_at",
        "reward_days",
        "balance_days",
    )


def count_cohorts(referrals_df: DataFrame) -> DataFrame:
    """Group referrers into cohorts by the UTC month of their first referral, and count those active each month."""
    monthly_df = aggregate(
        filter_without_pushdown(
            referrals_df, "referrer_id IS NOT NULL AND referral_at IS NOT NULL"
        ),
        ["referrer_id", trunc(to_utc_date("referral_at"), "month").alias("month")],
        referrals="count(*)",
    )
    # Partitions of both windows hold at most one row per calendar month, regardless of referral volume.
    cohorts_df = aggregate(
        monthly_df.selectExpr(
            "*", "min(month) OVER (PARTITION BY referrer_id) AS cohort"
        ),
        ["cohort", "month"],
        active_referrers="count(*)",
        referrals="sum(referrals)",
    ).selectExpr("*", "max(active_referrers) OVER (PARTITION BY cohort) AS cohort_size")
    return cohorts_df.select(
        format_month("cohort").alias("cohort_month"),
        expr(
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
        ),
        "active_referrers",
        "referrals",
        "cohort_size",
        expr("active_referrers / cohort_size AS retention"),
    )


def build_scd2_history(members_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from cleaned snapshots, each valid from its first snapshot ID to the next version's.

    Nulls are forward-filled, so a new version starts only when a snapshot has a different non-null value.
    """
    snapshots_df = members_df.where("user_id IS NOT NULL").select(
        "user_id", "id", *VERSIONED_FIELDS
    )
    change_predicate = " OR ".join(
        f"({name} IS NOT NULL AND {name} IS DISTINCT FROM old_{name})"
        for name in VERSIONED_FIELDS
    )
    versions = (
        ordered_groups(materialize(snapshots_df.distinct()), ["user_id"], ["id"])
        .measure(
            **{f"old_{name}": last_before(name) for name in ("id", *VERSIONED_FIELDS)}
        )
        .where(f"old_id IS NULL OR {change_predicate}")
        .stored()
        .measure(version_no=row_number(), to_id=next_value("id"))
    )
    forward_fill_exprs = (
        f"coalesce({name}, old_{name}) AS {name}" for name in VERSIONED_FIELDS
    )
    return versions.rows.selectExpr(
        "user_id", "version_no", "id AS from_id", "to_id", *forward_fill_exprs
    )


def reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's ledger of valid earned reward days, with a running balance."""
    return build_ledger(load_assessed_referrals(spark, data_dir))


def referrer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly referrer retention, with cohorts defined by the month of the first referral."""
    return count_cohorts(clean_referrals(spark, data_dir))


def member_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's SCD Type 2 history, with one row per version and its validity range."""
    return build_scd2_history(clean_members(spark, data_dir))

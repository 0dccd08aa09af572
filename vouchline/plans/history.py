"""Collapse the three history tables to one row per referral, member and lead.

Each column independently takes its highest-priority non-null value, so a result can combine several source rows
and a null in one row never overwrites a value from another. Rows with a null key are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, max_by, struct, when

from vouchline.functions.times import desc_time_key
from vouchline.functions.zones import usable_zone
from vouchline.operators.collapse import first_non_null, last_non_null
from vouchline.operators.ordered import group_size, ordered_groups, row_number
from vouchline.plans.cleaning import clean_leads, clean_members, clean_referral_logs

LOG_FIELDS = ("id", "source_transaction_id", "created_at", "is_reward_granted")
MEMBER_FIELDS = (
    "name",
    "phone_number",
    "homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "is_deleted",
)
LEAD_FIELDS = (
    "id",
    "source_category",
    "created_at",
    "preferred_location",
    "timezone_location",
    "current_status",
)


def log_priority_order() -> list[Column]:
    """Return the audit log sort keys: rows with a transaction id first, then newest first, then arrival order."""
    return [isnull("source_transaction_id"), desc_time_key("created_at"), col("id")]


def collapse_logs(logs: DataFrame) -> DataFrame:
    """Aggregate cleaned logs (batch or streaming) per referral to each column's first non-null value by priority."""
    return (
        logs.where("user_referral_id IS NOT NULL")
        .withColumn("priority", struct(*log_priority_order()))
        .groupBy("user_referral_id")
        .agg(*(first_non_null(name, "priority") for name in LOG_FIELDS))
    )


def collapse_members(members: DataFrame) -> DataFrame:
    """Aggregate cleaned snapshots per member to each column's latest non-null value, and derive two rule inputs.

    ``usable_expiry`` is the most recently recorded expiry among rows with a valid time zone. ``current_zone`` is
    the time zone of the latest row. It is null if that value is missing or invalid, with no fallback to earlier rows.
    """
    has_valid_timezone = usable_zone("timezone_homeclub").isNotNull()
    return (
        members.where("user_id IS NOT NULL")
        .withColumn(
            "usable_expiry", when(has_valid_timezone, col("membership_expired_date"))
        )
        .groupBy("user_id")
        .agg(
            expr("max(id) AS id"),
            *(last_non_null(name, "id") for name in (*MEMBER_FIELDS, "usable_expiry")),
            usable_zone(max_by("timezone_homeclub", "id")).alias("current_zone"),
        )
    )


def collapse_leads(leads: DataFrame) -> DataFrame:
    """Aggregate cleaned history per lead to each column's first non-null value in file order, not timestamp order."""
    leads_with_id = leads.where("lead_id IS NOT NULL")
    return leads_with_id.groupBy("lead_id").agg(
        *(first_non_null(name, "id") for name in LEAD_FIELDS)
    )


def log_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each referral's distinct audit log rows by the priority used to select values for the report."""
    logs = (
        clean_referral_logs(spark, data_dir)
        .where("user_referral_id IS NOT NULL")
        .drop("is_reward_granted")
    )
    log_groups = ordered_groups(
        logs, ["user_referral_id"], log_priority_order(), distinct=True
    )
    ranked = log_groups.measure(priority=row_number(), log_count=group_size())
    return ranked.rows.select("id", "user_referral_id", "priority", "log_count")


def collapse_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the audit log to one row per referral, preferring reward events and then the newest entry."""
    return collapse_logs(clean_referral_logs(spark, data_dir))


def latest_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known details for each member, including deleted members."""
    return collapse_members(clean_members(spark, data_dir)).drop("current_zone")


def member_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone used to display each member's referrals, along with their last recorded time zone.

    A member without a ``current_zone`` cannot earn a valid reward until their latest snapshot is corrected.
    """
    members = collapse_members(clean_members(spark, data_dir))
    return members.selectExpr(
        "user_id", "current_zone", "timezone_homeclub AS last_recorded_zone"
    )


def first_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first recorded details for each lead."""
    return collapse_leads(clean_leads(spark, data_dir))

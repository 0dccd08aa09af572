"""Sales lead status transitions and point-in-time lead state at referral."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from vouchline.functions.times import MICROS_PER_SECOND, micros_between, asc_time_key
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import union_all
from vouchline.operators.ordered import (
    group_sum,
    last_before,
    ordered_groups,
    running_sum,
)
from vouchline.plans.cleaning import clean_leads, clean_referrals
from vouchline.sources.scratch import materialize


def count_transitions(leads_df: DataFrame) -> DataFrame:
    """Count status transitions in cleaned lead history, with the mean time since entering the previous status."""
    keyed_df = leads_df.where("lead_id IS NOT NULL").select(
        "id", "lead_id", "created_at", "current_status"
    )
    history_df = filter_without_pushdown(
        keyed_df, "created_at IS NOT NULL AND current_status IS NOT NULL"
    )
    transitions = (
        ordered_groups(
            materialize(history_df.distinct()),
            ["lead_id"],
            [asc_time_key("created_at"), "id"],
        )
        .measure(from_status=last_before("current_status"))
        .where("from_status IS DISTINCT FROM current_status")
        .stored()
        .measure(stay_began=last_before("created_at"))
        .where("from_status IS NOT NULL")
    )
    return aggregate(
        transitions.rows.withColumn("stay", micros_between("stay_began", "created_at")),
        ["from_status", col("current_status").alias("to_status")],
        transitions="count(*)",
        leads="count(DISTINCT lead_id)",
        mean_seconds=f"double(sum(cast(stay AS decimal(28)))) / count(*) / {MICROS_PER_SECOND}",
    )


def join_lead_state_as_of(referrals_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """As-of join each cleaned referral of a known lead to that lead's latest row at or before the referral time.

    Lead rows and referrals are unioned into one timeline per lead and scanned in a single pass, which avoids a
    many-to-many join on the lead ID. Lead rows and referrals with a null timestamp never match.
    """
    lead_events_df = leads_df.where("lead_id IS NOT NULL").selectExpr(
        "lead_id",
        "created_at AS at",
        "id AS tie",
        "1 AS lead_rows",
        "if(created_at IS NULL, NULL, struct(current_status, source_category, created_at)) AS state",
    )
    referral_events_df = referrals_df.where("referee_id IS NOT NULL").selectExpr(
        "referee_id AS lead_id",
        "referral_at AS at",
        "xxhash64(referral_id) AS tie",
        "0 AS lead_rows",
        "referral_id",
    )
    events_df = union_all([materialize(lead_events_df.distinct()), referral_events_df])
    timeline = ordered_groups(
        events_df, ["lead_id"], [asc_time_key("at"), isnotnull("referral_id"), "tie"]
    ).measure(
        all_rows=group_sum("lead_rows"),
        dated_rows=running_sum(expr("int(state IS NOT NULL)")),
        latest=last_before("state"),
    )
    return timeline.rows.where("referral_id IS NOT NULL AND all_rows > 0").selectExpr(
        "referral_id",
        "if(at IS NULL, 0, dated_rows) AS earlier_rows",
        "if(at IS NULL, NULL, latest.current_status) AS lead_status",
        "if(at IS NULL, NULL, latest.source_category) AS lead_category",
        "if(at IS NULL, NULL, latest.created_at) AS lead_row_at",
    )


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each lead status transition and the mean time spent in the previous status."""
    return count_transitions(clean_leads(spark, data_dir))


def lead_state_at_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's lead status and source category as of the referral time."""
    return join_lead_state_as_of(
        clean_referrals(spark, data_dir), clean_leads(spark, data_dir)
    )

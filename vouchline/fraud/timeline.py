"""Chronological event history for each referral, which the report reduces to a single row."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.times import asc_time_key, seconds_between
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.operators.ordered import max_before, ordered_groups, row_number
from vouchline.plans.cleaning import clean_table
from vouchline.plans.enrich import Dimensions, with_audit_log, with_status
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.schemas import LEADS, REFERRAL_LOGS, REFERRALS
from vouchline.sources.scratch import materialize

# Event kinds, in tie-break order for equal timestamps.
EVENT_KINDS = ("lead", "referred", "payment", "log", "updated")


def _select_events(
    df: DataFrame, kind: str, key_col: str, time_col: str, detail_col: str
) -> DataFrame:
    return df.selectExpr(
        "referral_id",
        f"'{kind}' AS event_kind",
        f"string({key_col}) AS source_key",
        f"{time_col} AS event_at",
        f"string({detail_col}) AS detail",
        f"{EVENT_KINDS.index(kind)} AS kind_no",
        f"{'id' if key_col == 'id' else '0L'} AS tie",
    )


def build_timeline(tables: Tables) -> DataFrame:
    """Number each referral's events from 1 in time order, with null timestamps last.

    A stuck referral can have a very long history, which is split into slices to limit skew.
    """
    referrals_df = clean_table(tables[REFERRALS], REFERRALS)
    dimensions = Dimensions(tables)
    leads_df = clean_table(tables[LEADS], LEADS).selectExpr(
        "lead_id AS referee_id", "id", "created_at", "current_status"
    )
    logs_df = clean_table(tables[REFERRAL_LOGS], REFERRAL_LOGS).selectExpr(
        "user_referral_id AS referral_id", "id", "created_at", "is_reward_granted"
    )
    with_leads_df = referrals_df.join(leads_df.distinct(), "referee_id")
    with_payment_df = salted_lookup_join(
        with_audit_log(referrals_df, dimensions),
        dimensions.payments,
        "transaction_key",
        "inner",
    )
    matched_logs_df = salted_lookup_join(
        logs_df.distinct(),
        referrals_df.select("referral_id"),
        "referral_id",
        "left_semi",
    )
    events_df = union_all(
        [
            _select_events(with_leads_df, "lead", "id", "created_at", "current_status"),
            _select_events(
                referrals_df,
                "referred",
                "referral_id",
                "referral_at",
                "referral_source",
            ),
            _select_events(
                with_payment_df,
                "payment",
                "transaction_key",
                "transaction_at",
                "transaction_status",
            ),
            _select_events(
                matched_logs_df, "log", "id", "created_at", "is_reward_granted"
            ),
            _select_events(
                with_status(referrals_df, dimensions),
                "updated",
                "referral_id",
                "updated_at",
                "referral_status",
            ),
        ]
    )
    ordered_events = ordered_groups(
        materialize(events_df),
        ["referral_id"],
        [asc_time_key("event_at"), "kind_no", "tie"],
    )
    return ordered_events.measure(
        event_no=row_number(), previous_at=max_before("event_at")
    ).rows.select(
        "referral_id",
        "event_no",
        "event_kind",
        "source_key",
        "event_at",
        "detail",
        seconds_between("previous_at", "event_at").alias("gap_seconds"),
    )


def referral_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each referral's lead, payment and audit events in time order, with the seconds between them."""
    return build_timeline(DataFolder(spark, data_dir))

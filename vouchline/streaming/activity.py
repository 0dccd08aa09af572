"""Monitor the referral stream for volume spikes and bursts of activity by individual members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    window,
)

from vouchline.functions.text import blank_if_missing
from vouchline.functions.times import MICROS_PER_SECOND, floor_to_units
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.plans.cleaning import clean_table
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRALS
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)
from vouchline.sources.stored import BatchTable, UpsertTable, TimedTable
from vouchline.streaming.job import StreamJob
from vouchline.streaming.periods import collect_epoch_days, build_overlap_condition
from vouchline.streaming.replay import replay

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
SESSION_GAP_MICROS = 1_800 * MICROS_PER_SECOND
MIN_SESSION_REFERRALS = 3

_SESSION_AGGREGATES = {
    "first_at": "min(first_at)",
    "last_at": "max(last_at)",
    "referrals": "sum(referrals)",
}


def _clean_timestamped_referrals(streams: Tables) -> DataFrame:
    return filter_without_pushdown(
        clean_table(streams[REFERRALS], REFERRALS), "referral_at IS NOT NULL"
    )


class ReferralWindows(StreamJob):
    """Counts referrals per source in 24-hour windows that slide every six hours, aligned to UTC midnight."""

    sources = (REFERRALS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = UpsertTable(
            spark, join_path(folder, "windows"), ["window_start", "referral_source"]
        )

    def changes(self, streams: Tables) -> DataFrame:
        counts_df = aggregate(
            _clean_timestamped_referrals(streams).withColumn(
                "referral_source", blank_if_missing("referral_source")
            ),
            [window("referral_at", WINDOW_LENGTH, WINDOW_SLIDE), "referral_source"],
            referrals="count(*)",
            with_reward_id="count(referral_reward_id)",
            without_referrer="count_if(referrer_id IS NULL)",
        )
        return counts_df.selectExpr("window.start AS window_start", "* EXCEPT (window)")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._windows.upsert(batch_df, batch_no)

    def result(self) -> DataFrame:
        return self._windows.read()


class ReferrerSessions(StreamJob):
    """Tracks sessions in which a member made three or more referrals with gaps of at most 30 minutes.

    Spark's ``session_window`` would drop late rows and send all rows of a hot referrer to one task. Instead, time is
    bucketed by the session gap, so a bucket never spans two sessions. Each batch's buckets are merged with the stored
    one-row summaries of nearby sessions, so the cost of a batch is independent of session length. Phone numbers are
    appended per bucket and only counted when the result is read.
    """

    sources = (REFERRALS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._phones = BatchTable(spark, join_path(folder, "phones"))
        self._sessions = TimedTable(spark, join_path(folder, "summaries"), "last_at")

    def changes(self, streams: Tables) -> DataFrame:
        referrals_df = _clean_timestamped_referrals(streams).where(
            "referrer_id IS NOT NULL"
        )
        return referrals_df.select(
            "referrer_id", "referee_phone", unix_micros("referral_at").alias("at")
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        per_phone_df = aggregate(
            batch_df,
            ["referrer_id", _time_bucket("at").alias("slot"), "referee_phone"],
            first_at="min(at)",
            last_at="max(at)",
            referrals="count(*)",
        )
        new_df = self._phones.write(per_phone_df, batch_no)
        intervals_df = (
            aggregate(new_df, ["referrer_id", "slot"], **_SESSION_AGGREGATES)
            .drop("slot")
            .withColumn("is_new", lit(True))
        )
        if batch_no > 0:
            overlap_condition = build_overlap_condition(
                "first_at",
                "last_at",
                collect_epoch_days(new_df, "first_at"),
                SESSION_GAP_MICROS,
                SESSION_GAP_MICROS,
            )
            active_referrers_df = new_df.select("referrer_id").distinct()
            nearby_sessions_df = salted_lookup_join(
                self._sessions.read(batch_no, overlap_condition),
                active_referrers_df,
                "referrer_id",
                "left_semi",
            )
            intervals_df = union_all(
                [intervals_df, nearby_sessions_df.withColumn("is_new", lit(False))]
            )
        changed_df = materialize(_assign_changed_sessions(intervals_df))
        merged_df = aggregate(
            changed_df, ["referrer_id", "session_no"], **_SESSION_AGGREGATES
        ).drop("session_no")
        self._sessions.write(
            merged_df,
            changed_df.where("NOT is_new").select(merged_df.columns),
            batch_no,
        )
        release_materialized(changed_df)

    def result(self) -> DataFrame:
        batch_count = self._sessions.next_batch_no()
        sessions_df = self._sessions.read(
            batch_count, f"referrals >= {MIN_SESSION_REFERRALS}"
        )
        buckets_df = sessions_df.withColumn(
            "slot", explode(sequence(_time_bucket("first_at"), _time_bucket("last_at")))
        )
        phones_df = self._phones.read(range(batch_count)).select(
            "referrer_id", "slot", "referee_phone"
        )
        time_columns = [
            timestamp_micros("first_at").alias("started_at"),
            timestamp_micros("last_at").alias("ended_at"),
        ]
        return aggregate(
            salted_lookup_join(phones_df, buckets_df, ["referrer_id", "slot"], "inner"),
            ["referrer_id", *time_columns, "referrals"],
            referee_phones="count(DISTINCT referee_phone)",
        )


def _time_bucket(micros_column: str) -> Column:
    return floor_to_units(col(micros_column), SESSION_GAP_MICROS)


def _assign_changed_sessions(intervals_df: DataFrame) -> DataFrame:
    """Assign session numbers to new buckets and stored sessions, keeping only sessions with an ``is_new`` interval.

    A referrer has at most 96 intervals per day covered by the batch, regardless of their referral count.
    """
    window_prefix = "PARTITION BY referrer_id ORDER BY first_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        intervals_df.selectExpr(
            "*", f"first_at - max(last_at) OVER ({window_prefix} 1 PRECEDING) AS gap"
        )
        .selectExpr(
            "*",
            f"count_if(gap > {SESSION_GAP_MICROS}) OVER ({window_prefix} CURRENT ROW) AS session_no",
        )
        .selectExpr(
            "*",
            "any(is_new) OVER (PARTITION BY referrer_id, session_no) AS has_changed",
        )
        .where("has_changed")
    )


def stream_referral_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals in ``data_dir`` and return counts per source over sliding 24-hour windows."""
    return replay(
        ReferralWindows(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )


def stream_referrer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals in ``data_dir`` and return each member's sessions of three or more referrals."""
    return replay(
        ReferrerSessions(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )

"""Join the referral stream to the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from vouchline.functions.times import MICROS_PER_DAY
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.plans.cleaning import clean_table
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRALS, TRANSACTIONS
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)
from vouchline.sources.stored import BatchTable, TimedTable
from vouchline.streaming.job import StreamJob
from vouchline.streaming.periods import collect_epoch_days, build_overlap_condition
from vouchline.streaming.replay import replay

MAX_DELAY_MICROS = 31 * MICROS_PER_DAY


class PaymentMatcher(StreamJob):
    """Appends each referral with the paid transaction it references, exactly once, as soon as both have arrived.

    A stream-stream join would keep all referrals for one payment in a single task's state. Instead, payments and
    unmatched referrals are buffered in a table. Each batch reads only the days within its matching window and runs
    a single join, with hot transaction IDs salted.
    """

    sources = (REFERRALS, TRANSACTIONS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.waiting = TimedTable(spark, join_path(folder, "waiting"), "at")
        self._pairs = BatchTable(spark, join_path(folder, "pairs"))

    def changes(self, streams: Tables) -> DataFrame:
        # Store timestamps as integers so that scans can skip old batches using Parquet statistics.
        referrals_df = clean_table(streams[REFERRALS], REFERRALS).selectExpr(
            "transaction_id",
            "unix_micros(referral_at) AS at",
            "referral_id",
            "false AS is_payment",
        )
        paid_df = clean_table(streams[TRANSACTIONS], TRANSACTIONS).where(
            "transaction_status = 'Paid'"
        )
        payments_df = paid_df.selectExpr(
            "transaction_id", "unix_micros(transaction_at) AS at", "true AS is_payment"
        )
        return filter_without_pushdown(
            union_all([referrals_df, payments_df]),
            "transaction_id IS NOT NULL AND at IS NOT NULL",
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        new_df = materialize(batch_df)
        candidates_df = new_df.withColumn("is_new", lit(True))
        if batch_no > 0:
            payment_condition = build_overlap_condition(
                "at",
                "at",
                collect_epoch_days(new_df.where("NOT is_payment"), "at"),
                after=MAX_DELAY_MICROS,
            )
            referral_condition = build_overlap_condition(
                "at",
                "at",
                collect_epoch_days(new_df.where("is_payment"), "at"),
                before=MAX_DELAY_MICROS,
            )
            buffered_df = self.waiting.read(
                batch_no,
                f"is_payment AND {payment_condition} OR NOT is_payment AND {referral_condition}",
            )
            candidates_df = union_all(
                [candidates_df, buffered_df.withColumn("is_new", lit(False))]
            )
        payments_df = candidates_df.where("is_payment").selectExpr(
            "transaction_id", "at AS paid_at"
        )
        is_matched = expr(f"nvl(paid_at - at BETWEEN 1 AND {MAX_DELAY_MICROS}, false)")
        referrals_df = salted_lookup_join(
            candidates_df.where("NOT is_payment"), payments_df, "transaction_id"
        ).withColumn("is_matched", is_matched)
        referrals_df = materialize(referrals_df.where("is_new OR is_matched"))
        matched_df = referrals_df.where("is_matched").selectExpr(
            "referral_id",
            "transaction_id",
            "timestamp_micros(at) AS referral_at",
            "timestamp_micros(paid_at) AS transaction_at",
            "(paid_at - at) DIV 1000 AS delay_ms",
        )
        self._pairs.write(matched_df, batch_no)
        unmatched_df, evicted_df = (
            referrals_df.where(condition).select(new_df.columns)
            for condition in ("NOT is_matched", "NOT is_new")
        )
        self.waiting.write(
            new_df.where("is_payment").union(unmatched_df), evicted_df, batch_no
        )
        release_materialized(new_df, referrals_df)

    def result(self) -> DataFrame:
        return self._pairs.read()


def stream_match_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals and transactions in ``data_dir`` and return referrals whose payment followed within 31 days."""
    return replay(
        PaymentMatcher(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )

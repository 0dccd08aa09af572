"""Accuracy of the verdict and each fraud signal, measured against manual review labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from vouchline.fraud.policy import SIGNALS, with_signals
from vouchline.fraud.reuse import with_self_referral_flags
from vouchline.functions.text import is_present
from vouchline.functions.times import asc_time_key
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.plans.cleaning import clean_members
from vouchline.plans.rules import load_assessed_referrals
from vouchline.sources.catalog import read_reviews
from vouchline.sources.scratch import materialize

DETECTORS = (
    "invalid_verdict",
    *SIGNALS,
    "self_referral",
    "repeated_referee",
    "reused_transaction",
)


def run_detectors(assessed_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return each ``referral_id`` with one non-null boolean flag per detector."""
    base_df = materialize(
        with_self_referral_flags(with_signals(assessed_df), members_df).select(
            "referral_id",
            expr("NOT is_business_logic_valid AS invalid_verdict"),
            *SIGNALS,
            expr("same_id OR same_phone AS self_referral"),
            "referee_phone",
            struct(asc_time_key("referral_at").alias("at"), "row_pos").alias(
                "claim_order"
            ),
            when(is_present("transaction_key"), col("transaction_key")).alias(
                "payment"
            ),
        )
    )
    phone_counts_df = aggregate(
        base_df,
        ["referee_phone"],
        first_claim="min(claim_order)",
        phone_claims="count(*)",
    )
    payment_counts_df = aggregate(base_df, ["payment"], payment_claims="count(*)")
    flag_columns = {
        "repeated_referee": expr("nvl(claim_order > first_claim, false)"),
        "reused_transaction": isnotnull("payment_claims"),
    }
    with_phones_df = salted_lookup_join(
        base_df,
        phone_counts_df.where("phone_claims > 1"),
        "referee_phone",
        spread_by="referral_id",
    )
    with_payments_df = salted_lookup_join(
        with_phones_df,
        payment_counts_df.where("payment_claims > 1"),
        "payment",
        spread_by="referral_id",
    )
    return with_payments_df.withColumns(flag_columns).select("referral_id", *DETECTORS)


def score_detectors(flags_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Compute each detector's flagged count, confusion matrix, precision and recall.

    ``flagged`` covers all referrals; the other metrics cover only those with a non-null ``is_fraud`` label.
    """
    score_exprs = ", ".join(
        f"""struct(
            '{name}' AS detector,
            count_if({name}) AS flagged,
            count_if({name} AND is_fraud) AS true_positives,
            count_if({name} AND NOT is_fraud) AS false_positives,
            count_if(NOT {name} AND is_fraud) AS false_negatives,
            count_if(NOT {name} AND NOT is_fraud) AS true_negatives)"""
        for name in DETECTORS
    )
    labeled_df = flags_df.join(
        reviews_df.where("is_fraud IS NOT NULL"), "referral_id", "left"
    )
    return (
        labeled_df.selectExpr(f"array({score_exprs}) AS scores")
        .selectExpr("inline(scores)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, true_positives + false_negatives) AS recall",
        )
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of the verdict and each fraud signal against manual reviews."""
    flags_df = run_detectors(
        load_assessed_referrals(spark, data_dir), clean_members(spark, data_dir)
    )
    return score_detectors(flags_df, read_reviews(spark, data_dir))

"""Predict the probability that a new referral converts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.models.classifier import fit_predict_probability
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions, with_channel, with_referrer, with_status
from vouchline.plans.rules import FAILED, SUCCESSFUL
from vouchline.sources.scratch import materialize

TRAIN_CUTOFF = "2025-10-01T00:00:00Z"
NUM_FOLDS = 5
# Pseudo-count of neutral outcomes, so that referrers with few referrals don't get an extreme target encoding.
SMOOTHING_WEIGHT = 6

FEATURES = (
    "referral_source",
    "referral_source_category",
    "referrer_homeclub",
    "has_referrer",
    "track_record",
)


def with_referrer_target_encoding(referrals: DataFrame) -> DataFrame:
    """Add ``track_record``, a smoothed target encoding of ``known_outcome`` by referrer, between -1 and 1.

    Labelled referrals are encoded out-of-fold to prevent target leakage.
    """
    fold_expr = (
        f"if(known_outcome IS NULL, {NUM_FOLDS}, pmod(hash(referral_id), {NUM_FOLDS}))"
    )
    with_folds = referrals.withColumn("fold", expr(fold_expr))
    encoding_exprs = ", ".join(
        f"(count_if(known_outcome AND fold <> {fold}) - count_if(NOT known_outcome AND fold <> {fold}))"
        f" / (count_if(known_outcome IS NOT NULL AND fold <> {fold}) + {SMOOTHING_WEIGHT})"
        for fold in range(NUM_FOLDS + 1)
    )
    encoded = salted_lookup_join(
        with_folds,
        aggregate(with_folds, ["referrer_id"], records=f"array({encoding_exprs})"),
        "referrer_id",
    )
    return encoded.withColumn("track_record", expr("nvl(records[fold], 0)")).drop(
        "fold", "records"
    )


def predict_success(
    referrals: DataFrame, dimensions: Dimensions, cutoff: str = TRAIN_CUTOFF
) -> DataFrame:
    """Train on resolved referrals before ``cutoff`` and predict the success probability of those from then on.

    The features are the source, the channel, and the referrer's club and pre-cutoff target encoding. To avoid
    leakage, none of them depend on what later happened to a scored referral or its referee.
    """
    enriched = with_status(
        with_referrer(with_channel(referrals, dimensions), dimensions), dimensions
    )
    outcome_expr = f"CASE referral_status WHEN '{SUCCESSFUL}' THEN true WHEN '{FAILED}' THEN false END"
    features = enriched.selectExpr(
        "referral_id",
        "referrer_id",
        "referral_source",
        "referral_source_category",
        "referrer_homeclub",
        "referrer_id IS NOT NULL AS has_referrer",
        f"{outcome_expr} AS converted",
        f"referral_at >= TIMESTAMP '{cutoff}' AS is_recent",
    )
    dataset = materialize(features).selectExpr(
        "*", "if(NOT is_recent, converted, NULL) AS known_outcome"
    )
    scored = fit_predict_probability(
        materialize(with_referrer_target_encoding(dataset)),
        FEATURES,
        "known_outcome",
        "probability",
    )
    return scored.where("is_recent").select("referral_id", "converted", "probability")


def predict_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion probability of each referral since October 2025, with its outcome if known."""
    return predict_success(
        clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
    )

"""Score referrals for fraud risk with a model trained on manual review outcomes."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.fraud.reuse import with_self_referral_flags
from vouchline.functions.text import is_present
from vouchline.functions.times import MICROS_PER_HOUR
from vouchline.models.classifier import fit_predict_probability
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.operators.moving import moving_counts
from vouchline.plans.cleaning import clean_members
from vouchline.plans.rules import RULES, load_assessed_referrals
from vouchline.sources.catalog import read_reviews
from vouchline.sources.scratch import materialize

TRAIN_CUTOFF = "2025-10-01T00:00:00Z"

_FLAG_FEATURES = (*RULES, "is_business_logic_valid", "same_id", "same_phone")
# Maps each frequency feature to its key column. The feature counts the referrals that share the key's value.
_FREQUENCY_FEATURE_KEYS = {
    "phone_uses": "referee_phone",
    "payment_uses": "transaction_key",
    "referrer_volume": "referrer_id",
}
_COUNT_FEATURES = ("burst_size", *_FREQUENCY_FEATURE_KEYS)
FEATURES = (*_FLAG_FEATURES, *_COUNT_FEATURES)


def build_risk_features(assessed: DataFrame, members: DataFrame) -> DataFrame:
    """Build per-referral features: rule and self-referral flags, burst size and value frequencies.

    Counts are bucketed on a log scale, two buckets per doubling, because risk is not monotonic in them: a phone
    number used five times is suspicious, while one used five hundred times is a placeholder.
    """
    flagged = with_self_referral_flags(assessed, members)
    referrals = materialize(
        flagged.select(
            "referral_id",
            "referral_at",
            *_FREQUENCY_FEATURE_KEYS.values(),
            *_FLAG_FEATURES,
        )
    )
    window_bounds = {"burst_size": (-MICROS_PER_HOUR, MICROS_PER_HOUR)}
    bursts = moving_counts(
        referrals, "referrer_id", "referral_at", "referral_id", window_bounds
    )
    features = referrals.join(
        bursts.select("referral_id", "burst_size"), "referral_id", "left"
    )
    for name, column in _FREQUENCY_FEATURE_KEYS.items():
        frequencies = aggregate(
            referrals.where(is_present(column)), [column], **{name: "count(*)"}
        )
        features = salted_lookup_join(
            features, frequencies, column, spread_by="referral_id"
        )
    bucket_exprs = (
        f"nvl(string(floor(2 * log2({name}))), 'none') AS {name}"
        for name in _COUNT_FEATURES
    )
    return features.selectExpr("referral_id", *_FLAG_FEATURES, *bucket_exprs)


def score_risk(
    features: DataFrame, reviews: DataFrame, cutoff: str = TRAIN_CUTOFF
) -> DataFrame:
    """Train on reviews completed before ``cutoff`` and score every referral. Later reviews form the test set."""
    labels = reviews.where(
        "is_fraud IS NOT NULL AND reviewed_at IS NOT NULL"
    ).selectExpr(
        "referral_id",
        f"if(reviewed_at < TIMESTAMP '{cutoff}', 'train', 'test') AS sample_role",
        "is_fraud",
    )
    dataset = materialize(
        features.join(labels, "referral_id", "left").fillna(
            {"sample_role": "unlabelled"}
        )
    )
    scored = fit_predict_probability(
        dataset, FEATURES, "if(sample_role = 'train', is_fraud, NULL)", "risk"
    )
    return scored.select("referral_id", "sample_role", "is_fraud", "risk")


def score_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each referral's fraud risk from 0 to 1, which also catches abuse that passes the fixed rules."""
    features = build_risk_features(
        load_assessed_referrals(spark, data_dir), clean_members(spark, data_dir)
    )
    return score_risk(features, read_reviews(spark, data_dir))

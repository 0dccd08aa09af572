"""Validation failure reasons, per-rule impact and sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr, sha2

from vouchline.functions.times import format_month
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.ranking import top_per_group
from vouchline.plans.rules import RULES, FALLBACK_REASON, load_assessed_referrals
from vouchline.sources.scratch import materialize

SAMPLE_SIZE_PER_REASON = 25

# Possible causes of the fallback reason: data gaps, and violations of rules that have no reason text.
DATA_GAPS = {
    "unreadable_referral_time": "referral_at IS NULL",
    "no_referrer": "referrer_id IS NULL",
    "no_referrer_zone": "referrer_id IS NOT NULL AND referrer_zone IS NULL",
    "unreadable_payment_time": "transaction_at IS NULL",
    "no_payment_zone": "transaction_at IS NOT NULL AND transaction_at_local IS NULL",
}
UNCLASSIFIED_VIOLATIONS = {
    "paid_in_another_month": "times_known AND NOT same_month",
    "membership_expired": "referrer_expiry <= referral_at",
    "account_deleted": "NOT not_deleted",
}
# SQL predicate on an assessed referral: it fails only on data gaps, so fixing the data could make it valid.
FAILS_ONLY_ON_DATA_GAPS = f"invalid_reason = '{FALLBACK_REASON}' AND ({' OR '.join(UNCLASSIFIED_VIOLATIONS.values())}) IS NOT TRUE"


def count_reasons(assessed_df: DataFrame) -> DataFrame:
    """Count invalid referrals by local month and reason. A referral with several reasons counts under each."""
    reasons_df = assessed_df.select(
        format_month("referral_at_local").alias("referral_month"),
        explode_outer("reasons").alias("reason"),
        "referrer_id",
        "reward_days",
    )
    return aggregate(
        reasons_df.where("reason IS NOT NULL"),
        ["referral_month", "reason"],
        referrals="count(*)",
        referrers="count(DISTINCT referrer_id)",
        reward_days="sum(reward_days)",
    )


def measure_rule_impact(assessed_df: DataFrame) -> DataFrame:
    """For each rule, count the successful referrals that fail it and those that would be valid without it."""
    successful_df = assessed_df.where("is_successful").withColumn(
        "failures", expr(" + ".join(f"int(NOT {rule})" for rule in RULES))
    )
    impact_exprs = ", ".join(
        f"""struct(
            '{rule}' AS rule_name,
            count(*) AS checked,
            count_if(NOT {rule}) AS failed,
            count_if(NOT {rule} AND failures = 1) AS failed_alone,
            nvl(sum(if(NOT {rule} AND failures = 1, reward_days, 0)), 0) AS reward_days_alone)"""
        for rule in RULES
    )
    return successful_df.selectExpr(f"array({impact_exprs}) AS impacts").selectExpr(
        "inline(impacts)"
    )


def explain_unclassified_failures(assessed_df: DataFrame) -> DataFrame:
    """Explode referrals with the fallback reason into one row per cause, marking which causes are data gaps."""
    cause_exprs = ", ".join(
        f"if({condition}, '{cause}', NULL)"
        for cause, condition in (DATA_GAPS | UNCLASSIFIED_VIOLATIONS).items()
    )
    unclassified_df = filter_without_pushdown(
        assessed_df.where("is_successful"), f"invalid_reason = '{FALLBACK_REASON}'"
    )
    causes_df = unclassified_df.selectExpr(
        "referral_id", "reward_days", f"explode(array({cause_exprs})) AS cause"
    )
    return causes_df.where("cause IS NOT NULL").selectExpr(
        "referral_id",
        "cause",
        f"cause IN {tuple(DATA_GAPS)} AS is_data_gap",
        "reward_days",
    )


def draw_stratified_sample(
    assessed_df: DataFrame, per_reason: int = SAMPLE_SIZE_PER_REASON
) -> DataFrame:
    """Sample invalid referrals stratified by ``invalid_reason``, with weights that sum to each stratum's size.

    Rows are ranked by the SHA-256 hash of ``referral_id``, so the sample is deterministic regardless of row order.
    """
    reasons_df = assessed_df.select("referral_id", "invalid_reason")
    invalid_df = materialize(
        filter_without_pushdown(reasons_df, "invalid_reason <> ''")
    )
    sample_df = top_per_group(
        invalid_df,
        ["invalid_reason"],
        [sha2("referral_id", 256)],
        per_reason,
        "sample_no",
    )
    return sample_df.join(
        aggregate(invalid_df, ["invalid_reason"], stratum_size="count(*)"),
        "invalid_reason",
    ).selectExpr(
        "referral_id",
        "invalid_reason",
        "sample_no",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_reason}) AS weight",
    )


def invalid_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid referrals, their referrers and their reward days by month and failure reason."""
    return count_reasons(load_assessed_referrals(spark, data_dir))


def rule_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful referrals each rule rejects and the reward days that removing the rule would cost."""
    return measure_rule_impact(load_assessed_referrals(spark, data_dir))


def unnamed_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What really lies behind each 'multiple conditions' verdict, and whether repairing the data could lift it."""
    return explain_unclassified_failures(load_assessed_referrals(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of invalid referrals for manual review, stratified by reason."""
    return draw_stratified_sample(load_assessed_referrals(spark, data_dir))

"""Validate referrals against the nine reward rules and report the reasons for any failure.

A successful referral is valid when all nine rules pass. A pending or failed referral is valid when it has
no reward. Any other status is invalid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.text import is_present
from vouchline.operators.filters import filter_without_pushdown
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions, enrich, with_rule_inputs

# Status names in the source data are in Indonesian.
PENDING = "Menunggu"
SUCCESSFUL = "Berhasil"
FAILED = "Tidak Berhasil"

FALLBACK_REASON = "multiple conditions"

RULES = {
    "has_reward": "The reward is worth more than 0 days.",
    "has_transaction": "The referral itself names a payment; one named only by its log does not count.",
    "is_paid": "The payment's status is Paid.",
    "is_new": "The payment is for a new membership.",
    "after_referral": "The payment's instant is strictly later than the referral's.",
    "same_month": "Referral and payment fall in the same month, each on its own local clock.",
    "membership_active": "The referrer's membership ends after the referral, or its end is unknown.",
    "not_deleted": "The referrer's account is not marked as deleted.",
    "reward_granted": "The audit log says that the reward was granted, or the referral has no log at all.",
}

# A timestamp counts as known only if it converts to local time, so an invalid time zone makes it unknown.
TIMES_KNOWN_CONDITION = (
    "referral_at_local IS NOT NULL AND transaction_at_local IS NOT NULL"
)

# SQL predicate for assessed referrals whose referrer is eligible for the reward.
EARNS_REWARD_CONDITION = "is_successful AND is_business_logic_valid"


def same_month_sql(left: str, right: str) -> str:
    """Return a SQL predicate that checks whether two local timestamps have the same year and month."""
    return f"trunc(date({left}), 'month') = trunc(date({right}), 'month')"


_CONDITIONS = {
    "is_successful": f"referral_status = '{SUCCESSFUL}'",
    "is_pending_or_failed": f"referral_status IN ('{PENDING}', '{FAILED}')",
    "times_known": TIMES_KNOWN_CONDITION,
    "has_reward": "num_reward_days > 0",
    "is_paid": "upper(transaction_status) = 'PAID'",
    "is_new": "upper(transaction_type) = 'NEW'",
    "after_referral": f"{TIMES_KNOWN_CONDITION} AND transaction_at > referral_at",
    "same_month": same_month_sql("referral_at_local", "transaction_at_local"),
    "membership_active": (
        "referrer_expiry IS NULL OR (referral_at_local IS NOT NULL AND referrer_expiry > referral_at)"
    ),
    "not_deleted": "referrer_is_deleted IS NOT TRUE",
    "reward_granted": "is_reward_granted OR NOT has_log",
}

_IS_VALID_EXPR = (
    f"if(is_successful, {' AND '.join(RULES)}, is_pending_or_failed AND NOT has_reward)"
)

# Failure messages for successful referrals, in output order. The other rules have no dedicated message.
_FAILURE_MESSAGES = {
    "NOT has_reward": "'no reward value'",
    "NOT has_transaction": "'no transaction id'",
    "NOT is_paid": "'txn_status=' || coalesce(transaction_status, 'nan')",
    "NOT is_new": "'txn_type=' || coalesce(transaction_type, 'nan')",
    "(times_known AND NOT after_referral)": "'transaction before referral'",
    "NOT reward_granted": "'reward not granted'",
}
_INVALID_REASONS = {
    **{
        f"is_successful AND {predicate}": message
        for predicate, message in _FAILURE_MESSAGES.items()
    },
    f"is_successful AND NOT (is_business_logic_valid OR {' OR '.join(_FAILURE_MESSAGES)})": repr(
        FALLBACK_REASON
    ),
    "is_pending_or_failed AND has_reward": "'reward on pending/failed referral'",
    "NOT (is_successful OR is_pending_or_failed)": "'unknown status: ' || coalesce(referral_status, 'nan')",
}


def condition(name: str) -> str:
    """Return the named condition as a SQL predicate over enriched referrals, with null coalesced to false."""
    return f"coalesce({_CONDITIONS[name]}, false)"


def apply_rules(enriched: DataFrame) -> DataFrame:
    """Add the :data:`RULES` flags, ``is_business_logic_valid`` and ``invalid_reason`` to every row.

    ``reasons`` is an array of the individual failure reasons, with nulls for those that don't apply.
    ``reward_days`` is the reward for reporting: truncated to whole days, defaulting to 0. The rules use the
    exact value.
    """
    reason_exprs = ", ".join(
        f"if({predicate}, {message}, NULL)"
        for predicate, message in _INVALID_REASONS.items()
    )
    return (
        enriched.withColumn("has_transaction", is_present("transaction_id"))
        .selectExpr("*", *(f"{condition(name)} AS {name}" for name in _CONDITIONS))
        .withColumn("is_business_logic_valid", expr(_IS_VALID_EXPR))
        .withColumn("reasons", expr(f"array({reason_exprs})"))
        .selectExpr(
            "*",
            "array_join(reasons, '; ') AS invalid_reason",
            "coalesce(try_cast(num_reward_days AS bigint), 0) AS reward_days",
        )
    )


def assess_referrals(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich cleaned referrals with the rule inputs and apply the rules."""
    return apply_rules(with_rule_inputs(referrals, dimensions))


def filter_earned_rewards(assessed: DataFrame) -> DataFrame:
    """Filter assessed referrals to those that earn a reward. The status filter is pushed down below the joins."""
    return filter_without_pushdown(
        assessed.where("is_successful"), "is_business_logic_valid"
    )


def load_assessed_referrals(
    spark: SparkSession, data_dir: str, with_channel: bool = False
) -> DataFrame:
    """Load all referrals in a data directory with their enriched columns, rule flags and validation result.

    Most analyses start from this DataFrame, and Spark prunes any columns the caller does not use. Leads are read
    only when ``with_channel`` is set.
    """
    referrals = clean_referrals(spark, data_dir)
    dimensions = Dimensions.read(spark, data_dir)
    return (
        apply_rules(enrich(referrals, dimensions))
        if with_channel
        else assess_referrals(referrals, dimensions)
    )


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine rule flags for each referral, regardless of its status."""
    return load_assessed_referrals(spark, data_dir).selectExpr("referral_id", *RULES)


def validate_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's validation result under the reward rules, with failure reasons if it is invalid."""
    return load_assessed_referrals(spark, data_dir).select(
        "referral_id", "referral_status", "is_business_logic_valid", "invalid_reason"
    )

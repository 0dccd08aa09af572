"""The documented reward policy and its discrepancies with the applied verdict."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.times import to_local_datetime, to_utc_datetime
from vouchline.operators.filters import filter_without_pushdown
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions, with_log_and_payment, with_referrer
from vouchline.plans.rules import RULES, load_assessed_referrals, same_month_sql


@dataclass(frozen=True)
class Signal:
    """A fraud signal defined by the policy, with the SQL predicate that detects it on an assessed referral."""

    meaning: str
    condition: str


SIGNALS = {
    "reward_on_wrong_status": Signal(
        "A referral that is not successful carries a reward.",
        "has_reward AND NOT is_successful",
    ),
    "reward_without_transaction": Signal(
        "A referral that names no payment carries a reward.",
        "has_reward AND NOT has_transaction",
    ),
    "paid_but_unrewarded": Signal(
        "The referee paid after being referred, yet there is no reward.",
        "NOT has_reward AND has_transaction AND is_paid AND after_referral",
    ),
    "successful_but_unrewarded": Signal(
        "A successful referral has no reward.", "is_successful AND NOT has_reward"
    ),
    "transaction_came_first": Signal(
        "The payment was made before the referral.",
        "times_known AND transaction_at < referral_at",
    ),
}

# SQL predicate on an assessed referral: the reward is due under the documented policy, which has no grant check.
IS_REWARD_DUE = " AND ".join(
    ["is_successful", *(rule for rule in RULES if rule != "reward_granted")]
)

_POLICY_GAP_EXPR = f"""
    CASE
        WHEN {IS_REWARD_DUE} AND NOT reward_granted THEN 'undocumented_grant_check'
        WHEN is_business_logic_valid AND signal_count > 0 THEN 'signal_ignored'
        WHEN is_business_logic_valid AND is_successful AND NOT has_log THEN 'grant_without_log'
    END
"""


def with_signals(assessed_df: DataFrame) -> DataFrame:
    """Add a boolean column per fraud signal, plus ``signal_count``. Signals don't affect the verdict."""
    flagged_df = assessed_df.selectExpr(
        "*", *(f"{signal.condition} AS {name}" for name, signal in SIGNALS.items())
    )
    return flagged_df.withColumn(
        "signal_count", expr(" + ".join(f"int({name})" for name in SIGNALS))
    )


def find_policy_gaps(assessed_df: DataFrame) -> DataFrame:
    """Find referrals rejected only by the undocumented grant check, or accepted despite a signal or missing log."""
    gaps_df = with_signals(assessed_df).selectExpr(
        "referral_id",
        f"{_POLICY_GAP_EXPR} AS gap",
        "referral_status",
        "is_business_logic_valid",
        "reward_days AS num_reward_days",
    )
    return filter_without_pushdown(gaps_df, "gap IS NOT NULL")


def find_month_timezone_mismatches(enriched_df: DataFrame) -> DataFrame:
    """Find referrals with known timestamps whose same-month check depends on the time zone.

    Compares the result in each event's local time zone, in the referrer's time zone and in UTC.
    """
    converted_times = {
        "paid_in_referrer_zone": to_local_datetime("transaction_at", "referrer_zone"),
        "paid_in_utc": to_utc_datetime("transaction_at"),
        "referred_in_utc": to_utc_datetime("referral_at"),
    }
    month_checks_df = enriched_df.withColumns(converted_times).selectExpr(
        "referral_id",
        "referral_at_local",
        "transaction_at_local",
        f"{same_month_sql('referral_at_local', 'transaction_at_local')} AS on_own_clocks",
        f"{same_month_sql('referral_at_local', 'paid_in_referrer_zone')} AS on_referrer_clock",
        f"{same_month_sql('referred_in_utc', 'paid_in_utc')} AS on_utc_clock",
    )
    return filter_without_pushdown(
        month_checks_df,
        "on_own_clocks <> on_referrer_clock OR on_own_clocks <> on_utc_clock",
    )


def audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the policy's five fraud signals for every referral, regardless of its verdict."""
    return with_signals(load_assessed_referrals(spark, data_dir)).select(
        "referral_id", *SIGNALS, "signal_count"
    )


def verdict_policy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrals whose applied verdict disagrees with the documented reward policy."""
    return find_policy_gaps(load_assessed_referrals(spark, data_dir))


def month_rule_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-end referrals that pass or fail the same-month rule depending on the time zone used."""
    dimensions = Dimensions.read(spark, data_dir)
    with_payment_df = with_log_and_payment(clean_referrals(spark, data_dir), dimensions)
    return find_month_timezone_mismatches(with_referrer(with_payment_df, dimensions))

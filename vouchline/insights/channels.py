"""Conversion funnel and time to conversion per marketing channel."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.text import blank_if_missing
from vouchline.functions.times import MICROS_PER_SECOND, format_month, micros_between
from vouchline.operators.collapse import aggregate
from vouchline.operators.ordered import group_sum, ordered_groups, running_sum
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import (
    Dimensions,
    with_channel,
    with_log_and_payment,
    with_referrer,
)
from vouchline.plans.rules import load_assessed_referrals, condition
from vouchline.sources.scratch import materialize

CHANNEL_COLUMN = "referral_source_category"
DELAY_PERCENTILES = (50, 90, 99)

# Maps each funnel stage to its condition. A stage also requires the conditions of all earlier stages.
FUNNEL_STAGES = {
    "with_transaction": "has_transaction",
    "paid": "is_paid",
    "paid_new": "is_new",
    "successful": "is_successful",
    "rewarded": "is_business_logic_valid",
}


def count_funnel(assessed_df: DataFrame) -> DataFrame:
    """Count referrals reaching each funnel stage per local month and channel. Missing keys become empty strings."""
    stage_predicates = accumulate(
        FUNNEL_STAGES.values(), lambda acc, predicate: f"{acc} AND {predicate}"
    )
    stage_aggs = {
        stage: f"count_if({predicate})"
        for stage, predicate in zip(FUNNEL_STAGES, stage_predicates, strict=True)
    }
    group_keys = [
        format_month("referral_at_local").alias("referral_month"),
        blank_if_missing(CHANNEL_COLUMN).alias(CHANNEL_COLUMN),
    ]
    funnel_df = aggregate(assessed_df, group_keys, referrals="count(*)", **stage_aggs)
    return funnel_df.selectExpr("*", "rewarded / referrals AS conversion")


def summarise_delays(conversions_df: DataFrame) -> DataFrame:
    """Compute the mean and exact nearest-rank percentiles of the referral-to-payment delay per channel.

    Spark's exact percentile functions collect all of a channel's values in one task. Using cumulative counts
    over the distinct delays avoids this.
    """
    group_keys = [
        blank_if_missing(CHANNEL_COLUMN).alias(CHANNEL_COLUMN),
        micros_between("referral_at", "transaction_at").alias("delay"),
    ]
    delay_counts_df = materialize(
        aggregate(conversions_df, group_keys, occurrences="count(*)")
    )
    ranked = ordered_groups(delay_counts_df, [CHANNEL_COLUMN], ["delay"]).measure(
        position=running_sum("occurrences"), total=group_sum("occurrences")
    )
    percentile_aggs = {
        f"p{p}_seconds": f"min(if(position * 100 >= total * {p}, delay, NULL)) / {MICROS_PER_SECOND}"
        for p in DELAY_PERCENTILES
    }
    return aggregate(
        ranked.rows,
        [CHANNEL_COLUMN],
        conversions="sum(occurrences)",
        mean_seconds=f"double(sum(cast(delay AS decimal(19)) * occurrences)) / sum(occurrences) / {MICROS_PER_SECOND}",
        **percentile_aggs,
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly conversion funnel per channel, from referral through payment to valid reward."""
    return count_funnel(load_assessed_referrals(spark, data_dir, with_channel=True))


def conversion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact time-to-payment statistics per channel, over all referrals followed by a payment."""
    dimensions = Dimensions.read(spark, data_dir)
    conversions_df = (
        clean_referrals(spark, data_dir)
        .transform(with_log_and_payment, dimensions)
        .transform(with_referrer, dimensions)
        .where(f"{condition('is_paid')} AND {condition('after_referral')}")
    )
    return summarise_delays(with_channel(conversions_df, dimensions))

"""Rollup totals, top referrers and referee reach per home club."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, hll_sketch_estimate, hll_union_agg

from vouchline.functions.literals import create_literal_df
from vouchline.functions.text import blank_if_missing
from vouchline.functions.times import format_month, to_utc_datetime
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.operators.joins import union_all
from vouchline.operators.ranking import top_per_group
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions, with_referrer
from vouchline.plans.rules import load_assessed_referrals, filter_earned_rewards
from vouchline.sources.scratch import materialize

CLUB_COLUMN = "referrer_homeclub"
ROLLUP_DIMENSIONS = (CLUB_COLUMN, "referral_source_category", "referral_month")
TOP_REFERRERS_PER_CLUB = 10

# 2**15 HyperLogLog registers give a standard error of 0.6%.
REACH_SKETCH_BITS = 15


def build_rollup(assessed_df: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of club, channel and local month.

    Rolled-up dimensions show ``ALL``, and ``rolled_up`` is the grouping ID bitmask (club 4, channel 2, month 1).
    Referrals are pre-aggregated per referrer, so the cube only expands the aggregated rows.
    """
    club_col, channel_col, month_col = ROLLUP_DIMENSIONS
    metrics = {
        "referrals": "count(*)",
        "invalid": "count_if(NOT is_business_logic_valid)",
        "valid_days": "sum(if(is_business_logic_valid, reward_days, 0))",
        "invalid_days": "sum(if(is_business_logic_valid, 0, reward_days))",
    }
    formatted_df = assessed_df.withColumns(
        {
            club_col: blank_if_missing(club_col),
            channel_col: blank_if_missing(channel_col),
            month_col: format_month("referral_at_local"),
        }
    )
    # Add a row of zeros so that empty input still produces a grand total.
    zero_row_df = create_literal_df(
        assessed_df.sparkSession,
        [[0] * len(metrics)],
        ", ".join(f"{name} bigint" for name in metrics),
    )
    return (
        union_all(
            [
                aggregate(formatted_df, [*ROLLUP_DIMENSIONS, "referrer_id"], **metrics),
                zero_row_df,
            ]
        )
        .cube(*ROLLUP_DIMENSIONS)
        .agg(
            expr("int(grouping_id()) AS rolled_up"),
            expr("count(DISTINCT referrer_id) AS referrers"),
            *(expr(f"sum({name}) AS {name}") for name in metrics),
        )
        .where("referrals > 0 OR rolled_up = 7")
        .selectExpr(
            "rolled_up",
            *ROLLUP_DIMENSIONS,
            "referrals",
            "invalid",
            "referrers",
            "valid_days",
            "invalid_days",
        )
        .fillna("ALL")
    )


def rank_referrers(
    assessed_df: DataFrame, top_n: int = TOP_REFERRERS_PER_CLUB
) -> DataFrame:
    """Return each club's top referrers by valid reward days, then reward count, with the club's total reward days."""
    rewards_df = filter_earned_rewards(assessed_df).where(f"{CLUB_COLUMN} IS NOT NULL")
    referrer_totals_df = materialize(
        aggregate(
            rewards_df,
            [CLUB_COLUMN, "referrer_id"],
            rewards="count(*)",
            reward_days="sum(reward_days)",
        )
    )
    top_referrers_df = top_per_group(
        referrer_totals_df,
        [CLUB_COLUMN],
        [desc("reward_days"), desc("rewards"), "referrer_id"],
        top_n,
        "place",
    )
    club_totals_df = aggregate(
        referrer_totals_df, [CLUB_COLUMN], club_reward_days="sum(reward_days)"
    )
    return top_referrers_df.join(club_totals_df, CLUB_COLUMN).select(
        CLUB_COLUMN,
        "place",
        "referrer_id",
        "rewards",
        "reward_days",
        "club_reward_days",
    )


def estimate_reach(referrals_df: DataFrame) -> DataFrame:
    """Estimate distinct referee phone numbers per club and UTC month, and cumulatively by merging HLL sketches."""
    monthly_df = aggregate(
        filter_without_pushdown(
            referrals_df, "referral_at IS NOT NULL AND referee_phone IS NOT NULL"
        ),
        [
            blank_if_missing(CLUB_COLUMN).alias(CLUB_COLUMN),
            format_month(to_utc_datetime("referral_at")).alias("referral_month"),
        ],
        referrals="count(*)",
        phones=f"hll_sketch_agg(referee_phone, {REACH_SKETCH_BITS})",
    )
    cumulative_window = (
        Window.partitionBy(CLUB_COLUMN)
        .orderBy("referral_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_df.withColumns(
        {
            "month_reach": hll_sketch_estimate("phones"),
            "total_reach": hll_sketch_estimate(
                hll_union_agg("phones").over(cumulative_window)
            ),
        }
    ).drop("phones")


def club_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral, fraud and reward totals by home club, channel and month, with all subtotals."""
    return build_rollup(load_assessed_referrals(spark, data_dir, with_channel=True))


def top_referrers_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's top ten referrers by valid reward days."""
    return rank_referrers(load_assessed_referrals(spark, data_dir))


def approx_referee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct referee counts per club."""
    return estimate_reach(
        with_referrer(
            clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
        )
    )

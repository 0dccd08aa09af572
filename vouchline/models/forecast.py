"""Forecast daily referral volume per club.

Each forecast is the product of the club's weekly level, its day-of-week share and the global trend. All
history is used, with exponentially decaying weights. Most clubs are too small to estimate their own weekly
seasonality or trend, so these are pooled across all clubs.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_diff, expr, get, lit, zeroifnull

from vouchline.functions.literals import array_literal
from vouchline.functions.times import to_utc_date
from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import filter_without_pushdown
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions, with_referrer
from vouchline.sources.scratch import materialize

FORECAST_START_DATE = date(2025, 12, 1)
HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8
MIN_TREND_WEEKS = 12
# Prior weight of the global weekly seasonality, equivalent to this many of a club's own recent referrals.
GLOBAL_SEASONALITY_WEIGHT = 2_000

CLUB_COLUMN = "referrer_homeclub"


@dataclass(frozen=True)
class GlobalForecast:
    """Global day-of-week shares, and a factor per forecast week that converts a weighted count to a weekly level."""

    day_shares: list[float]
    week_factors: list[float]


def _fit_global_forecast(history: DataFrame, weeks_ahead: int) -> GlobalForecast:
    """Fit a weighted linear trend to the global weekly totals. Weeks with no rows count as 0."""
    weekday_stats = (
        history.groupBy("day")
        .agg(F.sum("weighted"), expr("sum(weighted * week)"), F.min("week"))
        .collect()
    )
    volume = sum(row[1] for row in weekday_stats)
    if not volume:
        return GlobalForecast([1 / 7] * 7, [0.0] * weeks_ahead)
    weeks = np.arange(min(row[3] for row in weekday_stats), 0)
    weights = 2.0 ** (weeks / HALF_LIFE_WEEKS)
    mean_week = np.average(weeks, weights=weights)
    growth = 0.0
    if len(weeks) >= MIN_TREND_WEEKS:
        growth = (
            sum(row[2] for row in weekday_stats) / volume - mean_week
        ) / np.average((weeks - mean_week) ** 2, weights=weights)
    factors = (
        np.maximum(1 + growth * (np.arange(weeks_ahead) - mean_week), 0) / weights.sum()
    )
    day_volumes = {row[0]: row[1] for row in weekday_stats}
    return GlobalForecast(
        [day_volumes.get(day, 0.0) / volume for day in range(7)], factors.tolist()
    )


def forecast_daily(
    referrals: DataFrame,
    start_date: date = FORECAST_START_DATE,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual counts per UTC day from ``start_date`` for each club with prior referrals."""
    daily_counts = materialize(
        aggregate(
            filter_without_pushdown(
                referrals.where(f"{CLUB_COLUMN} IS NOT NULL"), "referral_at IS NOT NULL"
            ),
            [
                CLUB_COLUMN,
                date_diff(to_utc_date("referral_at"), lit(start_date)).alias("offset"),
            ],
            actual="count(*)",
        )
    )
    calendar_cols = {
        "week": expr("int(floor(offset / 7))"),
        "day": expr("pmod(offset, 7)"),
    }
    weighted_count = expr(f"actual * pow(2, week / {HALF_LIFE_WEEKS})")
    history = (
        daily_counts.where("offset < 0")
        .withColumns(calendar_cols)
        .withColumn("weighted", weighted_count)
    )
    global_forecast = _fit_global_forecast(history, horizon // 7 + 1)

    weekday_sums = ", ".join(f"sum(if(day = {day}, weighted, 0))" for day in range(7))
    club_stats = aggregate(
        history, [CLUB_COLUMN], volume="sum(weighted)", by_day=f"array({weekday_sums})"
    )
    volume = col("volume")
    prior_count = (
        get(array_literal(global_forecast.day_shares, "double"), "day")
        * GLOBAL_SEASONALITY_WEIGHT
    )
    day_share = (get("by_day", "day") + prior_count) / (
        volume + GLOBAL_SEASONALITY_WEIGHT
    )
    weekly_level = volume * get(
        array_literal(global_forecast.week_factors, "double"), "week"
    )
    forecast_days = club_stats.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS offset"
    ).withColumns(calendar_cols)
    return forecast_days.join(
        daily_counts.where("offset >= 0"), [CLUB_COLUMN, "offset"], "left"
    ).select(
        CLUB_COLUMN,
        date_add(lit(start_date), "offset").alias("forecast_date"),
        zeroifnull("actual").alias("actual"),
        F.round(weekly_level * day_share, 6).alias("forecast"),
    )


def forecast_club_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each club's daily referrals for the four weeks from 1 December 2025, using only earlier data."""
    return forecast_daily(
        with_referrer(
            clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
        )
    )

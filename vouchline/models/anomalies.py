"""Unsupervised anomaly detection that compares each referrer with the other referrers in their club."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros, when

from vouchline.functions.text import blank_if_missing, is_present
from vouchline.functions.times import MICROS_PER_HOUR, floor_to_units
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.operators.ranking import number_rows
from vouchline.plans.rules import load_assessed_referrals
from vouchline.sources.scratch import materialize

CLUB_COLUMN = "referrer_homeclub"

# Metrics to compare, as SQL aggregates over each referrer's assessed referrals.
REFERRER_METRICS = {
    "volume": "ln(count(*))",
    "success_share": "avg(int(is_successful))",
    "invalid_share": "avg(int(NOT is_business_logic_valid))",
    "reward_days_per_referral": "avg(reward_days)",
    "night_share": "count_if(hour(referral_at_local) < 6) / count(*)",
    "same_hour_share": "(count(clock_hour) - count(DISTINCT clock_hour)) / count(*)",
    "repeated_phone_share": "(count(phone) - count(DISTINCT phone)) / count(*)",
    "repeated_payment_share": "(count(payment) - count(DISTINCT payment)) / count(*)",
}

# Weight of the global prior in each club's baseline, in referrers. Stabilizes the estimates for small clubs.
GLOBAL_PRIOR_WEIGHT = 20
# Referral count at which z-scores are shrunk by half. A single referral is too little evidence of a pattern.
SHRINKAGE_REFERRALS = 4


def _z_score_sql(metric: str, global_mean: float, global_mean_square: float) -> str:
    """Build the SQL for a referrer's z-score against their club's leave-one-out baseline, with shrinkage."""
    sample_size = f"(peers + {GLOBAL_PRIOR_WEIGHT})"
    mean = f"(({metric}_sum - {metric} + {GLOBAL_PRIOR_WEIGHT * global_mean!r}D) / {sample_size})"
    mean_square = f"(({metric}_squares - pow({metric}, 2) + {GLOBAL_PRIOR_WEIGHT * global_mean_square!r}D) / {sample_size})"
    shrinkage = f"referrals / (referrals + {SHRINKAGE_REFERRALS})"
    return f"round({shrinkage} * ({metric} - {mean}) / sqrt(greatest({mean_square} - pow({mean}, 2), 1e-6)), 6)"


def rank_anomalies(assessed: DataFrame) -> DataFrame:
    """Rank referrers by the root mean square of their z-scores and report each one's most anomalous metric."""
    prepared = assessed.where("referrer_id IS NOT NULL").withColumns(
        {
            CLUB_COLUMN: blank_if_missing(CLUB_COLUMN),
            "clock_hour": floor_to_units(unix_micros("referral_at"), MICROS_PER_HOUR),
            "phone": when(is_present("referee_phone"), col("referee_phone")),
            "payment": when(is_present("transaction_key"), col("transaction_key")),
        }
    )
    referrers = materialize(
        aggregate(
            prepared,
            ["referrer_id", CLUB_COLUMN],
            referrals="count(*)",
            **REFERRER_METRICS,
        )
    )
    moment_exprs = (
        f"struct(nvl(avg({metric}), 0), nvl(avg(pow({metric}, 2)), 0)) AS {metric}"
        for metric in REFERRER_METRICS
    )
    global_moments = referrers.selectExpr(*moment_exprs).first()
    club_stats = aggregate(
        referrers,
        [CLUB_COLUMN],
        peers="count(*) - 1",
        **{f"{metric}_sum": f"sum({metric})" for metric in REFERRER_METRICS},
        **{
            f"{metric}_squares": f"sum(pow({metric}, 2))" for metric in REFERRER_METRICS
        },
    )
    z_scores = salted_lookup_join(referrers, club_stats, CLUB_COLUMN).withColumns(
        {m: expr(_z_score_sql(m, *global_moments[m])) for m in REFERRER_METRICS}
    )
    metric_structs = ", ".join(
        f"struct(abs({m}) AS size, '{m}' AS unusual_trait, {m} AS deviation)"
        for m in REFERRER_METRICS
    )
    scored = z_scores.selectExpr(
        "referrer_id",
        CLUB_COLUMN,
        "referrals",
        "peers",
        f"round(sqrt(({' + '.join(f'pow({m}, 2)' for m in REFERRER_METRICS)}) / {len(REFERRER_METRICS)}), 6) AS anomaly_score",
        f"greatest({metric_structs}) AS largest",
    ).selectExpr("* EXCEPT (largest)", "largest.unusual_trait", "largest.deviation")
    with_sort_key = scored.withColumn("normality", expr("round(-anomaly_score * 1e6)"))
    return number_rows(with_sort_key, "normality", "referrer_id", "anomaly_rank").drop(
        "normality"
    )


def referrer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all referrers, most anomalous for their club first, to surface fraud patterns that no rule covers."""
    return rank_anomalies(load_assessed_referrals(spark, data_dir))

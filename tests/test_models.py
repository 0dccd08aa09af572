"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.programme import (
    LOOKUPS,
    read_source_tables,
    make_referrals,
    write_source_tables,
)
from vouchline import queries
from vouchline.models.segments import assign_segments
from vouchline.plans.sql import CLEAN_REFERRALS_SQL, LATEST_MEMBER_SQL

SCORE_CONSTRAINTS = {
    queries.predict_conversion: "probability BETWEEN 0 AND 1",
    queries.score_fraud_risk: "risk BETWEEN 0 AND 1",
    queries.segment_referrers: "segment BETWEEN 0 AND 4",
    queries.forecast_club_referrals: "forecast BETWEEN 0 AND 1000",
    queries.referrer_anomalies: "anomaly_score BETWEEN 0 AND 1000",
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("query", SCORE_CONSTRAINTS, ids=lambda query: query.__name__)
def test_model_scores_all_edge_case_rows_and_handles_empty_input(
    spark, awkward_dir, empty_dir, query
):
    assert set(
        collect_sorted_rows(
            query(spark, awkward_dir).selectExpr(SCORE_CONSTRAINTS[query])
        )
    ) == {(True,)}
    assert query(spark, empty_dir).isEmpty()


def test_conversion_model_is_accurate_and_calibrated_after_cutoff(spark, large_dir):
    labelled_pdf = (
        queries.predict_conversion(spark, large_dir)
        .where("converted IS NOT NULL")
        .toPandas()
    )
    assert compute_roc_auc(labelled_pdf.converted, labelled_pdf.probability) >= 0.70
    assert abs(labelled_pdf.probability.mean() - labelled_pdf.converted.mean()) <= 0.05


def test_conversion_model_does_not_leak_outcomes_of_scored_referrals(
    spark, small_dir, tmp_path
):
    baseline_scores = dict(
        collect_sorted_rows(
            queries.predict_conversion(spark, small_dir), "referral_id", "probability"
        )
    )
    tables = read_source_tables(small_dir)
    for row in tables["user_referrals"]:
        if row["referral_id"] in baseline_scores:
            row.update(
                user_referral_status_id=2,
                referral_reward_id=1,
                transaction_id=None,
                updated_at=None,
            )
    rescored_df = queries.predict_conversion(
        spark, write_source_tables(tmp_path, **tables)
    )
    assert dict(
        collect_sorted_rows(rescored_df, "referral_id", "probability")
    ) == pytest.approx(baseline_scores, abs=1e-7)


def test_fraud_model_meets_auc_threshold_on_test_set(spark, large_dir):
    test_pdf = (
        queries.score_fraud_risk(spark, large_dir)
        .where("sample_role = 'test'")
        .toPandas()
    )
    assert compute_roc_auc(test_pdf.is_fraud, test_pdf.risk) >= 0.85


def test_fraud_model_does_not_leak_held_out_labels(spark, small_dir, tmp_path):
    baseline_scores = dict(
        collect_sorted_rows(
            queries.score_fraud_risk(spark, small_dir), "referral_id", "risk"
        )
    )
    tables = read_source_tables(small_dir)
    assert baseline_scores.keys() == {
        row["referral_id"] for row in tables["user_referrals"]
    }
    for row in tables["referral_reviews"]:
        if row["reviewed_at"] is None or row["reviewed_at"] >= datetime(
            2025, 10, 1, tzinfo=UTC
        ):
            row["is_fraud"] = not row["is_fraud"]
    rescored_df = queries.score_fraud_risk(
        spark, write_source_tables(tmp_path, **tables)
    )
    assert dict(
        collect_sorted_rows(rescored_df, "referral_id", "risk")
    ) == pytest.approx(baseline_scores, abs=1e-7)


def test_segments_have_low_inertia_and_assign_referrers_to_nearest_centroid(
    spark, medium_dir
):
    referrers_pdf = queries.segment_referrers(spark, medium_dir).toPandas()
    features = referrers_pdf[
        ["log_referrals", "success_share", "invalid_share"]
    ].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = referrers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_segment_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    df = spark.range(500).selectExpr(
        f"double(if(id < {distinct_points}, id, 0)) AS x", "0.1D AS constant"
    )
    assignments = set(
        collect_sorted_rows(assign_segments(df, ["x", "constant"], 5), "x", "segment")
    )
    assert len(assignments) == distinct_points
    assert {segment for _, segment in assignments} == set(
        range(min(distinct_points, 5))
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    _, counts = run_sql(
        f"""SELECT homeclub, referral_at::DATE, count(*)
        FROM ({CLEAN_REFERRALS_SQL}) JOIN ({LATEST_MEMBER_SQL}) ON user_id = referrer_id
        WHERE homeclub IS NOT NULL AND referral_at IS NOT NULL
        GROUP BY ALL""",
        large_dir,
    )
    daily_counts = Counter({(club, day): count for club, day, count in counts})
    start = date(2025, 12, 1)
    clubs = {club for club, day in daily_counts if day < start}
    trailing_means = {
        club: np.mean(
            [daily_counts[club, start - timedelta(lag)] for lag in range(1, 29)]
        )
        for club in clubs
    }
    rows = collect_sorted_rows(queries.forecast_club_referrals(spark, large_dir))
    days = [start + timedelta(offset) for offset in range(28)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(club, day, daily_counts[club, day]) for club in clubs for day in days],
    )
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error <= 0.8 * sum(
        (actual - trailing_means[club]) ** 2 for club, _, actual, _ in rows
    )


def test_forecast_extends_weekly_seasonality_and_ignores_data_after_cutoff(
    spark, tmp_path
):
    fridays = [date(2025, 11, 28) - timedelta(weeks=lag) for lag in range(20)] * 3
    rows = make_referrals(
        *(
            {"referrer_id": "u", "referral_at": str(day)}
            for day in [*fridays, *[date(2025, 12, 1)] * 50]
        )
    )
    data_dir = write_source_tables(
        tmp_path,
        user_referrals=rows,
        user_logs=[{"id": 1, "user_id": "u", "homeclub": "A"}],
    )
    for _, day, _, forecast in collect_sorted_rows(
        queries.forecast_club_referrals(spark, data_dir)
    ):
        assert forecast == pytest.approx(3 if day.weekday() == 4 else 0)


def test_anomaly_score_is_relative_to_home_club(spark, tmp_path):
    # Synthetic data: one club refers by day and the other by night. The outlier is a day-club member who refers by night.
    clubs = {
        f"{club}{number}": club for club in ("day", "night") for number in range(60)
    }
    hours = {
        member: "14" if club == "day" and member != "day7" else "02"
        for member, club in clubs.items()
    }
    rows = [
        {
            "referrer_id": member,
            "referral_at": f"2025-01-0{day} {hour}:00:00",
            "user_referral_status_id": 1,
        }
        for member, hour in hours.items()
        for day in range(1, 7)
    ]
    members = [
        {"id": n, "user_id": m, "homeclub": clubs[m], "timezone_homeclub": "UTC"}
        for n, m in enumerate(clubs)
    ]
    data_dir = write_source_tables(
        tmp_path, user_referrals=make_referrals(*rows), user_logs=members, **LOOKUPS
    )
    first, second, *_ = ranked_rows = queries.referrer_anomalies(
        spark, data_dir
    ).collect()
    assert [row.anomaly_rank for row in ranked_rows] == list(range(1, len(clubs) + 1))
    assert (first.referrer_id, first.unusual_trait) == ("day7", "night_share")
    assert first.anomaly_score > 3 * second.anomaly_score


def test_unsupervised_anomaly_scores_detect_confirmed_fraud(spark, large_dir):
    _, reviewed_referrers = run_sql(
        f"""SELECT referrer_id, avg(is_fraud::INT) > 0.5
        FROM ({CLEAN_REFERRALS_SQL}) JOIN referral_reviews USING (referral_id)
        GROUP BY referrer_id HAVING count(is_fraud) >= 3""",
        large_dir,
    )
    labels_pdf = pd.DataFrame(reviewed_referrers, columns=["referrer_id", "is_fraud"])
    scored_pdf = (
        queries.referrer_anomalies(spark, large_dir).toPandas().merge(labels_pdf)
    )
    assert compute_roc_auc(scored_pdf.is_fraud, scored_pdf.anomaly_score) >= 0.85

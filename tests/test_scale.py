"""Tests for data skew handling, partition balance, physical plans, and intermediate storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, timestamp_micros

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.programme import make_referrals as made_up_referrals
from tests.programme import write_source_tables
from vouchline import queries
from vouchline.fraud.accuracy import run_detectors
from vouchline.models.risk import build_risk_features
from vouchline.operators import ordered
from vouchline.operators.joins import GrainError, salted_lookup_join
from vouchline.operators.moving import moving_counts
from vouchline.operators.ranking import number_rows
from vouchline.plans.enrich import (
    MAX_BROADCAST_REFERRALS,
    Dimensions,
    with_log_and_payment,
    with_referrer,
)
from vouchline.plans.rules import load_assessed_referrals
from vouchline.sources import scratch
from vouchline.sources.folders import exists
from vouchline.sources.schemas import MEMBERS

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and time, and another third have a null key."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "if(id % 3 = 0, 0, pmod(hash(id), 50)) AS time",
        "if(pmod(hash(id, 1), 900) = 0, id, NULL) AS rare",
    )


@pytest.fixture
def unpaid_dir(tmp_path, configure):
    """Write synthetic referrals with null referrer, phone and transaction ID, and disable auto-broadcast and AQE."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    null_keys = dict.fromkeys(["referrer_id", "referee_phone", "transaction_id"])
    rows = [
        {**null_keys, "referral_at": f"2025-01-01T00:{n // 60:02}:{n % 60:02}Z"}
        for n in range(400)
    ]
    return write_source_tables(tmp_path, user_referrals=made_up_referrals(*rows))


def get_max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def test_ordered_group_measures_match_native_window_functions(skewed):
    window_spec = "PARTITION BY key ORDER BY time, id"
    preceding_spec = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    measures_by_sql = {
        f"bigint(row_number() OVER ({window_spec}))": ordered.row_number(),
        f"sum(time) OVER ({window_spec})": ordered.running_sum("time"),
        "count(*) OVER (PARTITION BY key)": ordered.group_size(),
        f"max(rare) OVER ({preceding_spec})": ordered.max_before("rare"),
        f"last(rare, true) OVER ({preceding_spec})": ordered.last_before("rare"),
        f"first(id) OVER ({window_spec})": ordered.first_value("id"),
        f"lead(id) OVER ({window_spec})": ordered.next_value("id"),
    }
    measures = {f"m{i}": measure for i, measure in enumerate(measures_by_sql.values())}
    result = ordered.ordered_groups(skewed, ["key"], ["time", "id"]).measure(**measures)
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(
        skewed.selectExpr("*", *measures_by_sql)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_group_is_split_across_window_partitions(skewed, configure, keys):
    configure({"spark.sql.shuffle.partitions": 16})
    groups = ordered.ordered_groups(skewed, keys, ["time", "id"])
    assert (
        groups.frame.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 12
    )


def test_number_rows_follows_sort_order_and_balances_partitions(skewed):
    numbered_df = number_rows(skewed.repartition(5), "time", "id", "number")
    rows = numbered_df.collect()
    assert [row.number for row in rows] == list(range(1, ROW_COUNT + 1))
    assert [row.time for row in rows] == sorted(row.time for row in rows)
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 4
    )


def test_number_rows_raises_on_missing_rows(skewed):
    with pytest.raises(GrainError):
        number_rows(skewed.where("id > 0"), "time", "id", "number", source=skewed)


def test_moving_counts_match_brute_force_counts(skewed):
    df = skewed.where("id < 600")
    windows = {"before": (-5, 0), "around": (-2, 3)}
    counts_df = moving_counts(
        df.withColumn("time", timestamp_micros("time")), "key", "time", "id", windows
    )
    keyed_rows = df.where("key IS NOT NULL").collect()

    def count_in_window(row, start: int, end: int) -> int:
        return sum(
            other.key == row.key and start < other.time - row.time <= end
            for other in keyed_rows
        )

    expected = [
        (row.id, *(count_in_window(row, *bounds) for bounds in windows.values()))
        for row in keyed_rows
    ]
    assert collect_sorted_rows(counts_df, "id", *windows) == expected


def test_referrer_join_uses_skew_join_after_member_aggregation(
    spark, skewed, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
    )
    attribute_exprs = [
        f"'UTC' AS {name}" for name in MEMBERS.columns if name not in ("id", "user_id")
    ]
    members_df = skewed.selectExpr("id", "key AS user_id", *attribute_exprs)
    timestamp_exprs = [
        f"timestamp_seconds(id) AS {name}" for name in ("referral_at", "updated_at")
    ]
    joined_df = with_referrer(
        skewed.selectExpr("key AS referrer_id", *timestamp_exprs),
        Dimensions({MEMBERS: members_df}),
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.selectExpr("count(*)", "count(referrer_zone)").first() == (
        ROW_COUNT,
        ROW_COUNT * 2 // 3,
    )


def test_query_uses_skew_join_without_forcing_it_or_changing_session_config(
    spark, large_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for size_setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{size_setting}", "1KB")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    original_conf = session.conf.getAll
    verdict_counts_df = (
        queries.validate_referrals(session, large_dir)
        .groupBy("is_business_logic_valid")
        .count()
    )
    assert "skew=true" in get_executed_plan(verdict_counts_df)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.enrich_referrals, "user_referral_logs"),
        (queries.check_report_constraints, "user_referral_logs"),
        (queries.data_dictionary, "user_referral_logs"),
        (queries.parse_referral_files, "referral_files"),
        (queries.member_versions, "user_logs"),
        (queries.lead_status_transitions, "lead_logs"),
    ],
)
def test_large_source_is_scanned_once(
    spark, awkward_dir, configure, stage_plans, monkeypatch, query, table
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: stage_plans.append(get_physical_plan(df)) or original_collect(df),
    )
    query(spark, awkward_dir).collect()
    assert "".join(stage_plans).count(f"/{table}.parquet") == 1
    assert not any("Expand" in plan for plan in stage_plans)


def test_salted_lookup_join_matches_keys_of_different_types(spark):
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'nothing') AS t(id, name)")
    assert collect_sorted_rows(
        salted_lookup_join(spark.sql("VALUES 1L, NULL AS t(id)"), lookup_df, "id")
    ) == [(1, "one"), (None, None)]


def test_report_joins_avoid_forced_broadcast_and_single_partition(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(queries.enrich_referrals(spark, small_dir))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_dimension_filter_broadcasts_referrals_only_within_row_limit(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    referrals_df = queries.clean_referrals(spark, small_dir)
    dimensions = Dimensions.read(spark, small_dir)
    assert "SortMergeJoin" not in get_physical_plan(
        dimensions.limited_to(referrals_df, referrals_df.count()).payments
    )
    assert (
        dimensions.limited_to(referrals_df, MAX_BROADCAST_REFERRALS + 1) is dimensions
    )


def test_cleaning_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        queries.clean_transactions(spark, small_dir)
    )


def test_scans_prune_unused_columns(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(queries.localize_referrals(spark, small_dir)),
    )
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [
        ["referral_id", "referral_at", "referrer_id", "updated_at"],
        ["id", "user_id", "timezone_homeclub"],
    ]


@pytest.mark.parametrize("query", [queries.profile_table, queries.profile_top_values])
def test_profiles_reuse_exchange_and_apply_window_limit_before_shuffle(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert "ReusedExchange" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    scratch.get_checkpoint_root(spark)
    configure({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3 and list(
        tmp_path.glob("*/rdd-*")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_release_deletes_files_only_for_original_materialized_dataframe(
    spark, tmp_path
):
    materialized_df = scratch.materialize(spark.range(3))
    external_df = scratch.write_parquet(spark.range(3), str(tmp_path))
    scratch.release_materialized(materialized_df.select("id"), external_df)
    assert materialized_df.count() == external_df.count() == 3
    assert (
        scratch.materialize_and_release(
            materialized_df, materialized_df.where("id > 0")
        ).count()
        == 2
    )
    assert not any(exists(spark, file) for file in materialized_df.inputFiles())


def test_null_join_keys_do_not_skew_partitions(spark, unpaid_dir):
    referrals_df = queries.clean_referrals(spark, unpaid_dir)
    dimensions = Dimensions.read(spark, unpaid_dir)
    assert (
        get_max_partition_fraction(with_log_and_payment(referrals_df, dimensions)) < 0.4
    )
    assert get_max_partition_fraction(with_referrer(referrals_df, dimensions)) < 0.4
    flags_df = run_detectors(
        load_assessed_referrals(spark, unpaid_dir),
        queries.clean_members(spark, unpaid_dir),
    )
    assert get_max_partition_fraction(flags_df) < 0.4


def test_null_keys_do_not_skew_risk_feature_partitions(spark, unpaid_dir):
    features_df = build_risk_features(
        load_assessed_referrals(spark, unpaid_dir),
        queries.clean_members(spark, unpaid_dir),
    )
    assert get_max_partition_fraction(features_df) < 0.4

"""Tests for incremental tables: failure recovery, idempotent batches and compaction. All rows are synthetic."""

import pytest
from pyspark import StorageLevel

from tests.compare import assert_matches_sql, collect_sorted_rows, count_shuffled_rows
from tests.programme import (
    LOOKUPS,
    write_inbox_file,
    read_source_tables,
    make_referrals,
    write_source_tables,
)
from vouchline.functions.literals import create_literal_df
from vouchline.incremental.members import get_member_table, update_members
from vouchline.incremental.referrals import (
    get_merged_files_table,
    newest_versions,
    get_referral_table,
    update_referrals,
)
from vouchline.incremental.sql import LATEST_REFERRALS_SQL, REFRESHED_VERDICTS_SQL
from vouchline.incremental.verdicts import refresh, update_verdicts, get_verdict_table
from vouchline.plans.enrich import Dimensions
from vouchline.plans.extracts import parse_accepted_referrals
from vouchline.sources.catalog import read_extract_files
from vouchline.sources.extracts import split_records
from vouchline.sources.scratch import computed_once
from vouchline.sources.stored import UpsertTable, TimedTable


def test_upsert_table_reads_correctly_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected_states = [{}]
    for batch_no, keys in enumerate(["ab", "bc", "c", "", "ad"]):
        table.upsert(
            create_literal_df(
                spark, [(key, batch_no) for key in keys], "key string, version int"
            ),
            batch_no,
        )
        expected_states.append(expected_states[-1] | dict.fromkeys(keys, batch_no))
    reopened_table = UpsertTable(spark, str(tmp_path), ["key"])
    for before_batch in range(1, 6):
        assert collect_sorted_rows(reopened_table.read(before_batch)) == sorted(
            expected_states[before_batch].items()
        )
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch_no=0",
        "batch_no=3",
    ]


def test_time_range_table_deletes_rows_and_compacts_batches(spark, tmp_path):
    table = TimedTable(spark, str(tmp_path), "id", fan_in=2)
    for batch_no in range(7):
        inserts_df = spark.range(10 * batch_no, 10 * batch_no + 2)
        deletes_df = spark.range(60).where(f"id = {10 * batch_no - 10}")
        table.write(inserts_df, deletes_df, batch_no)
    for before_batch, expected_dir_count in {
        1: 1,
        2: 1,
        3: 2,
        4: 1,
        6: 2,
        7: 3,
    }.items():
        df = table.read(before_batch)
        assert collect_sorted_rows(df) == sorted(
            [
                (10 * before_batch - 10,),
                *((10 * batch_no + 1,) for batch_no in range(before_batch)),
            ]
        )
        assert (
            len({file.rpartition("/")[0] for file in df.inputFiles()})
            == expected_dir_count
        )
    assert spark.read.parquet(str(tmp_path / "batch_no=3")).count() == 5


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(0, 2), 0)
    table.upsert(spark.range(2, 4), 1)
    (tmp_path / "changes" / "batch_no=1" / "_SUCCESS").unlink()
    assert (table.next_batch_no(), collect_sorted_rows(table.read())) == (
        1,
        [(0,), (1,)],
    )
    table.upsert(spark.range(1, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_referral_merge_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_merge = UpsertTable.merge

    def fail_after_first_merge(table, rows, combine):
        if get_merged_files_table(table).next_batch_no():
            raise InterruptedError
        original_merge(table, rows, combine)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "merge", fail_after_first_merge)
        update_referrals(spark, awkward_dir, str(tmp_path))
    resumed_df = update_referrals(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df.drop("line_no"), LATEST_REFERRALS_SQL, awkward_dir)

    table = get_referral_table(spark, str(tmp_path))
    batch_count = table.next_batch_no()
    assert batch_count == 1 + get_merged_files_table(table).next_batch_no()
    update_referrals(spark, awkward_dir, str(tmp_path))
    assert table.next_batch_no() == batch_count
    table.merge(
        parse_accepted_referrals(split_records(read_extract_files(spark, awkward_dir))),
        newest_versions,
    )
    assert collect_sorted_rows(
        table.read(), *resumed_df.columns
    ) == collect_sorted_rows(resumed_df)


@pytest.mark.parametrize(
    "first_to_arrive", [slice(3), slice(3, None)], ids=["in order", "lowest ids last"]
)
def test_verdicts_update_as_files_arrive_and_refresh_is_idempotent(
    spark, awkward_dir, tmp_path, first_to_arrive
):
    store_dir = str(tmp_path / "store")
    tables = read_source_tables(awkward_dir)
    tables["referral_files"] = sorted(
        tables["referral_files"], key=lambda file: file["file_id"]
    )[first_to_arrive]
    update_verdicts(
        spark, write_source_tables(tmp_path / "earlier", **tables), store_dir
    )
    assert_matches_sql(
        update_verdicts(spark, awkward_dir, store_dir),
        REFRESHED_VERDICTS_SQL,
        awkward_dir,
    )
    referrals_df = get_referral_table(spark, store_dir).read()
    assert_matches_sql(
        update_referrals(spark, awkward_dir, store_dir).drop("line_no"),
        LATEST_REFERRALS_SQL,
        awkward_dir,
    )
    assert (
        refresh(
            get_verdict_table(spark, store_dir),
            referrals_df,
            Dimensions.read(spark, awkward_dir),
        )
        == 0
    )


def test_new_verdict_table_is_refreshed_without_rereading_dimensions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def corrupt_dimensions_and_update(*args):
        for name in ("user_referral_logs", "user_logs", "paid_transactions"):
            (tmp_path / "in" / f"{name}.parquet").write_text(
                "spoilt for the test, so that reading it again would fail"
            )
        return update_referrals(*args)

    monkeypatch.setattr(
        "vouchline.incremental.verdicts.update_referrals", corrupt_dimensions_and_update
    )
    data_dir = write_source_tables(tmp_path / "in", **read_source_tables(awkward_dir))
    assert_matches_sql(
        update_verdicts(spark, data_dir, str(tmp_path / "store")),
        REFRESHED_VERDICTS_SQL,
        awkward_dir,
    )


def test_refresh_preserves_duplicate_and_null_ids_and_scans_verdicts_once(
    spark, tmp_path, configure, stage_plans
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    pending = {"user_referral_status_id": 1}
    rewarded = {"user_referral_status_id": 1, "referral_reward_id": 1}
    rows = make_referrals(
        pending,
        {**rewarded, "referral_id": "r0"},
        {**pending, "referral_id": None},
        pending,
    )
    files = [
        {
            "file_id": 1,
            "content": "referral_id,user_referral_status_id\nr0,3\nr9,1\n,1",
        },
        {"file_id": 2},
    ]
    store_dir = str(tmp_path / "store")
    update_verdicts(
        spark,
        write_source_tables(tmp_path / "earlier", user_referrals=rows, **LOOKUPS),
        store_dir,
    )
    data_dir = write_source_tables(
        tmp_path / "later", user_referrals=rows, referral_files=files, **LOOKUPS
    )
    stage_plans.clear()
    referrals_df = update_referrals(spark, data_dir, store_dir)
    assert (
        refresh(
            get_verdict_table(spark, store_dir),
            referrals_df,
            Dimensions.read(spark, data_dir),
        )
        == 2
    )
    scan_count = "".join(stage_plans).count("/verdicts/snapshots/")
    assert collect_sorted_rows(update_verdicts(spark, data_dir, store_dir)) == [
        ("r0", True, "", False, "reward on pending/failed referral", "flipped"),
        ("r0", True, "", True, "", "same"),
        ("r3", True, "", True, "", "same"),
        ("r9", True, "", None, None, "new"),
        (None, True, "", True, "", "same"),
    ]
    assert scan_count == 1


def test_computed_once_unpersists_on_failure_unless_cached_by_caller(spark):
    uncached_df = spark.range(71)
    cached_df = spark.range(72).persist(StorageLevel.MEMORY_ONLY)
    with pytest.raises(InterruptedError), computed_once([uncached_df, cached_df]):
        assert uncached_df.storageLevel == StorageLevel.DISK_ONLY
        raise InterruptedError
    assert (uncached_df.storageLevel, cached_df.storageLevel) == (
        StorageLevel.NONE,
        StorageLevel.MEMORY_ONLY,
    )
    cached_df.unpersist()


def test_late_snapshot_updates_only_older_fields_without_rereading_history(
    spark, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    initial_rows = [
        {"id": 1, "user_id": "u", "name": "old", "homeclub": "A"},
        {"id": 9, "user_id": "u", "homeclub": "C"},
    ]
    write_inbox_file(inbox_dir, "user_logs", "first", initial_rows)
    update_members(spark, str(inbox_dir), store_dir)
    (inbox_dir / "user_logs" / "first.parquet").write_text(
        "spoilt for the test, so that reading it again would fail"
    )
    write_inbox_file(
        inbox_dir,
        "user_logs",
        "late",
        [{"id": 5, "user_id": "u", "name": "new", "homeclub": "B"}, {"id": 6}],
    )
    write_inbox_file(inbox_dir, "user_logs", "repeat", initial_rows)
    members_df = update_members(spark, str(inbox_dir), store_dir)
    assert collect_sorted_rows(members_df, "user_id", "id", "name", "homeclub") == [
        ("u", 9, "new", "C")
    ]
    assert get_member_table(spark, store_dir).receipts() == [
        "first.parquet",
        "late.parquet",
        "repeat.parquet",
    ]


def test_merge_does_not_shuffle_unaffected_rows(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    table = UpsertTable(spark, str(tmp_path), ["id"])
    shuffled_row_counts = []
    table.upsert(spark.range(5_000).selectExpr("id", "1L AS total"), 0)

    def sum_totals(df):
        totals_df = df.groupBy("id").sum("total").toDF("id", "total")
        shuffled_row_counts.append(count_shuffled_rows(totals_df))
        return totals_df

    for _ in range(3):
        table.merge(
            spark.range(4_990, 5_010).selectExpr("id", "1L AS total"), sum_totals
        )
    assert collect_sorted_rows(table.read()) == [
        (key, (key < 5_000) + 3 * (key >= 4_990)) for key in range(5_010)
    ]
    assert 0 < max(shuffled_row_counts) < 500

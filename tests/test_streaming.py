"""Streaming jobs under crashes and late rows. All rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.programme import write_inbox_file, read_source_tables
from vouchline.cli import main
from vouchline.functions.literals import create_literal_df
from vouchline.plans.sql import COLLAPSED_LOGS_SQL
from vouchline.sources.catalog import DataFolder
from vouchline.sources.schemas import REFERRALS, TRANSACTIONS
from vouchline.sources.stored import BatchTable, TimedTable
from vouchline.streaming import sql
from vouchline.streaming.activity import ReferralWindows, ReferrerSessions
from vouchline.streaming.alerts import ReferralAlerts
from vouchline.streaming.audit_log import LogCollapse, LogIngest
from vouchline.streaming.matching import PaymentMatcher
from vouchline.streaming.profile import FeedProfile

EXPECTED_RESULT_SQL = {
    LogIngest: sql.INGESTED_LOGS_SQL,
    LogCollapse: COLLAPSED_LOGS_SQL,
    ReferralAlerts: sql.REFERRAL_ALERTS_SQL,
    ReferralWindows: sql.REFERRAL_WINDOWS_SQL,
    ReferrerSessions: sql.REFERRER_SESSIONS_SQL,
    PaymentMatcher: sql.MATCHED_PAYMENTS_SQL,
    FeedProfile: sql.FEED_PROFILE_SQL,
}


@pytest.mark.parametrize(
    "job_type", EXPECTED_RESULT_SQL, ids=lambda job_type: job_type.__name__
)
def test_a_crash_between_storing_and_committing_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, job_type
):
    inbox = tmp_path / "inbox"
    tables = read_source_tables(awkward_dir)

    def new_job():
        static = [DataFolder(spark, awkward_dir)] if job_type is ReferralAlerts else []
        return job_type(spark, str(tmp_path / "job"), *static)

    def store_and_crash(batch, batch_no):
        new_job().store(batch, batch_no)
        raise InterruptedError

    for table in job_type.sources:
        write_inbox_file(inbox, table.name, "first", tables[table.name][0::2])
    new_job().start(str(inbox)).awaitTermination()

    for table in job_type.sources:
        write_inbox_file(inbox, table.name, "second", tables[table.name][1::2])
    crashing = new_job()
    crashing.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        crashing.start(str(inbox)).awaitTermination()

    new_job().start(str(inbox)).awaitTermination()
    assert_matches_sql(new_job().result(), EXPECTED_RESULT_SQL[job_type], awkward_dir)


def test_late_referrals_join_two_sessions_and_move_their_start(spark, tmp_path):
    job = ReferrerSessions(spark, str(tmp_path / "job"))

    def sessions_after(name: str, *clocks: str) -> list[tuple]:
        rows = [
            {
                "referral_id": clock,
                "referrer_id": "u",
                "referral_at": f"2025-01-01 {clock}:00",
            }
            for clock in clocks
        ]
        write_inbox_file(tmp_path, "user_referrals", name, rows)
        job.start(str(tmp_path)).awaitTermination()
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for _, start, end, count, _ in collect_sorted_rows(job.result())
        ]

    on_time = sessions_after(
        "first", "10:00", "10:10", "10:20", "11:20", "11:25", "11:55"
    )
    assert on_time == [("10:00", "10:20", 3), ("11:20", "11:55", 3)]
    assert sessions_after("late", "10:50", "09:30", "08:59") == [("09:30", "11:55", 8)]
    assert sessions_after("onward", "12:25", "20:00", "20:30") == [
        ("09:30", "12:25", 9)
    ]
    assert sessions_after("third", "21:00") == [
        ("09:30", "12:25", 9),
        ("20:00", "21:00", 3),
    ]


def test_a_small_batch_raises_the_same_alerts_as_a_large_one(
    spark, small_dir, tmp_path
):
    job = ReferralAlerts(spark, str(tmp_path / "job"), DataFolder(spark, small_dir))
    rows = sorted(
        read_source_tables(small_dir)["user_referrals"],
        key=lambda row: row["user_referral_status_id"] != 2,
    )
    few = [row for row in rows if row["transaction_id"] is None][:10] + [
        r for r in rows if r["transaction_id"]
    ][:10]
    for name, batch in {
        "few": few,
        "rest": [row for row in rows if row not in few],
    }.items():
        write_inbox_file(tmp_path, "user_referrals", name, batch)
        job.start(str(tmp_path)).awaitTermination()
    assert_matches_sql(job.result(), sql.REFERRAL_ALERTS_SQL, small_dir)


def test_a_pair_appears_once_both_sides_have_arrived(spark, tmp_path):
    def pairs_after(name: str, claimed: str, paid: str) -> list[tuple]:
        claim = {
            "referral_id": name,
            "transaction_id": claimed,
            "referral_at": "2025-01-01",
        }
        payment = {
            "transaction_id": paid,
            "transaction_status": "PAID",
            "transaction_at": "2025-02-01",
        }
        write_inbox_file(tmp_path, "user_referrals", name, [claim])
        write_inbox_file(tmp_path, "paid_transactions", name, [payment])
        folder = str(tmp_path)
        assert (
            main(
                [
                    "stream",
                    "match-payments",
                    folder,
                    f"{folder}/store",
                    "--output",
                    folder,
                ]
            )
            == 0
        )
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "match-payments.parquet"))
        )

    times = (datetime(2025, 1, 1), datetime(2025, 2, 1), 31 * 86_400_000)
    assert pairs_after("r1", claimed="t1", paid="t2") == []
    assert pairs_after("r2", claimed="t2", paid="t1") == [
        ("r1", "t1", *times),
        ("r2", "t2", *times),
    ]


@pytest.fixture
def rows_read(monkeypatch):
    """The stored rows, retired ones included, that meet the filter of each read of a timed table."""
    counts, read = [], TimedTable.read

    def counting_read(table, before, condition="true"):
        counts.append(
            table._folders.read(table._in_use(before)).where(condition).count()
        )
        return read(table, before, condition)

    monkeypatch.setattr(TimedTable, "read", counting_read)
    return counts


def store(job, batch_no: int, **rows: list[dict]) -> None:
    """Hand a job one batch of raw rows, without starting a stream."""
    cells = {
        table: [[row.get(name) for name in table.columns] for row in rows[table.name]]
        for table in job.sources
    }
    tables = {
        table: create_literal_df(job.spark, values, table.schema)
        for table, values in cells.items()
    }
    job.store(job.changes(tables), batch_no)


def test_an_always_busy_referrer_does_not_make_batches_reread_their_history(
    spark, tmp_path, rows_read, monkeypatch
):
    job = ReferrerSessions(spark, str(tmp_path))
    start = datetime(2025, 1, 1)
    opened = []
    read = BatchTable.read

    def noting_read(table, batches):
        opened.append((table.path, batches))
        return read(table, batches)

    monkeypatch.setattr(BatchTable, "read", noting_read)
    for day in range(5):
        times = [start + timedelta(days=day, minutes=20 * step) for step in range(72)]
        rows = [
            {"referrer_id": "u", "referral_at": str(at), "referee_phone": f"{at.hour}"}
            for at in times
        ]
        store(job, day, user_referrals=rows)
    assert rows_read == [1, 1, 1, 1]
    assert [batches for path, batches in opened if path.endswith("phones")] == [
        [day] for day in range(5)
    ]
    assert collect_sorted_rows(job.result()) == [("u", start, times[-1], 5 * 72, 24)]


def test_matched_claims_are_retired_and_a_late_row_reads_only_its_own_days(
    spark, tmp_path, rows_read
):
    job = PaymentMatcher(spark, str(tmp_path))

    def claim(year: int) -> dict:
        return {
            "referral_id": f"r{year}",
            "transaction_id": f"t{year}",
            "referral_at": f"{year}-01-01",
        }

    def payment(year: int) -> dict:
        return {
            "transaction_id": f"t{year}",
            "transaction_status": "PAID",
            "transaction_at": f"{year}-01-09",
        }

    store(
        job,
        0,
        **{
            REFERRALS.name: list(map(claim, range(2001, 2011))),
            TRANSACTIONS.name: [payment(2005)],
        },
    )
    store(
        job,
        1,
        **{REFERRALS.name: [], TRANSACTIONS.name: [payment(2001), payment(2010)]},
    )
    assert rows_read == [2]
    assert collect_sorted_rows(job.result(), "referral_id") == [
        ("r2001",),
        ("r2005",),
        ("r2010",),
    ]
    waiting = collect_sorted_rows(job.waiting.read(2, "NOT is_payment"), "referral_id")
    assert waiting == [
        (f"r{year}",) for year in (2002, 2003, 2004, 2006, 2007, 2008, 2009)
    ]

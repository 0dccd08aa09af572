"""Query tests on a small synthetic dataset with hand-computed results, covering boundary conditions and ties."""

from datetime import datetime

import pytest
from pyspark.sql.functions import least, lit

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.programme import (
    LOOKUPS,
    read_source_tables,
    make_referrals,
    write_source_tables,
)
from vouchline import queries
from vouchline.operators.ranking import number_rows
from vouchline.plans.report import ROW_NUMBER_COLUMN
from vouchline.quality.zones import write_repaired_sources

JAKARTA = "Asia/Jakarta"
MAKASSAR = "Asia/Makassar"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def may_datetime(day: int, *time_parts: int) -> datetime:
    return datetime(2025, 5, day, *time_parts)


SOURCE_DATA = {
    "user_referrals": make_referrals(
        *table(
            "referrer_id referee_id referee_phone referral_source referral_at user_referral_status_id"
            " referral_reward_id transaction_id",
            ("u", "l", "p", " lead", "2025-05-03", 2, 1, "t0"),
            ("u", "x", "p", "Lead / Draft Transaction", "2025-05-03", 2, 1, "t0"),
            ("u", "u", None, "misleading", "2025-05-04", 2, 2, "t1"),
            ("v", "l", None, "USER SIGN UP", "2025-04-30T20:00:00Z", 1, None, "t2"),
            ("w", None, None, "Lead", "2025-05-03", 9, 1, None),
            ("u", None, None, "user  sign up", "2025-07-01", 2, 3, "t3"),
            ("u", None, None, "Lead", "2025-05-31T10:00:00Z", 2, 1, "t4"),
            (None, None, None, None, "soon", 2, 1, "t5"),
        )
    ),
    "paid_transactions": [
        {
            "row_pos": index,
            "transaction_status": "PAID",
            "transaction_type": "NEW",
            **row,
        }
        for index, row in enumerate(
            table(
                "transaction_id transaction_at timezone_transaction transaction_location",
                ("t0", "2025-05-03T00:00:10Z", JAKARTA, "A"),
                ("t1", "2025-05-04T00:00:00.500Z", JAKARTA, "a"),
                ("t2", "2025-05-01T00:00:00Z", JAKARTA, "B"),
                ("t3", "2025-06-30T23:59:59Z", JAKARTA, None),
                ("t4", "2025-05-31T16:00:00Z", MAKASSAR, "A"),
                ("t5", "2025-05-09", "WIB", "A"),
            )
        )
    ],
    "user_referral_logs": table(
        "id user_referral_id source_transaction_id created_at is_reward_granted",
        (1, "r0", "t0", "2025-05-06", "true"),
        (2, "r0", None, "2025-05-04", "1"),
        (3, "r0", None, "2025-05-04", "false"),
        (3, "r0", None, "2025-05-04", "false"),
        (4, "r1", "T0", "2025-05-04", "yes"),
        (5, "r6", None, "2025-06-01", "true"),
        (6, "r7", None, "2025-06-01", "true"),
        (7, "gone", None, "never", "true"),
        (8, "N/A", None, "2025-06-01", "true"),
    ),
    "user_logs": table(
        "id user_id phone_number homeclub timezone_homeclub",
        (1, "u", "old", "A", JAKARTA),
        (2, "u", None, "A", None),
        (3, "u", "new", None, JAKARTA),
        (4, "u", "old", "A", JAKARTA),
        (4, "u", "old", "A", JAKARTA),
        (5, "v", None, "B", MAKASSAR),
        (6, None, None, "B", " "),
    ),
    "lead_logs": table(
        "id lead_id source_category created_at current_status timezone_location",
        (1, "l", None, "2025-05-09", "joined", "UTC"),
        (2, "l", "offline", "2025-05-01", "opened", "UTC"),
        (3, "l", "online", "2025-05-03", "OPENED", "UTC"),
        (4, "l", None, "2025-05-03", "contacted", "UTC"),
        (4, "l", None, "2025-05-03", "contacted", "UTC"),
    ),
    "referral_reviews": table(
        "referral_id is_fraud",
        ("r0", True),
        ("r1", True),
        ("r2", False),
        ("r4", None),
        ("unknown", True),
    ),
    **LOOKUPS,
}

EXPECTED = {
    queries.audit_rules: [
        *((f"r{i}", False, False, False, False, False, 0) for i in (0, 1, 2, 6, 7)),
        ("r3", False, False, True, False, False, 1),
        ("r4", True, True, False, False, False, 2),
        ("r5", False, False, False, True, True, 2),
    ],
    queries.source_category: [
        ("r0", "Lead", "Offline", "Offline"),
        ("r1", "Lead / Draft Transaction", None, "Offline"),
        ("r2", "Misleading", None, None),
        ("r3", "User Sign Up", "Offline", "Online"),
        ("r4", "Lead", None, "Unknown"),
        ("r5", "User  Sign Up", None, None),
        ("r6", "Lead", None, "Unknown"),
        ("r7", None, None, None),
    ],
    queries.verdict_policy_gaps: [
        ("r1", "undocumented_grant_check", "Berhasil", False, 10),
        ("r2", "grant_without_log", "Berhasil", True, 0),
        ("r3", "signal_ignored", "Menunggu", True, 0),
    ],
    queries.month_rule_by_clock: [
        ("r3", may_datetime(1, 4), may_datetime(1, 7), True, True, False),
        (
            "r5",
            datetime(2025, 7, 1, 7),
            datetime(2025, 7, 1, 6, 59, 59),
            True,
            True,
            False,
        ),
        ("r6", may_datetime(31, 17), datetime(2025, 6, 1), False, True, True),
    ],
    queries.check_grain: [
        ("user_referral_logs", 8, 11, 1, 4, False),
        ("user_logs", 8, 28, 5, 5, False),
        ("lead_logs", 8, 16, 2, 5, False),
        *(
            (name, 8, 8, 0, 1, True)
            for name in (
                "paid_transactions",
                "user_referral_statuses",
                "referral_rewards",
            )
        ),
    ],
    queries.source_census: [
        ("user_referrals", "referral_id", 8, 8, 0, 8, 1),
        ("user_referral_logs", "user_referral_id", 9, 8, 1, 5, 4),
        ("user_logs", "user_id", 7, 6, 1, 2, 5),
        ("lead_logs", "lead_id", 5, 4, 0, 1, 5),
        ("paid_transactions", "transaction_id", 6, 6, 0, 6, 1),
        ("user_referral_statuses", "id", 3, 3, 0, 3, 1),
        ("referral_rewards", "id", 4, 4, 0, 4, 1),
    ],
    queries.orphan_keys: [
        ("user_referrals", "referrer_id", 1, 6, 1, 1),
        ("user_referrals", "referee_id", 4, 2, 2, 2),
        ("user_referrals", "transaction_id", 1, 7, 0, 0),
        ("user_referrals", "user_referral_status_id", 0, 7, 1, 1),
        ("user_referrals", "referral_reward_id", 1, 7, 0, 0),
        ("user_referral_logs", "user_referral_id", 1, 7, 1, 1),
        ("user_referral_logs", "source_transaction_id", 7, 1, 1, 1),
    ],
    queries.conversion_delay: [
        ("", 1, 0.5, 0.5, 0.5, 0.5),
        ("Offline", 2, 10.0, 10.0, 10.0, 10.0),
        ("Online", 1, *[4 * 3600.0] * 4),
        ("Unknown", 1, *[6 * 3600.0] * 4),
    ],
    queries.member_versions: [
        ("u", 1, 1, 3, "old", "A", None, None),
        ("u", 2, 3, 4, "new", "A", None, None),
        ("u", 3, 4, None, "old", "A", None, None),
        ("v", 1, 5, None, None, "B", None, None),
    ],
    queries.lead_status_transitions: [
        ("Opened", "Contacted", 1, 1, 2 * 86_400.0),
        ("Contacted", "Joined", 1, 1, 6 * 86_400.0),
    ],
    queries.lead_state_at_referral: [
        ("r0", 3, "Contacted", None, may_datetime(3)),
        ("r3", 0, None, None, None),
    ],
    queries.reward_grant_history: [
        ("r0", 2, 1, may_datetime(4), True),
        *((name, 1, 0, datetime(2025, 6, 1), True) for name in ("r6", "r7")),
    ],
    queries.settle_rewards: [
        ("r1", "u", "pay", 10, 10, 0),
        ("r2", "u", "pay", 0, 0, 0),
        ("r6", "u", "take_back", 10, -10, 0),
        ("r7", None, "hold", 10, 0, None),
    ],
    queries.rule_accuracy: [
        ("invalid_verdict", 5, 1, 0, 1, 1, 1.0, 0.5),
        ("reward_on_wrong_status", 1, 0, 0, 2, 1, None, 0.0),
        ("reward_without_transaction", 1, 0, 0, 2, 1, None, 0.0),
        ("paid_but_unrewarded", 1, 0, 0, 2, 1, None, 0.0),
        ("successful_but_unrewarded", 1, 0, 0, 2, 1, None, 0.0),
        ("transaction_came_first", 1, 0, 0, 2, 1, None, 0.0),
        ("self_referral", 1, 0, 1, 2, 0, 0.0, 0.0),
        ("repeated_referee", 1, 1, 0, 1, 1, 1.0, 0.5),
        ("reused_transaction", 2, 2, 0, 0, 1, 1.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("worked"), **SOURCE_DATA)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(collect_sorted_rows(query(spark, data_dir)), EXPECTED[query])


def test_constraint_violations(spark, data_dir):
    violations = collect_sorted_rows(queries.check_report_constraints(spark, data_dir))
    assert len(violations) == 21
    assert [row for row in violations if row[2]] == [
        ("allowed", "referral_source", 4),
        ("allowed", "referral_status", 1),
        ("code", "referral_id", 8),
        ("hash", "referee_phone", 2),
        ("hash", "referrer_id", 7),
        ("hash", "referrer_phone_number", 5),
        ("lead_only", "referee_id", 3),
        ("needs_grant", "reward_granted_at", 1),
        ("present", "referral_source_category", 3),
        ("present", "updated_at", 8),
        ("upper_case", "transaction_location", 1),
    ]


@pytest.mark.parametrize(
    "query", [queries.check_report_constraints, queries.data_dictionary]
)
def test_duplicate_row_numbers_are_reported_as_violations(
    spark, data_dir, monkeypatch, query
):
    def number_rows_capped_at_five(*args):
        return number_rows(*args).withColumn(
            ROW_NUMBER_COLUMN, least(ROW_NUMBER_COLUMN, lit(5))
        )

    monkeypatch.setattr(
        "vouchline.plans.report.number_rows", number_rows_capped_at_five
    )
    assert (
        dict(collect_sorted_rows(query(spark, data_dir), "column_name", "violations"))[
            ROW_NUMBER_COLUMN
        ]
        == 3
    )


def test_rule_book_counts_referrals_per_signal(spark, data_dir):
    signals_df = queries.rule_book(spark, data_dir).where("rule_kind <> 'condition'")
    assert [
        count for _, count in collect_sorted_rows(signals_df, "position", "referrals")
    ] == [2, 1, 5, 1, 1, 1, 1, 1]


def test_club_rollup_counts_distinct_referrers(spark, data_dir):
    assert collect_sorted_rows(
        queries.club_rollup(spark, data_dir).where("rolled_up IN (3, 6, 7)")
    ) == [
        (3, "", "ALL", "ALL", 2, 2, 1, 0, 20),
        (3, "A", "ALL", "ALL", 5, 3, 1, 10, 20),
        (3, "B", "ALL", "ALL", 1, 0, 1, 0, 0),
        (6, "ALL", "ALL", "", 2, 2, 1, 0, 20),
        (6, "ALL", "ALL", "2025-05", 5, 2, 2, 10, 20),
        (6, "ALL", "ALL", "2025-07", 1, 1, 1, 0, 0),
        (7, "ALL", "ALL", "ALL", 8, 5, 3, 10, 40),
    ]


def test_drift_compares_only_with_previous_calendar_month(spark, data_dir):
    drift_df = queries.profile_monthly_drift(spark, data_dir).where(
        "column_name = 'referral_reward_id'"
    )
    assert_same_rows(
        collect_sorted_rows(drift_df.drop("column_name")),
        [
            ("2025-04", 1, 1, 0, None),
            ("2025-05", 5, 0, 2, 1.0),
            ("2025-07", 1, 0, 1, None),
        ],
    )


def test_timeline_breaks_ties_by_event_type_and_id_and_sorts_null_timestamps_last(
    spark, data_dir
):
    assert collect_sorted_rows(
        queries.referral_timeline(spark, data_dir)
        .where("referral_id = 'r0'")
        .drop("referral_id")
    ) == [
        (1, "lead", "2", may_datetime(1), "Opened", None),
        (2, "lead", "3", may_datetime(3), "Opened", 172_800),
        (3, "lead", "4", may_datetime(3), "Contacted", 0),
        (4, "referred", "r0", may_datetime(3), "Lead", 0),
        (5, "payment", "t0", may_datetime(3, 0, 0, 10), "Paid", 10),
        (6, "log", "2", may_datetime(4), "true", 86_390),
        (7, "log", "3", may_datetime(4), "false", 0),
        (8, "log", "1", may_datetime(6), "true", 172_800),
        (9, "lead", "1", may_datetime(9), "Joined", 259_200),
        (10, "updated", "r0", None, "Berhasil", None),
    ]


def test_timezone_repair_requires_strict_majority_and_is_idempotent(
    spark, data_dir, tmp_path
):
    first_run_dir, second_run_dir = (
        write_source_tables(tmp_path / name) for name in ("once", "twice")
    )
    assert collect_sorted_rows(
        write_repaired_sources(spark, data_dir, first_run_dir)
    ) == [
        ("paid_transactions", "t5", "A", "Wib", JAKARTA, 0.75),
        ("user_logs", "2", "A", None, JAKARTA, 0.75),
        ("user_logs", "6", "B", "", None, None),
    ]
    assert collect_sorted_rows(
        write_repaired_sources(spark, first_run_dir, second_run_dir), "row_key"
    ) == [("6",)]
    expected_members = read_source_tables(data_dir)["user_logs"]
    expected_members[1]["timezone_homeclub"] = JAKARTA
    assert read_source_tables(first_run_dir)[
        "user_logs"
    ] == expected_members and read_source_tables(second_run_dir) == read_source_tables(
        first_run_dir
    )
    with pytest.raises(ValueError, match="folder of their own"):
        write_repaired_sources(spark, data_dir, f"{data_dir}/")

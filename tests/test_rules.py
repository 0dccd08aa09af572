"""Tests for referral validation and history deduplication, using synthetic rows and hand-computed results."""

from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows
from tests.programme import LOOKUPS, write_source_tables
from vouchline import queries

# A successful referral that meets every condition. Each case overrides some of its fields or removes a row.
VALID_BASELINE = {
    "referral": {
        "referral_at": "2024-05-01T05:17:31Z",
        "user_referral_status_id": 2,
        "referral_reward_id": 1,
    },
    "member": {
        "timezone_homeclub": "Asia/Jakarta",
        "membership_expired_date": "2024-09-02",
        "is_deleted": "false",
    },
    "log": {"created_at": "2024-05-02T05:00:00Z", "is_reward_granted": "true"},
    "payment": {
        "transaction_status": "PAID",
        "transaction_type": "NEW",
        "transaction_at": "2024-05-02T04:49:01.497Z",
        "timezone_transaction": "Asia/Jakarta",
    },
}
FALLBACK_REASON = "multiple conditions"
MAY_END = "2024-05-31T16:30:00.000Z"

CASES = {
    "all conditions hold": ({}, ""),
    "no reward": ({"referral": {"referral_reward_id": None}}, "no reward value"),
    "reward of zero days": ({"referral": {"referral_reward_id": 3}}, "no reward value"),
    "reward of half a day": ({"referral": {"referral_reward_id": 2}}, ""),
    "payment named only by the log": (
        {"referral": {"transaction_id": None}},
        "no transaction id",
    ),
    "blank payment id": (
        {"referral": {"transaction_id": " "}},
        "no transaction id; txn_status=nan; txn_type=nan",
    ),
    "unpaid": ({"payment": {"transaction_status": "UNPAID"}}, "txn_status=Unpaid"),
    "rejoining": ({"payment": {"transaction_type": "REJOIN"}}, "txn_type=Rejoin"),
    "paid at once": (
        {"payment": {"transaction_at": "2024-05-01T05:17:31Z"}},
        "transaction before referral",
    ),
    "paid a millisecond later": (
        {"payment": {"transaction_at": "2024-05-01T05:17:31.001Z"}},
        "",
    ),
    "still May in Jakarta": ({"payment": {"transaction_at": MAY_END}}, ""),
    "June in Makassar": (
        {
            "payment": {
                "transaction_at": MAY_END,
                "timezone_transaction": "Asia/Makassar",
            }
        },
        FALLBACK_REASON,
    ),
    "a year later": (
        {"payment": {"transaction_at": "2025-05-02T00:00:00Z"}},
        FALLBACK_REASON,
    ),
    "bad payment zone": (
        {"payment": {"timezone_transaction": "Bad/Zone"}},
        FALLBACK_REASON,
    ),
    "expired that day": (
        {"member": {"membership_expired_date": "2024-05-01"}},
        FALLBACK_REASON,
    ),
    "expiry is UTC midnight": (
        {
            "member": {"membership_expired_date": "2024-05-01"},
            "referral": {"referral_at": "2024-04-30T23:00:00Z"},
        },
        "",
    ),
    "expiry unknown": ({"member": {"membership_expired_date": None}}, ""),
    "referrer deleted": ({"member": {"is_deleted": "1"}}, FALLBACK_REASON),
    "referrer unknown": ({"member": None}, FALLBACK_REASON),
    "not granted": ({"log": {"is_reward_granted": "false"}}, "reward not granted"),
    "grant unreadable": ({"log": {"is_reward_granted": "yes"}}, "reward not granted"),
    "no log": ({"log": None}, ""),
    "pending with reward": (
        {"referral": {"user_referral_status_id": 1}},
        "reward on pending/failed referral",
    ),
    "failed without reward": (
        {"referral": {"user_referral_status_id": 3, "referral_reward_id": None}},
        "",
    ),
    "status unknown": (
        {"referral": {"user_referral_status_id": 9}},
        "unknown status: nan",
    ),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    def build_rows(entity: str, order_column: str, *id_columns: str) -> list[dict]:
        return [
            {
                order_column: index,
                **dict.fromkeys(id_columns, name),
                **VALID_BASELINE[entity],
                **overrides.get(entity, {}),
            }
            for index, (name, (overrides, _)) in enumerate(CASES.items())
            if overrides.get(entity, {}) is not None
        ]

    return write_source_tables(
        tmp_path_factory.mktemp("cases"),
        user_referrals=build_rows(
            "referral", "row_pos", "referral_id", "referrer_id", "transaction_id"
        ),
        user_logs=build_rows("member", "id", "user_id"),
        user_referral_logs=build_rows(
            "log", "id", "user_referral_id", "source_transaction_id"
        ),
        paid_transactions=build_rows("payment", "row_pos", "transaction_id"),
        **LOOKUPS,
    )


def test_validation_returns_expected_verdict_and_reason(spark, cases_dir):
    verdicts = collect_sorted_rows(queries.validate_referrals(spark, cases_dir))
    expected = {name: (reason == "", reason) for name, (_, reason) in CASES.items()}
    assert {
        name: (is_valid, reason) for name, _, is_valid, reason in verdicts
    } == expected


def test_fallback_reasons_map_to_root_causes(spark, cases_dir):
    assert collect_sorted_rows(
        queries.unnamed_failure_causes(spark, cases_dir).drop("reward_days")
    ) == [
        ("June in Makassar", "paid_in_another_month", False),
        ("a year later", "paid_in_another_month", False),
        ("bad payment zone", "no_payment_zone", True),
        ("expired that day", "membership_expired", False),
        ("referrer deleted", "account_deleted", False),
        ("referrer unknown", "no_referrer_zone", True),
    ]


def test_report_uses_local_timestamps_and_integer_reward_days(spark, cases_dir):
    report = {
        row.referral_id: row
        for row in queries.referral_report(spark, cases_dir).collect()
    }
    assert list(report) == list(CASES)
    mixed_timezone_row = report["June in Makassar"]
    assert (mixed_timezone_row.referral_at, mixed_timezone_row.transaction_at) == (
        "2024-05-01 12:17:31",
        "2024-06-01 00:30:00",
    )
    fractional_reward_row = report["reward of half a day"]
    assert (
        fractional_reward_row.num_reward_days,
        fractional_reward_row.is_business_logic_valid,
    ) == (0, True)
    log_payment_row = report["payment named only by the log"]
    assert (log_payment_row.transaction_id, log_payment_row.transaction_status) == (
        "",
        "Paid",
    )
    assert report["not granted"].reward_granted_at == "2024-05-02 12:00:00"


def test_history_deduplication_resolves_each_column_independently(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path,
        user_referral_logs=[
            {
                "id": 2,
                "user_referral_id": "r",
                "created_at": "2025-01-02",
                "is_reward_granted": "true",
            },
            {
                "id": 1,
                "user_referral_id": "r",
                "created_at": "2025-01-01",
                "source_transaction_id": "t",
            },
        ],
        user_logs=[
            {"id": 2, "user_id": "u", "homeclub": "B"},
            {
                "id": 1,
                "user_id": "u",
                "homeclub": "A",
                "name": "x",
                "timezone_homeclub": "UTC",
            },
        ],
        lead_logs=[
            {
                "id": 3,
                "lead_id": "l",
                "source_category": "online",
                "created_at": "2025-01-01",
            },
            {
                "id": 2,
                "lead_id": "l",
                "source_category": "offline",
                "created_at": "2025-01-02",
            },
            {"id": 1, "lead_id": "l"},
        ],
    )
    assert collect_sorted_rows(queries.collapse_referral_logs(spark, source_dir)) == [
        ("r", 1, "t", datetime(2025, 1, 1), True)
    ]
    assert collect_sorted_rows(
        queries.latest_member(spark, source_dir), "id", "name", "homeclub"
    ) == [(2, "x", "B")]
    assert collect_sorted_rows(queries.member_zone(spark, source_dir)) == [
        ("u", None, "UTC")
    ]
    assert collect_sorted_rows(
        queries.first_lead(spark, source_dir), "id", "source_category"
    ) == [(1, "Offline")]

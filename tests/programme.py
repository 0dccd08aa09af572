"""Builders for small referral programme test datasets. All IDs, names, phone numbers and malformed lines are synthetic."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vouchline.sources.schemas import REFERRAL_FIELDS, SOURCE_TABLES, ColumnKind

SCHEMAS = {
    table.name: pa.schema(
        (name, pa.int64() if kind is ColumnKind.INTEGER else pa.string())
        for name, kind in table.columns.items()
    )
    for table in SOURCE_TABLES
} | {
    "referral_files": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "content": pa.string()}
    ),
    "referral_reviews": pa.schema(
        {
            "referral_id": pa.string(),
            "reviewed_at": pa.timestamp("us", "UTC"),
            "is_fraud": pa.bool_(),
        }
    ),
}

LOOKUPS = {
    "user_referral_statuses": [
        {"id": 1, "description": "Menunggu"},
        {"id": 2, "description": "BERHASIL"},
        {"id": 3, "description": "tidak berhasil ", "created_at": "soon"},
    ],
    "referral_rewards": [
        {"id": 1, "reward_value": "10 days"},
        {"id": 2, "reward_value": "0.5 day"},
        {"id": 3, "reward_value": "0 days"},
        {"id": 4, "reward_value": "free towel"},
    ],
}


def write_source_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet files. Omitted tables are empty and omitted values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_source_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the source tables in the format accepted by :func:`write_source_tables`."""
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def write_inbox_file(
    inbox_dir: Path, table_name: str, file_stem: str, rows: list[dict]
) -> None:
    """Write raw rows as one Parquet file in the table's inbox directory."""
    (inbox_dir / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        inbox_dir / table_name / f"{file_stem}.parquet",
    )


def make_referrals(*rows: dict) -> list[dict]:
    """Build referral rows with default IDs r0, r1, ... in file order."""
    return [
        {"referral_id": f"r{index}", "row_pos": index, **row}
        for index, row in enumerate(rows)
    ]


# Covers ties, exact hour and day intervals, month ends in several time zones, a DST gap and unparseable strings.
_TIMES = [
    *["2025-05-01T05:17:31Z"] * 4,
    "2025-05-01T12:17:31+07:00",
    "2025-05-01T05:17:31.000001Z",
    "2025-05-01T05:47:31Z",
    "2025-05-01 06:17:31",
    "2025-05-02T05:17:31Z",
    "2025-04-30T16:30:00Z",
    "2025-04-30T23:59:59.999Z",
    "2025-03-09T02:30:00Z",
    "2025-10-04T16:30:00Z",
    "2025-12-02",
    " 2025-05-03\t",
    "1969-12-31T23:59:59.5Z",
    "2025-02-30T00:00:00Z",
    "01/05/2025 10:00",
    "N/A",
    None,
]
_PAYMENT_TIMES = [
    *["2025-05-20T01:00:00.250Z"] * 20,
    "2025-05-31T16:30:00.000Z",
    "2025-06-01T05:17:31Z",
    *_TIMES,
]
_ZONES = [
    *["Asia/Jakarta"] * 6,
    " asia/MAKASSAR",
    "UTC",
    "utc",
    "Australia/Adelaide",
    "+07:00",
    "  ",
    None,
]
_FLAGS = ["true", "TRUE", "1", "false", "0", "yes", " true", "nan", None]
_CLUBS = ["NORTH", "NORTH", "SOUTH", "south ", "ALL", "ÉST", "", None]
_SOURCES = [
    "User Sign Up",
    "\tdraft TRANSACTION\xa0",
    "lead",
    "Lead / Draft Transaction",
    "misleading ad",
    'note: "blue",\r\nkiosk\\lobby 🎉',
    " ",
    "null",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    """Write a dataset with frequent ties, missing values, duplicates and dirty data, with each key skewed to one hot value."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_key(prefix: str, cardinality: int) -> str | None:
        dirty_key = choice(
            [
                None,
                "null",
                " ",
                " nan",
                f"{prefix.upper()}1",
                f"{prefix}\U0001f600",
                f"{prefix}\uff5e",
            ]
        )
        return rng.choices(
            [f"{prefix}0", f"{prefix}{rng.randrange(cardinality)}", dirty_key],
            [4, 7, 1],
        )[0]

    def make_rows_with_ids(count: int, id_column: str, make_row) -> list[dict]:
        return [
            {id_column: row_id, **make_row(index)}
            for index, row_id in enumerate(rng.sample(range(-99, 10**6), count))
        ]

    def make_rows_with_duplicates(count: int, make_row) -> list[dict]:
        rows = make_rows_with_ids(count, "id", make_row)
        return rows + rng.sample(rows, count // 10) + rows[:1] * (count // 3)

    def make_referral(index: int) -> dict:
        return {
            "referral_id": f"r{index}",
            "referral_at": choice(_TIMES),
            "referee_id": make_skewed_key("u", 160),
            "referee_name": choice(
                ["0123456789abcdef0123456789abcdef", "Pat Example", None]
            ),
            "referee_phone": make_skewed_key("p", 60),
            "referral_reward_id": choice([1, 1, 1, 2, 3, 4, 9, None]),
            "referral_source": choice(_SOURCES),
            "referrer_id": make_skewed_key("u", 50),
            "transaction_id": make_skewed_key("t", 90),
            "updated_at": choice(_TIMES),
            "user_referral_status_id": choice([1, 2, 2, 2, 2, 3, 9, None]),
        }

    def make_referral_log(_) -> dict:
        return {
            "user_referral_id": make_skewed_key("r", 330),
            "source_transaction_id": choice([None, None, make_skewed_key("t", 90)]),
            "created_at": choice(_TIMES),
            "is_reward_granted": choice(_FLAGS),
        }

    def make_member_snapshot(_) -> dict:
        return {
            "user_id": make_skewed_key("u", 45),
            "name": choice(["a", "b", None]),
            "phone_number": make_skewed_key("p", 60),
            "homeclub": choice(_CLUBS),
            "timezone_homeclub": choice(_ZONES),
            "membership_expired_date": choice(
                [*["2030-01-01"] * 4, "2025-05-01", "frozen", None]
            ),
            "is_deleted": choice([*["false"] * 12, *_FLAGS]),
        }

    def make_lead(_) -> dict:
        return {
            "lead_id": make_skewed_key("u", 120),
            "source_category": choice(["online", "OFFLINE ", " ", None]),
            "created_at": choice(_TIMES),
            "preferred_location": choice(_CLUBS),
            "timezone_location": choice(_ZONES),
            "current_status": choice(
                ["opened", "Opened", "follow-up", "LOST", " ", None]
            ),
        }

    def make_payment(index: int) -> dict:
        return {
            "transaction_id": f"t{index}",
            "transaction_status": choice(
                [*["PAID"] * 6, " paid", "UNPAID", "held; see note", None]
            ),
            "transaction_at": choice(_PAYMENT_TIMES),
            "transaction_location": choice(_CLUBS),
            "timezone_transaction": choice(_ZONES),
            "transaction_type": choice([*["NEW"] * 6, "REJOIN", "add-on", "NA"]),
        }

    def format_csv_cell(value) -> str:
        text = "" if value is None else str(value)
        return choice(
            [
                *[text] * 6,
                f"{text}.0" if isinstance(value, int) else text,
                '"' + text.replace('"', '""') + '"',
            ]
        )

    def make_extract_file(_) -> dict:
        header = rng.sample([*REFERRAL_FIELDS, "desk", "Referral_ID", "updated_at"], 12)
        records = [
            {**make_referral(rng.randrange(280, 320)), "desk": choice([7, "-8", "2.5"])}
            for _ in range(12)
        ]
        lines = [
            ",".join(format_csv_cell(record.get(name)) for name in header)
            for record in records
        ]
        lines += ["", "cut,short", 'stray " quote', "," * 11]
        rng.shuffle(lines)
        content = choice(["", "\ufeff"]) + choice(["\n", "\r\n"]).join(
            [",".join(header), *lines]
        )
        return {"file_name": "extract.csv", "content": content}

    files = make_rows_with_ids(8, "file_id", make_extract_file)
    edge_case_contents = [
        None,
        "",
        "",
        "\nr1",
        '"bad,header\nr1',
        "referral_id",
        "referral_id\nr1\r",
        files[0]["content"],
    ]
    files += [
        {"file_id": 10**6 + n, "file_name": "odd.csv", "content": text}
        for n, text in enumerate(edge_case_contents)
    ]
    valid_payment = {
        "transaction_status": "PAID",
        "transaction_type": "NEW",
        "timezone_transaction": "UTC",
    }
    payments = make_rows_with_ids(80, "row_pos", make_payment)
    payments[0] |= {**valid_payment, "transaction_at": _PAYMENT_TIMES[0]}
    valid_member = {
        "timezone_homeclub": "Asia/Jakarta",
        "membership_expired_date": "2030-01-01",
        "is_deleted": "0",
    }
    review_times = [
        datetime(2025, 6, 1, tzinfo=UTC),
        datetime(2025, 10, 1, tzinfo=UTC),
        None,
    ]
    return write_source_tables(
        data_dir,
        user_referrals=make_rows_with_ids(300, "row_pos", make_referral),
        user_referral_logs=make_rows_with_duplicates(400, make_referral_log),
        user_logs=[
            *make_rows_with_duplicates(150, make_member_snapshot),
            {"id": 10**6, "user_id": "u0", **valid_member},
        ],
        lead_logs=make_rows_with_duplicates(200, make_lead),
        paid_transactions=payments,
        referral_files=files,
        referral_reviews=[
            {
                "referral_id": f"r{index}",
                "reviewed_at": choice(review_times),
                "is_fraud": choice([True, False, False, None]),
            }
            for index in range(270, 310)
        ],
        **LOOKUPS,
    )

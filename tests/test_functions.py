"""Tests for the scalar column functions, using explicit cases and Python's string and time zone handling as references.

The malformed values are synthetic.
"""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from tests.compare import collect_sorted_rows
from vouchline.functions import text, times, zones
from vouchline.plans.cleaning import clean_table, clean_tables
from vouchline.sources.catalog import DataFolder
from vouchline.sources.schemas import MEMBERS, REFERRALS, REWARDS, SOURCE_TABLES

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def apply(spark, function, values):
    """Apply a column function to each string value and return the results in input order."""
    input_table = pa.table(
        {"place": range(len(values)), "value": pa.array(values, pa.string())}
    )
    result_df = (
        spark.createDataFrame(input_table)
        .repartition(2)
        .withColumn("value", function("value"))
    )
    return [result for _, result in collect_sorted_rows(result_df)]


CASES = {
    text.null_if_missing: {
        **dict.fromkeys(text.MISSING_TOKENS),
        **{value: value for value in (" null", "Null", " ", "NAN", "0")},
    },
    text.label: {
        "o'neil 3rd walk-IN": "O'Neil 3Rd Walk-In",
        "\tuser  sign UP\xa0\n": "User  Sign Up",
        "PAID ": "Paid",
        "part_paid": "Part_Paid",
        "CAFÉ 友a 🎉x": "Café 友A 🎉X",
        "  ": "",
    },
    text.parse_flag: {
        **dict.fromkeys(["true", "True", "TRUE", "1"], True),
        **dict.fromkeys(["false", "False", "FALSE", "0"], False),
        **dict.fromkeys(["yes", "t", "tRuE", " true", "1.0"]),
    },
    text.first_number: {
        "10 days": 10,
        "1.5 d": 1.5,
        "-5 days": 5,
        "1,000": 1,
        ".5": 5,
        "7. x": 7,
        "towel": None,
    },
    text.parse_integer: {
        "2": 2,
        "2.0": 2,
        "-3": -3,
        "2.5": None,
        "x": None,
        "9" * 20: None,
    },
    text.value_shape: {
        "2025-03-09T11:20:05Z": "9-9-9A9:9:9A",
        "0f" * 16: "hash",
        "0f" * 16 + "\n": "9a" * 16 + "\n",
    },
    zones.repair_zone: {
        " asia/JAKARTA": "Asia/Jakarta",
        "UTC\xa0": "UTC",
        "utc": "Utc",
        "WIB": "Wib",
    },
    zones.usable_zone: {
        **{name: name for name in ("UTC", "America/Port-au-Prince", "EST")},
        **dict.fromkeys(
            ["Utc", "", "+07:00", "GMT+7", "PST", "Z", "localtime", "SystemV/EST5"]
        ),
    },
    times.parse_instant: {
        "2024-05-01T12:00:00+07:00": datetime(2024, 5, 1, 5),
        "2024-05-01 12:00:00.5-03:30": datetime(2024, 5, 1, 15, 30, 0, 500_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2024-05-01T12:00:00Z": datetime(2024, 5, 1, 12),
        "2024-05-01T12:00:00+07:00\t": datetime(2024, 5, 1, 5),
        **dict.fromkeys(
            [
                "2024-05-01T12:00:00ZZ",
                "2024-05-01T12:00:00+07:00Z",
                "2024-05-01T12:00:00 Z",
            ]
        ),
        "\xa02024-02-29\n": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-01-01T24:00:00Z", "2025-01-01T23:59:60Z", "0000-01-01"]
        ),
        **dict.fromkeys(
            [
                "2025",
                "2025-1-1",
                "2025-01-01T10:00",
                "2025-01-01Z",
                "2025-01-01T10:00:00.1234567",
                "now",
            ]
        ),
    },
}


@pytest.mark.parametrize("mode", ["CODEGEN_ONLY", "NO_CODEGEN"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function_returns_expected_values(spark, configure, function, mode):
    configure(
        {
            "spark.sql.codegen.factoryMode": mode,
            "spark.sql.codegen.wholeStage": mode == "CODEGEN_ONLY",
        }
    )
    cases = {None: None, **CASES[function]}
    assert dict(zip(cases, apply(spark, function, list(cases)), strict=True)) == cases


@hypothesis_settings
@given(
    st.lists(
        st.text("aZ 9'-_\t\n\xa0\u3000éÉßǆǅŉﬁªİ友🎉𐐨", max_size=12),
        min_size=60,
        max_size=60,
    )
)
def test_label_matches_python_strip_and_title(spark, values):
    assert apply(spark, text.label, values) == [
        value.strip().title() for value in values
    ]


def test_label_handles_long_strings(spark):
    long_text = " walk-IN, then  paid.\n" * 20_000
    assert apply(spark, text.label, [long_text]) == [long_text.strip().title()]


@hypothesis_settings
@given(
    st.lists(
        st.datetimes(datetime(1990, 1, 1), datetime(2037, 1, 1)),
        min_size=40,
        max_size=40,
    )
)
def test_to_local_datetime_matches_zoneinfo(spark, instants):
    zone = "Australia/Adelaide"
    iso_strings = [instant.isoformat() for instant in instants]
    local_times = apply(
        spark,
        lambda value: times.to_local_datetime(times.parse_instant(value), lit(zone)),
        iso_strings,
    )
    assert local_times == [
        t.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for t in instants
    ]


def test_to_local_datetime_accepts_all_supported_time_zones(spark):
    def convert_epoch(zone):
        return times.to_local_datetime(
            timestamp_seconds(lit(0)), zones.usable_zone(zone)
        )

    assert None not in apply(spark, convert_epoch, zones.zone_names())


def test_format_datetime_preserves_time_in_session_zone_dst_gap(spark):
    def format_as_utc(value):
        return times.format_datetime(times.to_utc_datetime(times.parse_instant(value)))

    assert apply(spark, format_as_utc, ["2025-03-09T02:30:00.999Z", None]) == [
        "2025-03-09 02:30:00",
        "",
    ]


def test_clean_table_skips_missing_columns_and_handles_undeclared_columns(spark):
    raw_df = spark.sql(
        "SELECT ' lead' referral_source, ' a b' desk, ' a b' Coach_Name, ' a b' desk_id, 'NA' homeclub"
    )
    assert collect_sorted_rows(clean_table(raw_df, REFERRALS)) == [
        ("Lead", "A B", " a b", " a b", None)
    ]
    assert clean_table(
        spark.sql("SELECT 'UTC' AS timezone_homeclub"), MEMBERS
    ).columns == ["timezone_homeclub"]


def test_clean_tables_cleans_all_sources_including_lookups(spark, small_dir):
    tables = clean_tables(DataFolder(spark, small_dir))
    assert tuple(tables) == SOURCE_TABLES
    assert (
        dict(tables[REWARDS].dtypes).items()
        >= {"created_at": "timestamp", "num_reward_days": "double"}.items()
    )

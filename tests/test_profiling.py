"""Tests for profiling edge cases, constraint suggestions, and the accuracy of approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import get_physical_plan, collect_sorted_rows, run_sql
from tests.programme import read_source_tables
from vouchline import queries
from vouchline.functions.literals import create_literal_df
from vouchline.functions.text import MISSING_TOKENS, format_decimal
from vouchline.jobs.sql import CATALOG_PROFILE_SQL
from vouchline.operators.cells import unpivot_to_cells
from vouchline.plans.sql import (
    CLEAN_REFERRAL_LOGS_SQL,
    CLEAN_REFERRALS_SQL,
    LATEST_MEMBER_SQL,
)
from vouchline.profiling.columns import (
    FILE_ORDER_COLUMN,
    profile_parquet,
    profile_tables,
)
from vouchline.profiling.overlap import compute_column_overlaps
from vouchline.profiling.sketches import JOIN_COLUMNS
from vouchline.profiling.suggestions import draft_constraints
from vouchline.sources.schemas import GROWING_TABLES


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_profile_supports_arbitrary_types_and_column_names(spark, tmp_path):
    spark.sql("""
        VALUES (0D, 10, true, TIMESTAMP '2025-03-09T02:30:00.5Z', map(1, 2), 'null', string(NULL), 1.5),
            (-0D, 9, false, TIMESTAMP '2025-03-09T02:30:00.7Z', NULL, '', NULL, 1.5),
            (double('nan'), 9, NULL, NULL, map(1, 2), '🎉', NULL, NULL)
        AS t(zero, `a.b c`, flag, at, pairs, value, nothing, column_no)
        """).write.parquet(str(tmp_path / "t"))
    assert collect_sorted_rows(
        profile_parquet(spark, str(tmp_path / "t")).drop(
            "data_type", "total_rows", "sample_values"
        )
    ) == [
        ("a.b c", 0, 2, 9, 10, None, None),
        ("at", 1, 2, None, None, "2025-03-09 02:30:00", "2025-03-09 02:30:00"),
        ("column_no", 1, 1, 1.5, 1.5, None, None),
        ("flag", 1, 2, None, None, "False", "True"),
        ("nothing", 3, 0, None, None, None, None),
        ("pairs", 1, 1, None, None, "N/A", "N/A"),
        ("value", 0, 3, None, None, "", "🎉"),
        ("zero", 1, 1, 0, 0, None, None),
    ]


def test_null_percentages_round_half_to_even(spark):
    df = spark.range(4_000).selectExpr(
        "if(id < 1, NULL, 0) AS a", "if(id < 3, NULL, 0) AS b"
    )
    assert collect_sorted_rows(
        profile_tables({"t": df}), "column_name", "null_pct"
    ) == [("a", 0.02), ("b", 0.08)]


def test_statistics_and_samples_use_single_pass_over_value_counts(spark):
    profile_df = profile_tables(
        {
            "t": spark.range(100).selectExpr(
                "id", "string(id % 7) AS text", f"-id AS {FILE_ORDER_COLUMN}"
            )
        }
    )
    assert [row.sample_values for row in profile_df.collect()] == [
        "99 | 98 | 97",
        "1 | 0 | 6",
    ]
    assert get_physical_plan(profile_df).count("functions=[count(1), min(") == 1


@pytest.mark.parametrize("groups_in_memory", [128, 1])
@pytest.mark.parametrize("tasks", [1, 16])
def test_profile_of_nulls_duplicates_and_ties_is_independent_of_partitioning(
    spark, configure, tasks, groups_in_memory
):
    configure(
        {
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": groups_in_memory,
        }
    )
    rows = [
        (0, None, None),
        (1, "z", 10),
        (1, "z", 10),
        (1, "", 9),
        (2, "m", None),
        (3, "b", 10),
        (None, "a", -1),
    ]
    df = create_literal_df(
        spark, rows, f"{FILE_ORDER_COLUMN} bigint, text string, number bigint"
    )
    df = df.selectExpr("*", "string(NULL) AS nothing", "'x' AS constant")
    profile_df = profile_tables({"t": df, "empty": df.select("text").limit(0)})
    assert collect_sorted_rows(profile_df.drop("data_type", "null_pct")) == [
        ("empty", "text", 0, 0, 0, None, None, ""),
        ("t", "constant", 7, 0, 1, "x", "x", "x"),
        ("t", "nothing", 7, 7, 0, None, None, ""),
        ("t", "number", 7, 2, 3, "-1", "10", "9 | 10 | -1"),
        ("t", "text", 7, 1, 5, "", "z", " | z | m"),
    ]


def test_column_overlaps_support_more_than_64_columns(spark):
    wide_df = spark.range(1).selectExpr(*(f"'{i % 69}' AS c{i}" for i in range(70)))
    overlaps = collect_sorted_rows(
        compute_column_overlaps(unpivot_to_cells({"t": wide_df}))
    )
    assert overlaps == [
        ("t.c0", "t.c69", 1, 1, 1, 1.0),
        ("t.c69", "t.c0", 1, 1, 1, 1.0),
    ]


def test_constraint_suggestions_tolerate_a_few_invalid_values(spark):
    # Synthetic data: 1% of the values in each constrained column are invalid.
    df = spark.range(200).selectExpr(
        "if(id < 2, 'not hashed', md5(string(id))) AS key",
        "if(id < 2, 'typo', array(' paid', 'PAID', 'unpaid')[int(id % 3)]) AS status",
        "if(id < 2, NULL, string(date_add(DATE '2025-01-01', int(id)))) AS day",
        "if(id % 2 = 0, NULL, 'note ' || id % 80) AS note",
    )
    constraints_df = draft_constraints({"t": df})
    assert collect_sorted_rows(
        constraints_df, "column_name", "constraint_name", "definition", "violations"
    ) == [
        ("day", "format", "date", 0),
        ("day", "required", "a value on every row", 2),
        ("key", "format", "hash", 2),
        ("key", "required", "a value on every row", 0),
        ("key", "unique", "no value twice", 1),
        ("status", "allowed_values", "Paid | Unpaid", 2),
        ("status", "required", "a value on every row", 0),
    ]


def test_allowed_values_constraint_includes_all_thirty_categories(spark):
    constraints_df = draft_constraints(
        {"t": spark.range(300).selectExpr("id % 30 AS code")}
    )
    allowed_values_df = constraints_df.where("constraint_name = 'allowed_values'")
    assert collect_sorted_rows(allowed_values_df, "definition", "violations") == [
        (" | ".join(map(str, range(30))), 0)
    ]


def test_samples_fall_back_to_three_smallest_values_without_file_order(spark, tmp_path):
    df = spark.sql(
        "VALUES (10, 'b'), (9, NULL), (100, 'b'), (9, 'a'), (11, 'a') AS t(n, s)"
    )
    df.write.parquet(str(tmp_path / "t.parquet"))
    profile_df = queries.profile_table(spark, str(tmp_path), "t")
    assert collect_sorted_rows(profile_df, "column_name", "sample_values") == [
        ("n", "9 | 10 | 11"),
        ("s", "a | b"),
    ]


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    expected = [
        "900.0",
        "-0.5",
        "0.0000001",
        "-0.00012",
        "12345678.9",
        "0.30000000000000004",
        "2" + "0" * 23 + ".0",
    ]
    expected += ["0.0", "NaN", "-Infinity", None]
    df = create_literal_df(spark, enumerate(expected), "place int, text string")
    assert collect_sorted_rows(
        df.select("place", format_decimal(df["text"].cast("double")))
    ) == list(enumerate(expected))


def test_suggested_constraints_match_documented_constraints(
    spark, medium_dir, empty_dir
):
    constraints = {
        tuple(row[:3]): row.definition
        for row in queries.suggest_constraints(spark, medium_dir).collect()
    }
    assert (
        constraints["user_referrals", "referral_source", "allowed_values"]
        == "Draft Transaction | Lead | User Sign Up"
    )
    assert constraints["user_logs", "timezone_homeclub", "format"] == "zone"
    assert ("user_referrals", "referral_id", "unique") in constraints
    assert ("user_referrals", "transaction_id", "required") not in constraints
    assert queries.suggest_constraints(spark, empty_dir).isEmpty()


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_estimates_are_within_tolerance_and_null_counts_are_exact(
    spark, data_dir
):
    _, exact_rows = run_sql(
        f"""SELECT table_name, column_name, total_rows, null_count, distinct_count FROM ({CATALOG_PROFILE_SQL})
        WHERE table_name IN {tuple(table.name for table in GROWING_TABLES)}""",
        data_dir,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_profile_distinct(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4] and is_close(approx_row[4], exact_row[4])


def test_approx_hot_keys_includes_all_frequent_keys_and_excludes_rare_keys(
    spark, data_dir
):
    tables = read_source_tables(data_dir)
    hot_keys = collect_sorted_rows(queries.approx_hot_keys(spark, data_dir))
    for table, column in (
        (table.name, column)
        for table, columns in JOIN_COLUMNS.items()
        for column in columns
    ):
        counts = Counter(
            row[column]
            for row in tables[table]
            if row[column] not in (None, *MISSING_TOKENS)
        )
        total, column_hot_keys = counts.total(), [
            row[1:] for row in hot_keys if row[0] == f"{table}.{column}"
        ]
        assert {value for value, *_ in column_hot_keys} >= {
            value for value, count in counts.items() if count >= total / 100
        }
        for value, estimate, value_count in column_hot_keys:
            assert (
                value_count == total
                and abs(estimate - counts[value]) <= total / 200 <= counts[value]
            )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, rows = run_sql(
        f"""SELECT is_reward_granted, floor(epoch(created_at - referral_at))::BIGINT
        FROM (SELECT DISTINCT * FROM ({CLEAN_REFERRAL_LOGS_SQL}))
        JOIN ({CLEAN_REFERRALS_SQL}) ON referral_id = user_referral_id
        WHERE created_at - referral_at IS NOT NULL""",
        data_dir,
    )
    delays = defaultdict(list)
    for is_granted, delay in rows:
        delays[
            {True: "granted", False: "not_granted", None: "unknown"}[is_granted]
        ].append(delay)
    estimates = collect_sorted_rows(queries.approx_log_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (state, p) for state in sorted(delays) for p in (25, 50, 75, 90, 99)
    ]
    for state, percentile, count, delay in estimates:
        ranks = range(
            bisect_left(delays[state], delay) + 1,
            bisect_right(delays[state], delay) + 1,
        )
        assert count == len(delays[state])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 1 + count / 200
        )


def test_monthly_and_cumulative_reach_estimates_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT coalesce(homeclub, ''), strftime(referral_at, '%Y-%m'), list(referee_phone)
        FROM ({CLEAN_REFERRALS_SQL}) LEFT JOIN ({LATEST_MEMBER_SQL}) ON user_id = referrer_id
        WHERE referral_at IS NOT NULL AND referee_phone IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    seen_phones = defaultdict(set)
    for row, (club, month, phones) in zip(
        collect_sorted_rows(queries.approx_referee_reach(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        seen_phones[club].update(phones)
        assert row[:3] == (club, month, len(phones))
        assert is_close(row[3], len(set(phones))) and is_close(
            row[4], len(seen_phones[club])
        )

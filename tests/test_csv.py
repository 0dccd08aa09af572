"""Tests for reading and writing CSV. All edge-case cells and malformed lines are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.programme import write_source_tables
from vouchline.functions.literals import create_literal_df
from vouchline.jobs.extracts import EXTRACTS_NAME, write_extracts
from vouchline.plans.history import first_lead
from vouchline.session import temporary_defaults
from vouchline.sources import csv_records
from vouchline.sources.catalog import read_extract_files, read_source
from vouchline.sources.csv_files import read_csv, write_csv
from vouchline.sources.extracts import LINES_PER_BLOCK, split_records
from vouchline.sources.schemas import LEADS, REFERRALS, REWARDS
from vouchline.sources.scratch import materialize

EDGE_CASE_CELLS = [
    " a ",
    " ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "\tÉ友🎉",
    "x" * 50_000,
]
ROWS = [(cell, f"{index:02}", cell) for index, cell in enumerate(EDGE_CASE_CELLS)]


@pytest.fixture
def cut_into_blocks(spark, monkeypatch):
    """Return a function that sets the block size for CSV text scans. Derived scratch tables keep their usual split size."""

    def set_block_size(block_bytes: int) -> list[int]:
        block_counts = []

        def materialize_in_blocks(df):
            has_text_scan = "FileScan text" in get_physical_plan(df)
            with temporary_defaults(
                spark,
                (
                    {"spark.sql.files.maxPartitionBytes": block_bytes}
                    if has_text_scan
                    else {}
                ),
            ):
                materialized_df = materialize(df)
            block_counts.extend(
                [materialized_df.select("block").distinct().count()]
                if has_text_scan
                else []
            )
            return materialized_df

        monkeypatch.setattr(csv_records, "materialize", materialize_in_blocks)
        return block_counts

    return set_block_size


@pytest.fixture
def shared_files(cut_into_blocks):
    """Split even small files across tasks, using blocks small enough that records span block boundaries."""
    return cut_into_blocks(2_500)


@pytest.fixture(params=["one task per file", "many tasks per file"])
def any_split(request):
    if request.param == "many tasks per file":
        request.getfixturevalue("shared_files")


def test_records_spanning_blocks_are_reassembled_in_order(
    spark, tmp_path, shared_files
):
    rows = [
        (str(index), 'a,"b"\n\n' * (index % 7) ** 3 + "end", "x\ny")
        for index in range(60)
    ]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "note", "last"), *rows])
    actual = collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t.csv"), "row_pos"),
        "row_pos",
        "n",
        "note",
        "last",
    )
    assert [row[1:] for row in actual] == rows and shared_files[0] > 10


def test_block_of_two_line_records_is_searched_without_higher_order_functions(
    spark, tmp_path
):
    count = 100_000
    (tmp_path / "t.csv").write_text(
        "n,note\n" + "".join(f'{index},"a\n{index}"\n' for index in range(count))
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    search_steps = [
        step for step in get_physical_plan(df).splitlines() if "turns#" in step
    ]
    assert search_steps and not any("lambdafunction" in step for step in search_steps)
    assert tuple(df.selectExpr("count(*)", r"count_if(note = 'a\n' || n)").first()) == (
        count,
        count,
    )


def test_record_like_lines_inside_quoted_cell_are_preserved(spark, tmp_path):
    note = "x\n1,2\r\n,\n,3\n4,\r\n5,6\r\r\n7\n8,9,10\ny"
    assert read_text(spark, tmp_path, f'a,b\n0,"{note}"\n') == [("0", note)]


def read_text(spark, tmp_path, content: str) -> list[tuple]:
    """Write ``content`` to a CSV file and return the parsed rows in file order."""
    (tmp_path / "t.csv").write_bytes(content.encode())
    df = read_csv(spark, str(tmp_path / "t.csv"), "row_pos")
    return [row[1:] for row in collect_sorted_rows(df, "row_pos", *df.columns[:-1])]


@pytest.mark.parametrize("block_bytes", [2**27, 5])
def test_edge_case_lines_parse_identically_across_block_sizes(
    spark, tmp_path, cut_into_blocks, block_bytes
):
    cut_into_blocks(block_bytes)
    content = '\na,b\n1,true\r\n3,5" disk\n4,6"\na,b\n\r\n5\n"x\r\n\n""y"",z","\r"\r\n"\n",last'
    assert read_text(spark, tmp_path, content) == [
        ("1", "true"),
        ("3", '5" disk'),
        ("4", '6"'),
        ("a", "b"),
        ("5", None),
        ('x\r\n\n"y",z', "\r"),
        ("\n", "last"),
    ]


def test_unescaped_quotes_among_multiline_records_match_python_csv_reader(
    spark, tmp_path, cut_into_blocks
):
    cut_into_blocks(150)
    rng = random.Random(5)
    cells = [
        "",
        "x",
        'x"',
        'x""',
        'x"y',
        '""',
        '"\n"',
        '",\n,"',
        '"""\n"""',
        '"\nx,y\n\n"',
        '"x"',
    ]
    content = "a,b,c\n" + "".join(
        ",".join(rng.choices(cells, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(400)
    )
    _, *expected = csv.reader(io.StringIO(content, newline=""))
    assert read_text(spark, tmp_path, content) == [
        tuple(cell or None for cell in row) for row in expected
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("1,2,,LOST", "more cells than its header on line 3"),
        ("1,,,LOST", "more cells than its header on line 3"),
        ("1,2,", "more cells than its header on line 3"),
        ("1,,3\r", "more cells than its header on line 3"),
        ('1,"2"x', "text after a closing quote on line 3"),
        ('1,"open\n2,3\n4,5', "a quote on line 3 that is never closed"),
        ('1,"open\n2,3\n4,"a\nb"', "a quote before line 5 that is never closed"),
    ],
)
def test_malformed_record_error_reports_file_and_line(
    spark, tmp_path, cut_into_blocks, lines, complaint
):
    cut_into_blocks(7)
    with pytest.raises(
        (SparkRuntimeException, ValueError), match=f"t.csv has {complaint}"
    ):
        read_text(spark, tmp_path, f"a,b\n0,0\n{lines}\n")


def test_invalid_integer_error_reports_file_and_column(spark, tmp_path):
    (tmp_path / REWARDS.file_name).write_text("id,reward_type\n1,1\n2,gold\n")
    with pytest.raises(
        SparkRuntimeException,
        match=f"{REWARDS.file_name} .* column reward_type .* gold",
    ):
        read_source(spark, str(tmp_path), REWARDS).collect()


def test_integer_filter_is_not_evaluated_on_header_or_partial_records(spark, tmp_path):
    (tmp_path / REWARDS.file_name).write_text('id,reward_value\n1,"a\nb,c\nd"\n2,e\n')
    assert collect_sorted_rows(
        read_source(spark, str(tmp_path), REWARDS).where("id < 2"), "reward_value"
    ) == [("a\nb,c\nd",)]


def test_cells_round_trip_unchanged(spark, tmp_path, any_split):
    write_csv(
        create_literal_df(spark, ROWS, "first string, n string, last string"),
        str(tmp_path / "t.csv"),
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "t.csv"))) == sorted(ROWS)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_spreadsheet_export_with_crlf_is_read_unchanged(
    spark, tmp_path, any_split, quoting, encoding
):
    with open(tmp_path / "t.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, quoting=quoting).writerows(
            [("first", "n", "last"), *ROWS, (), ("z", "z", "")]
        )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert df.columns == ["first", "n", "last"]
    assert collect_sorted_rows(df) == [*sorted(ROWS), ("z", "z", None)]


def test_columns_resolve_by_name_and_missing_columns_are_null(spark, tmp_path):
    (tmp_path / REWARDS.file_name).write_text(
        ",front.desk,reward_type,id,reward_value\n0,A,NA,2.0,7 days\n"
    )
    assert collect_sorted_rows(read_source(spark, str(tmp_path), REWARDS)) == [
        (2, "7 days", None, None)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("reward_value\nx\n", "key column"),
        ("id,ID\n1,2\n", "repeats"),
        ("", "no header"),
    ],
)
def test_invalid_header_is_rejected(spark, tmp_path, content, complaint):
    (tmp_path / REWARDS.file_name).write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_source(spark, str(tmp_path), REWARDS)


def test_part_files_without_row_positions_preserve_file_order(
    spark, tmp_path, any_split
):
    ids = [f"r{index * 37 % 1000}" for index in range(1000)]
    (tmp_path / REFERRALS.file_name).mkdir()
    for name, part_ids in {"a 1": ids[:10], "b": ids[10:900], "c%": ids[900:]}.items():
        (tmp_path / REFERRALS.file_name / f"{name}.csv").write_text(
            "\n".join(["referral_id", *part_ids])
        )
    positions = collect_sorted_rows(
        read_source(spark, str(tmp_path), REFERRALS), "row_pos", "referral_id"
    )
    assert [referral_id for _, referral_id in positions] == ids


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path, any_split):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_history_without_ids_falls_back_to_line_order(spark, tmp_path):
    (tmp_path / LEADS.file_name).write_text(
        "lead_id,source_category\nl,null\nl,online\nl,offline\n"
    )
    assert collect_sorted_rows(first_lead(spark, str(tmp_path)), "source_category") == [
        ("Online",)
    ]


def test_extract_lines_are_accepted_or_quarantined_with_reason(spark, tmp_path):
    lines = [
        '\ufeff"referral_source",referral_id,referral_reward_id,referral_id',
        '"flyer, ""blue""",r1,2.0,ignored',
        "",
        "lead,r2,-1,",
        'stray " quote,r3,1,',
        "cut,short",
        "lead,N/A,1,r4",
    ]
    data_dir = write_source_tables(
        tmp_path / "in", referral_files=[{"file_id": 5, "content": "\r\n".join(lines)}]
    )
    accepted_df = write_extracts(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        accepted_df,
        "line_no",
        "referral_id",
        "referral_source",
        "referral_reward_id",
        "referrer_id",
    ) == [
        (2, "r1", 'Flyer, "Blue"', 2, None),
        (4, "r2", "Lead", None, None),
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / EXTRACTS_NAME / "outcome=rejected")
    )
    assert collect_sorted_rows(
        quarantine_df, "file_id", "line_no", "line", "reason"
    ) == [
        (5, 5, lines[4], "bad_quoting"),
        (5, 6, lines[5], "bad_cell_count"),
        (5, 7, lines[6], "missing_id"),
    ]


def test_large_extract_with_huge_cell_is_read_without_truncation(spark, tmp_path):
    line_count = 2 * LINES_PER_BLOCK + 5
    lines = [
        "referral_id",
        *(str(line_no) for line_no in range(2, line_count)),
        '"' + 'a"",' * 100_000 + '"',
    ]
    data_dir = write_source_tables(
        tmp_path, referral_files=[{"file_id": 1, "content": "\n".join(lines)}]
    )
    records = collect_sorted_rows(
        split_records(read_extract_files(spark, data_dir)), "line_no", "cells"
    )
    assert records == [
        *((line_no, (str(line_no),)) for line_no in range(2, line_count)),
        (line_count, ('a",' * 100_000,)),
    ]

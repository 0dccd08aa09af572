"""Tests for the batch jobs run through the CLI: outputs, overwrite behaviour and input validation."""

import csv
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows, run_sql
from tests.programme import read_source_tables, write_source_tables
from vouchline import queries
from vouchline.cli import main
from vouchline.fraud.sql import REWARD_CORRECTIONS_SQL
from vouchline.jobs.dictionary import DICTIONARY_NAME
from vouchline.jobs.profile import PROFILE_NAME, TABLE_PROFILE_NAME
from vouchline.jobs.publish import MONTHLY_REPORT_NAME
from vouchline.jobs.report import REPORT_NAME
from vouchline.jobs.settlement import CORRECTIONS_NAME
from vouchline.jobs.sql import REPORT_SQL
from vouchline.plans.report import REPORT_COLUMNS
from vouchline.plans.sql import RULE_CHECKS_SQL
from vouchline.quality.quarantine import QUARANTINE_NAME
from vouchline.quality.sql import CONSTRAINT_VIOLATIONS_SQL, UNPARSEABLE_CELLS_SQL
from vouchline.sources.catalog import ensure_csv_folder, export_csv_sources, read_source
from vouchline.sources.schemas import (
    LEADS,
    REFERRAL_LOGS,
    REFERRALS,
    REWARDS,
    ROW_POSITION,
    SOURCE_TABLES,
    STATUSES,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(small_dir, tmp_path) -> Path:
    """Write the sources as external CSV exports: one file per table, columns reversed, and no ``row_pos``."""
    export_dir = tmp_path / "exports"
    tables = read_source_tables(small_dir)
    export_dir.mkdir()
    for table in SOURCE_TABLES:
        with open(
            export_dir / table.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            columns = [name for name in reversed(table.columns) if name != ROW_POSITION]
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                sorted(tables[table.name], key=itemgetter(table.order_column))
            )
    return export_dir


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_part_files(output_dir: Path) -> list[dict]:
    rows = []
    for part in sorted(output_dir.glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def test_report_is_sorted_and_overwrites_output_of_interrupted_run(
    exports, small_dir, tmp_path
):
    (tmp_path / REPORT_NAME / "_temporary").mkdir(parents=True)
    (tmp_path / REPORT_NAME / "part-stale.csv").write_text("referral_id\nstale\n")
    assert run("report", exports, tmp_path) == 0
    columns, expected_rows = run_sql(REPORT_SQL, small_dir)
    actual_rows = read_part_files(tmp_path / REPORT_NAME)
    assert list(actual_rows[0]) == columns
    assert [list(row.values()) for row in actual_rows] == [
        [*map(str, row[:-1]), str(row[-1]).lower()] for row in expected_rows
    ]
    assert exports.exists()


def test_report_fails_on_unclosed_quote_instead_of_dropping_referrals(
    exports, tmp_path, capsys
):
    lines = [
        "referral_id,referral_source",
        *(f"r{number},Lead" for number in range(400)),
    ]
    lines[100] = 'r99,"Lead'
    (exports / REFERRALS.file_name).write_text("\n".join(lines))
    assert run("report", exports, tmp_path) == 1
    assert (
        f"{REFERRALS.file_name} has a quote on line 101 that is never closed"
        in capsys.readouterr().err
    )
    assert not (tmp_path / REPORT_NAME).exists()


def test_mixed_line_endings_do_not_affect_verdicts(spark, exports, small_dir):
    logs = read_source_tables(small_dir)[REFERRAL_LOGS.name]
    with open(exports / REFERRAL_LOGS.file_name, "w", newline="") as file:
        file.write(",".join(REFERRAL_LOGS.columns) + "\n")
        csv.DictWriter(file, REFERRAL_LOGS.columns, lineterminator="\r\n").writerows(
            logs
        )
    csv_verdicts = collect_sorted_rows(queries.validate_referrals(spark, str(exports)))
    assert csv_verdicts == collect_sorted_rows(
        queries.validate_referrals(spark, small_dir)
    )


def test_model_trains_and_predicts_on_csv_sources(spark, exports):
    assert len(queries.predict_conversion(spark, str(exports)).collect()) > 0


def test_report_fails_with_path_of_missing_source(exports, tmp_path, capsys):
    (exports / LEADS.file_name).unlink()
    assert run("report", exports, tmp_path) == 1
    assert str(exports / LEADS.file_name) in capsys.readouterr().err
    assert not (tmp_path / REPORT_NAME).exists()


@pytest.mark.parametrize(
    "command", [("report", "{}", "{}"), ("query", "enrich_referrals", "{}")]
)
def test_duplicate_lookup_key_fails_without_overwriting_existing_report(
    exports, capsys, command
):
    (exports / REPORT_NAME).write_text("earlier")
    (exports / STATUSES.file_name).write_text(
        "id,description\n2,Berhasil\n2,Menunggu\n"
    )
    assert run(*(arg.format(exports) for arg in command)) == 1
    assert "The joins turned" in capsys.readouterr().err
    assert (exports / REPORT_NAME).read_text() == "earlier"


def test_export_does_not_overwrite_sources(exports):
    original_contents = {path: path.read_bytes() for path in exports.iterdir()}
    assert run("export", exports, exports) == 1
    assert {path: path.read_bytes() for path in exports.iterdir()} == original_contents


def test_profile_skips_and_logs_missing_files(tmp_path, caplog):
    (tmp_path / REWARDS.file_name).write_text(
        "id,desk\n10,b\n9,NA\n11,a\n12,b\n13,d\n14,c\n"
    )
    assert run("profile", tmp_path, tmp_path) == 0
    assert LEADS.file_name in caplog.text
    assert len(list((tmp_path / PROFILE_NAME).glob("part-*"))) == 1
    assert [list(row.values()) for row in read_part_files(tmp_path / PROFILE_NAME)] == [
        [
            "referral_rewards",
            "id",
            "bigint",
            "6",
            "0",
            "0.0",
            "6",
            "9",
            "14",
            "9 | 10 | 11",
        ],
        [
            "referral_rewards",
            "desk",
            "string",
            "6",
            "1",
            "16.67",
            "4",
            "a",
            "d",
            "b | a | d",
        ],
    ]


def test_profile_infers_undeclared_types_and_reports_malformed_integers_as_strings(
    tmp_path,
):
    (tmp_path / REWARDS.file_name).write_text(
        "id,reward_value,reward_type,cost\n1,9,1,9\n2.0,10,gold,10\n3,,2.5,100\n"
    )
    assert run("profile", tmp_path, tmp_path) == 0
    get_stats = itemgetter(
        "column_name", "data_type", "null_count", "min_value", "max_value"
    )
    assert list(map(get_stats, read_part_files(tmp_path / PROFILE_NAME))) == [
        ("id", "bigint", "0", "1", "3"),
        ("reward_value", "string", "1", "10", "9"),
        ("reward_type", "string", "0", "1", "gold"),
        ("cost", "bigint", "0", "9", "100"),
    ]


def test_profile_tables_accepts_arbitrary_csv_and_parquet_inputs(spark, tmp_path):
    lines = [
        "count,price.eur,flag,mixed,none",
        "100,2,TRUE,9,",
        "9,2.0,true,10,NA",
        "10,-0.0,False,n/a ,",
    ]
    lines.append(",90000000,,1,")
    (tmp_path / "shop.csv").write_text("\n".join(lines))
    spark.range(2).write.parquet(str(tmp_path / "pair.parquet"))
    assert (
        run(
            "profile-tables", tmp_path / "shop.csv", tmp_path / "pair.parquet", tmp_path
        )
        == 0
    )
    assert [
        list(row.values()) for row in read_part_files(tmp_path / TABLE_PROFILE_NAME)
    ] == [
        ["shop", "count", "bigint", "4", "1", "25.0", "3", "9", "100", "100 | 9 | 10"],
        [
            "shop",
            "price.eur",
            "double",
            "4",
            "0",
            "0.0",
            "3",
            "0.0",
            "90000000.0",
            "2.0 | 0.0 | 90000000.0",
        ],
        [
            "shop",
            "flag",
            "boolean",
            "4",
            "1",
            "25.0",
            "2",
            "False",
            "True",
            "True | False",
        ],
        ["shop", "mixed", "string", "4", "0", "0.0", "4", "1", "n/a ", "9 | 10 | n/a "],
        ["shop", "none", "string", "4", "4", "100.0", "0", "nan", "nan", ""],
        ["pair", "id", "bigint", "2", "0", "0.0", "2", "0", "1", "0 | 1"],
    ]


def test_corrections_are_overwritten_on_rerun(spark, small_dir, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / CORRECTIONS_NAME))
    assert run("settle", small_dir, tmp_path) == 0
    _, expected = run_sql(REWARD_CORRECTIONS_SQL, small_dir)
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / CORRECTIONS_NAME)))
        == expected
    )


def test_profile_writes_nothing_without_input_files(tmp_path):
    assert run("profile", tmp_path, tmp_path / "out") == 0
    assert list(tmp_path.iterdir()) == []


def test_republishing_month_overwrites_only_its_partition(spark, small_dir, tmp_path):
    table_path = tmp_path / MONTHLY_REPORT_NAME
    assert run("publish", small_dir, tmp_path) == 0
    original_files = set(table_path.glob("*/part-*"))
    no_rewards_dir = write_source_tables(
        tmp_path / "in", **{**read_source_tables(small_dir), "referral_rewards": []}
    )
    assert run("publish", no_rewards_dir, tmp_path, "--month", "2025-06") == 0
    assert {
        path.parent.name for path in original_files ^ set(table_path.glob("*/part-*"))
    } == {"referral_month=2025-06"}
    _, expected = run_sql(
        f"SELECT referral_details_id, if(referral_at LIKE '2025-06%', 0, num_reward_days) FROM ({REPORT_SQL})",
        small_dir,
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(table_path)),
            "referral_details_id",
            "num_reward_days",
        )
        == expected
    )


def test_quarantine_is_overwritten_on_rerun(spark, small_dir, awkward_dir, tmp_path):
    assert run("quarantine", small_dir, tmp_path) == 0
    assert run("quarantine", awkward_dir, tmp_path) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / QUARANTINE_NAME)))
        == run_sql(UNPARSEABLE_CELLS_SQL, awkward_dir)[1]
    )


def test_data_dictionary_statistics_match_input_data(awkward_dir, tmp_path):
    assert run("dictionary", awkward_dir, tmp_path) == 0
    columns, rules, sources = (
        read_part_files(tmp_path / DICTIONARY_NAME / f"{sheet}.csv")
        for sheet in ("columns", "rules", "sources")
    )
    _, report_rows = run_sql(REPORT_SQL, awkward_dir)
    _, violations = run_sql(CONSTRAINT_VIOLATIONS_SQL, awkward_dir)
    assert tuple(row["column_name"] for row in columns) == REPORT_COLUMNS
    for row, values in zip(columns, zip(*report_rows, strict=True), strict=True):
        assert int(row["empty_rows"]) == values.count("")
        assert (
            row["example"].lower()
            == str(next(value for value in values if value != "")).lower()
        )
        assert int(row["violations"]) == sum(
            count for _, column, count in violations if column == row["column_name"]
        )

    rule_counts = {row["rule_name"]: int(row["referrals"]) for row in rules}
    flags, check_rows = run_sql(RULE_CHECKS_SQL, awkward_dir)
    assert all(
        rule_counts[flag] == sum(row[index] for row in check_rows)
        for index, flag in enumerate(flags)
        if index
    )
    assert rule_counts["valid_successful"] + rule_counts[
        "valid_unrewarded"
    ] + rule_counts["invalid"] == len(report_rows)
    assert [row["table_name"] for row in sources] == [
        table.name for table in SOURCE_TABLES
    ]


def test_cli_lists_prints_and_writes_queries(exports, small_dir, tmp_path, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(queries.__all__)
    assert run("query", "source_census", exports) == 0
    assert "user_referral_logs" in capsys.readouterr().out
    assert (
        run("query", "audit_referral_files", small_dir, "--output", tmp_path, "--csv")
        == 0
    )
    assert len(read_part_files(tmp_path / "audit_referral_files.csv")) == len(
        read_source_tables(small_dir)["referral_files"]
    )


def test_staged_exports_are_compressed_and_lossless(spark, small_dir, tmp_path):
    def get_referrals_size(data_dir) -> int:
        return sum(
            part.stat().st_size
            for part in Path(data_dir, REFERRALS.file_name).glob("part-*")
        )

    export_csv_sources(spark, small_dir, str(tmp_path))
    staging_dir = ensure_csv_folder(spark, small_dir)
    assert (
        0
        < get_referrals_size(urlparse(staging_dir).path)
        < 0.6 * get_referrals_size(tmp_path)
    )
    referrals_df = read_source(spark, staging_dir, REFERRALS)
    assert collect_sorted_rows(referrals_df) == collect_sorted_rows(
        read_source(spark, str(tmp_path), REFERRALS)
    )
    column_chunks = [
        pq.read_metadata(urlparse(file).path).row_group(0).column(0)
        for file in referrals_df.inputFiles()
    ]
    assert {
        chunk.compression for chunk in column_chunks if chunk.path_in_schema == "line"
    } == {"ZSTD"}

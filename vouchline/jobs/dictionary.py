"""Generate the report's data dictionary: three small CSV files with statistics computed from the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from vouchline.fraud.policy import SIGNALS
from vouchline.functions.literals import create_literal_df
from vouchline.plans.report import REPORT_LAYOUT, ROW_NUMBER_COLUMN
from vouchline.plans.rules import EARNS_REWARD_CONDITION, RULES, load_assessed_referrals
from vouchline.quality.census import summarise_source_tables
from vouchline.quality.constraints import (
    REPORT_CONSTRAINTS,
    ROW_CONSTRAINTS,
    count_unique_violations,
    build_unnumbered_report,
)
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.csv_files import write_csv
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import ROW_POSITION

DICTIONARY_NAME = "data_dictionary"


def describe_columns(tables: Tables) -> DataFrame:
    """Return each report column's description, constraints, first value, and empty and violation counts."""
    # Row numbers are never empty and only the first is shown as an example, so a constant avoids a sort.
    report_df = build_unnumbered_report(tables).withColumn(
        ROW_NUMBER_COLUMN, lit(1).cast("bigint")
    )
    dtypes = dict(report_df.dtypes)
    constraint_texts = {
        column.name: " ".join(
            constraint.statement
            for constraint in REPORT_CONSTRAINTS
            if constraint.column == column.name
        )
        for column in REPORT_LAYOUT
    }
    metadata_df = create_literal_df(
        report_df.sparkSession,
        [
            (i, c.name, dtypes[c.name], c.description, constraint_texts[c.name])
            for i, c in enumerate(REPORT_LAYOUT, 1)
        ],
        "position int, column_name string, data_type string, meaning string, constraints string",
    )

    def build_stats_expr(name: str) -> str:
        violation_exprs = [
            f"count_if({constraint.is_broken})"
            for constraint in ROW_CONSTRAINTS
            if constraint.column == name
        ]
        return f"""struct(
            '{name}' AS column_name,
            nvl(min_by(string({name}), if(string({name}) = '', NULL, {ROW_POSITION})), '') AS example,
            count_if(string({name}) = '') AS empty_rows,
            {" + ".join(["0L", *violation_exprs])} AS violations)"""

    stats_df = report_df.selectExpr(
        f"array({', '.join(map(build_stats_expr, constraint_texts))}) AS facts"
    ).selectExpr("inline(facts)")
    duplicate_counts_df = count_unique_violations(tables).selectExpr(
        "column_name", "violations AS repeats"
    )
    sheet_df = metadata_df.join(stats_df, "column_name").join(
        duplicate_counts_df, "column_name", "left"
    )
    return _sort_sheet(
        sheet_df.withColumn("violations", expr("violations + nvl(repeats, 0)")).drop(
            "repeats"
        )
    )


def describe_rules(assessed_df: DataFrame) -> DataFrame:
    """Return each verdict, reward condition and fraud signal with its number of matching referrals."""
    entries = [
        (
            "verdict",
            "valid_successful",
            "Successful, and all nine conditions hold.",
            EARNS_REWARD_CONDITION,
        ),
        (
            "verdict",
            "valid_unrewarded",
            "Pending or failed, no reward.",
            "is_pending_or_failed AND NOT has_reward",
        ),
        ("verdict", "invalid", "Any other referral.", "NOT is_business_logic_valid"),
        *(
            ("condition", name, description, name)
            for name, description in RULES.items()
        ),
        *(
            ("signal", name, signal.meaning, signal.condition)
            for name, signal in SIGNALS.items()
        ),
    ]
    metadata_df = create_literal_df(
        assessed_df.sparkSession,
        [(position, *entry[:3]) for position, entry in enumerate(entries, 1)],
        "position int, rule_kind string, rule_name string, meaning string",
    )
    count_exprs = ", ".join(
        f"'{name}', count_if({condition})" for _, name, _, condition in entries
    )
    counts_df = assessed_df.selectExpr(f"map({count_exprs}) AS counts").selectExpr(
        "explode(counts) AS (rule_name, referrals)"
    )
    return _sort_sheet(metadata_df.join(counts_df, "rule_name"))


def describe_sources(tables: Tables) -> DataFrame:
    """Return each source table's description, columns and summary statistics."""
    summary_df = summarise_source_tables(tables)
    metadata_df = create_literal_df(
        summary_df.sparkSession,
        [
            (i, table.name, table.description, ", ".join(table.columns))
            for i, table in enumerate(tables, 1)
        ],
        "position int, table_name string, meaning string, columns string",
    )
    return _sort_sheet(metadata_df.join(summary_df, "table_name"))


def _sort_sheet(sheet_df: DataFrame) -> DataFrame:
    """Sort a sheet by position in a single partition, since it has only one row per column, rule or table."""
    return (
        sheet_df.coalesce(1)
        .sortWithinPartitions("position")
        .selectExpr("position", "* EXCEPT (position)")
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each report column with its constraints, an example value and its violation count."""
    return describe_columns(DataFolder(spark, data_dir))


def rule_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each reward rule and count the referrals that match it."""
    return describe_rules(load_assessed_referrals(spark, data_dir))


def write_dictionary(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the CSV files that describe the report's columns, rules and sources."""
    sheets = {
        "columns.csv": data_dictionary(spark, data_dir),
        "rules.csv": rule_book(spark, data_dir),
        "sources.csv": describe_sources(DataFolder(spark, data_dir)),
    }
    for file_name, sheet_df in sheets.items():
        write_csv(sheet_df, join_path(output_dir, DICTIONARY_NAME, file_name))

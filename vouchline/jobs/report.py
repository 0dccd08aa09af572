"""The main job, which builds the referral report from seven CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.cells import unpivot_to_cells
from vouchline.operators.collapse import aggregate
from vouchline.plans.report import build_report
from vouchline.sources.catalog import (
    Tables,
    ensure_csv_folder,
    read_sources,
    normalise_nulls,
)
from vouchline.sources.csv_files import write_csv
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import create_scratch_folder

REPORT_NAME = "referral_report.csv"


def write_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the report from a folder's seven sources, write it ordered by row number, and return it.

    A missing source, or a join fan-out that duplicates referrals, fails the run before the existing report is touched.
    """
    report_df = build_report(read_sources(spark, data_dir))
    write_csv(report_df, join_path(output_dir, REPORT_NAME))
    return report_df


def compute_load_totals(tables: Tables) -> DataFrame:
    """Compute row, null and character counts per raw column, to reconcile with the sender's control totals."""
    cells = unpivot_to_cells(
        {table.name: normalise_nulls(raw_df) for table, raw_df in tables.items()}
    )
    agg_exprs = {
        "row_count": "count(*)",
        "missing_count": "count_if(text IS NULL)",
        "total_chars": "sum(length(text))",
    }
    totals_df = aggregate(
        cells.rows.withColumn("text", cells.text()), ["column_no"], **agg_exprs
    )
    return (
        cells.names()
        .join(totals_df, "column_no", "left")
        .select("table_name", "column_name", *agg_exprs)
        .fillna(0)
    )


def referral_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on CSV and return the 22-column report that flags referrals violating the reward rules."""
    return write_report(
        spark,
        ensure_csv_folder(spark, data_dir),
        create_scratch_folder(spark, "report"),
    )


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven sources from CSV and return control totals for verifying that no values were lost."""
    return compute_load_totals(read_sources(spark, ensure_csv_folder(spark, data_dir)))

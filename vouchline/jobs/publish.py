"""Publish the report as a table partitioned by month, with support for overwriting a single partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.operators.collapse import aggregate
from vouchline.plans.report import build_report
from vouchline.sources.catalog import DataFolder
from vouchline.sources.folders import join_path, list_names
from vouchline.sources.scratch import create_scratch_folder

MONTHLY_REPORT_NAME = "referral_report_by_month.parquet"
MONTH_COLUMN = "referral_month"
UNKNOWN_MONTH = "unknown"

_LOCAL_MONTH_EXPR = f"if(referral_at = '', '{UNKNOWN_MONTH}', left(referral_at, 7))"


def publish_by_month(report_df: DataFrame, path: str, month: str | None = None) -> None:
    """Write the report partitioned by the referrer's local month. If ``month`` is set, overwrite only that partition."""
    output_df = report_df.withColumn(MONTH_COLUMN, expr(_LOCAL_MONTH_EXPR))
    if month is not None:
        output_df = output_df.where(col(MONTH_COLUMN) == month)
        if output_df.isEmpty():
            raise ValueError(
                f"The report has no rows for {month}; publish it whole to withdraw a month"
            )
    # The report's partitions are balanced and in file order, which is nearly chronological, so no shuffle is needed.
    writer = output_df.write.partitionBy(MONTH_COLUMN)
    writer.option(
        "partitionOverwriteMode", "static" if month is None else "dynamic"
    ).parquet(path, mode="overwrite")


def list_published_months(spark: SparkSession, path: str) -> list[str]:
    """List the month partitions of a published table, oldest first, excluding the unknown month."""
    months = [
        name.removeprefix(f"{MONTH_COLUMN}=")
        for name in list_names(spark, path)
        if name.startswith(f"{MONTH_COLUMN}=")
    ]
    return [month for month in months if month != UNKNOWN_MONTH]


def write_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str, month: str | None = None
) -> None:
    """Build the report from a data folder and publish all months, or only ``month`` if given."""
    publish_by_month(
        build_report(DataFolder(spark, data_dir)),
        join_path(output_dir, MONTHLY_REPORT_NAME),
        month,
    )


def summarise_months(published_df: DataFrame) -> DataFrame:
    """Compute control totals for each month of a published table."""
    return aggregate(
        published_df,
        [MONTH_COLUMN],
        referrals="count(*)",
        invalid="count_if(NOT is_business_logic_valid)",
        reward_days="sum(num_reward_days)",
        first_details_id="min(referral_details_id)",
        last_details_id="max(referral_details_id)",
    )


def publish_report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report by month, republish the latest month, and return control totals of the written table."""
    path = join_path(create_scratch_folder(spark, "publish"), MONTHLY_REPORT_NAME)
    report_df = build_report(DataFolder(spark, data_dir))
    publish_by_month(report_df, path)
    if months := list_published_months(spark, path):
        publish_by_month(report_df, path, months[-1])
    return summarise_months(
        spark.read.schema(f"{report_df.schema.toDDL()}, {MONTH_COLUMN} string").parquet(
            path
        )
    )

"""Load follow-up extracts into a typed table and quarantine malformed lines for the sender to review."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.plans.extracts import validate_lines
from vouchline.sources.catalog import read_extract_files
from vouchline.sources.extracts import split_records
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import create_scratch_folder

EXTRACTS_NAME = "extracted_lines.parquet"


def write_extracts(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse every line once, write the typed table, and read back the accepted records.

    The table has two partitions: ``outcome=accepted`` and ``outcome=rejected`` (the quarantine).
    """
    lines_df = validate_lines(split_records(read_extract_files(spark, data_dir)))
    path = join_path(output_dir, EXTRACTS_NAME)
    lines_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    stored_df = spark.read.schema(lines_df.schema).parquet(path)
    return stored_df.where("outcome = 'accepted'").drop("outcome", "line", "reason")


def parse_referral_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed follow-up extract records as typed referrals, with their file and line number."""
    return write_extracts(spark, data_dir, create_scratch_folder(spark, "extracts"))

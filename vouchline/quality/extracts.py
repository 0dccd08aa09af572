"""Per-file ingestion audit of the follow-up extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, expr, sort_array

from vouchline.functions.literals import array_literal
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join
from vouchline.sources.catalog import read_extract_files
from vouchline.sources.extracts import REJECTION_REASONS, split_records, with_header
from vouchline.sources.schemas import REFERRAL_FIELDS


def audit_extracts(files_df: DataFrame) -> DataFrame:
    """Report each file's accepted and rejected line counts, schema drift, and the file it duplicates, if any.

    Duplicates are detected by the SHA-256 digest of the full content, which avoids shuffling the content itself.
    """
    count_exprs = {
        "accepted": "count_if(problem IS NULL)",
        **{reason: f"count_if(problem = '{reason}')" for reason in REJECTION_REASONS},
    }
    expected_columns = array_literal(REFERRAL_FIELDS, "string")
    file_metadata_df = with_header(files_df).select(
        "file_id",
        sort_array(array_except(expected_columns, "header")).alias("absent_columns"),
        sort_array(array_except("header", expected_columns)).alias("unknown_columns"),
        expr("if(content <> '', sha2(content, 256), NULL) AS digest"),
    )
    duplicate_groups_df = aggregate(
        file_metadata_df, ["digest"], original="min(file_id)", copies="count(*)"
    ).where("copies > 1")
    return (
        salted_lookup_join(file_metadata_df, duplicate_groups_df, "digest")
        .join(
            aggregate(split_records(files_df), ["file_id"], **count_exprs),
            "file_id",
            "left",
        )
        .fillna(0, list(count_exprs))
        .selectExpr(
            "file_id",
            *count_exprs,
            "absent_columns",
            "unknown_columns",
            "nullif(original, file_id) AS copy_of",
        )
    )


def audit_referral_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each received CSV file for rejected lines, schema drift and duplicate delivery."""
    return audit_extracts(read_extract_files(spark, data_dir))

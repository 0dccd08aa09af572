"""Incremental updates to the verdict table, limited to referrals that follow-up extracts add or change."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.incremental.referrals import update_referrals
from vouchline.plans.cleaning import clean_referrals
from vouchline.plans.enrich import Dimensions
from vouchline.plans.rules import assess_referrals
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import computed_once, materialize, create_scratch_folder
from vouchline.sources.stored import UpsertTable

_VERDICT_COLUMNS = ("referral_id", "is_business_logic_valid", "invalid_reason")
_VERSION_COLUMNS = ("file_id", "line_no")
_BASELINE_COLUMNS = ("was_valid", "old_reason")

_CHANGE_TYPE_EXPR = """
    CASE
        WHEN was_valid IS NULL THEN 'new'
        WHEN was_valid <> is_business_logic_valid THEN 'flipped'
        WHEN old_reason <> invalid_reason THEN 'reason_changed'
        ELSE 'same'
    END
"""


def get_verdict_table(spark: SparkSession, store_dir: str) -> UpsertTable:
    """Return the table that stores each referral's current verdict, assessed version and baseline verdict."""
    return UpsertTable(spark, join_path(store_dir, "verdicts"), ["referral_id"])


def initialize_verdict_table(
    table: UpsertTable, referrals_df: DataFrame, dimensions: Dimensions
) -> None:
    """Seed a new table with baseline verdicts for the cleaned referrals. No-op if already initialized."""
    if table.next_batch_no() == 0:
        baseline_df = assess_referrals(referrals_df, dimensions).selectExpr(
            *_VERDICT_COLUMNS,
            *(f"bigint(NULL) AS {name}" for name in _VERSION_COLUMNS),
            "is_business_logic_valid AS was_valid",
            "invalid_reason AS old_reason",
        )
        table.upsert(baseline_df, 0)


def refresh(
    table: UpsertTable, stored_referrals_df: DataFrame, dimensions: Dimensions
) -> int:
    """Assess referrals with a missing or stale verdict, upsert the results and return the number assessed."""
    verdicts_df = table.read().selectExpr(
        "referral_id",
        *_BASELINE_COLUMNS,
        *(f"{name} AS judged_{name}" for name in _VERSION_COLUMNS),
    )
    extracted_df = stored_referrals_df.where("file_id IS NOT NULL").join(
        verdicts_df, "referral_id", "left"
    )
    stale_df = materialize(
        extracted_df.where(
            "(file_id = judged_file_id AND line_no = judged_line_no) IS NOT TRUE"
        )
    )
    stale_count = stale_df.select("referral_id").distinct().count()
    if stale_count:
        verdict_dims = dimensions.for_verdicts()
        filtered_dims = verdict_dims.limited_to(stale_df, stale_count)
        # The filtered logs are used twice (in the join and to select payments), so compute them once.
        with computed_once(
            [] if filtered_dims is verdict_dims else [filtered_dims.logs]
        ):
            table.upsert(
                assess_referrals(stale_df, filtered_dims).select(
                    *_VERDICT_COLUMNS, *_VERSION_COLUMNS, *_BASELINE_COLUMNS
                ),
                table.next_batch_no(),
            )
    return stale_count


def update_verdicts(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Update the referral and verdict tables, and return each verdict with its baseline and change type."""
    dimensions = Dimensions.read(spark, data_dir)
    table = get_verdict_table(spark, store_dir)
    reused_dfs = []
    if table.next_batch_no() == 0:
        # The first run joins the dimensions twice: for the initial load and for the refresh.
        dimensions = dimensions.for_verdicts()
        reused_dfs = [dimensions.referrers, dimensions.logs, dimensions.payments]
    with computed_once(reused_dfs):
        initialize_verdict_table(table, clean_referrals(spark, data_dir), dimensions)
        refresh(table, update_referrals(spark, data_dir, store_dir), dimensions)
    return table.read().selectExpr(
        *_VERDICT_COLUMNS, *_BASELINE_COLUMNS, f"{_CHANGE_TYPE_EXPR} AS change_kind"
    )


def refresh_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all follow-up extracts into a new scratch store and return every verdict with its change type."""
    return update_verdicts(spark, data_dir, create_scratch_folder(spark, "store"))

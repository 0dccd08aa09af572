"""Approximate profiles for very large tables, using a single scan and shuffling only fixed-size sketches.

Sketches are merged in two stages so that no single task receives one from every input partition.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.operators.cells import Cells, unpivot_to_cells
from vouchline.operators.collapse import aggregate
from vouchline.profiling.inputs import select_source_data
from vouchline.sources.catalog import DataFolder, normalise_nulls
from vouchline.sources.schemas import REFERRAL_LOGS, REFERRALS

# 2**15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
MERGE_GROUPS = 256

HEAVY_HITTER_SHARE = 0.01
JOIN_COLUMNS = {
    REFERRALS: ("referrer_id", "referee_id", "referee_phone", "transaction_id"),
    REFERRAL_LOGS: ("user_referral_id", "source_transaction_id"),
}


def _build_partial_sketches(df: DataFrame, **agg_exprs: str) -> DataFrame:
    bucketed_df = df.selectExpr(
        "*", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
    )
    return aggregate(bucketed_df, ["column_no", "merge_group"], **agg_exprs)


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column of the named tables."""
    cells = unpivot_to_cells(tables)
    hashed_df = cells.rows.withColumn(
        "item", expr(f"if({cells.is_null}, NULL, xxhash64({', '.join(cells.slots)}))")
    )
    sketches_df = _build_partial_sketches(
        hashed_df,
        row_count="count(*)",
        filled="count(item)",
        sketch=f"hll_sketch_agg(item, {DISTINCT_SKETCH_BITS})",
    )
    agg_exprs = {
        "total_rows": "sum(row_count)",
        "null_count": "sum(row_count - filled)",
        "distinct_estimate": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    profile_df = cells.names().join(
        aggregate(sketches_df, ["column_no"], **agg_exprs), "column_no", "left"
    )
    return profile_df.select("table_name", "column_name", *agg_exprs).fillna(0)


def estimate_heavy_hitters(
    cells: Cells, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all text values making up at least ``min_share`` of a column's non-null rows, and none below half that.

    A frequent-items sketch that tracks k values has an error below 3.5 / k of the row count. Tracking
    ``20 / min_share`` values keeps the error under a quarter of ``min_share``, so a threshold at three quarters
    satisfies both guarantees.
    """
    max_items_tracked = int(20 / min_share)
    threshold = 0.75 * min_share
    sketches_df = _build_partial_sketches(
        cells.rows.where("value IS NOT NULL"),
        filled="count(*)",
        sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
    return (
        aggregate(
            sketches_df, ["column_no"], value_count="sum(filled)", leaders=top_k_expr
        )
        .selectExpr(
            "column_no", "value_count", "inline(leaders) AS (key_value, estimated_rows)"
        )
        .where(col("estimated_rows") >= col("value_count") * threshold)
        .join(cells.names(), "column_no")
        .selectExpr(
            "table_name || '.' || column_name AS column_name",
            "key_value",
            "estimated_rows",
            "value_count",
        )
    )


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the growing source tables cheaply, with exact null counts and approximate distinct counts."""
    return estimate_distinct(select_source_data(DataFolder(spark, data_dir)))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys making up 1% or more of a join column, such as bulk accounts, stuck referrals and placeholders."""
    tables = DataFolder(spark, data_dir)
    join_key_dfs = {
        table.name: normalise_nulls(tables[table].select(*columns))
        for table, columns in JOIN_COLUMNS.items()
    }
    return estimate_heavy_hitters(unpivot_to_cells(join_key_dfs))

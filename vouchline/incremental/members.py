"""Incremental updates to the member table from snapshot batches, which may arrive late or be redelivered.

The table stores the source snapshot ID of each field. Late-arriving rows only need to be compared with that
ID, so earlier batches are never reread.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.collapse import aggregate
from vouchline.plans.cleaning import clean_table
from vouchline.plans.history import MEMBER_FIELDS
from vouchline.sources.folders import join_path, list_names
from vouchline.sources.schemas import MEMBERS
from vouchline.sources.stored import UpsertTable


def get_member_table(spark: SparkSession, store_dir: str) -> UpsertTable:
    """Return the table that stores each member's latest known details."""
    return UpsertTable(spark, join_path(store_dir, "members"), ["user_id"])


def _clean_with_lineage(raw_df: DataFrame) -> DataFrame:
    lineage_exprs = (
        f"if({name} IS NULL, NULL, id) AS {name}_from" for name in MEMBER_FIELDS
    )
    return (
        clean_table(raw_df, MEMBERS)
        .where("user_id IS NOT NULL")
        .selectExpr("user_id", "id", *MEMBER_FIELDS, *lineage_exprs)
    )


def _aggregate_latest_fields(rows: DataFrame) -> DataFrame:
    value_aggs = {name: f"max_by({name}, {name}_from)" for name in MEMBER_FIELDS}
    lineage_aggs = {f"{name}_from": f"max({name}_from)" for name in MEMBER_FIELDS}
    return aggregate(rows, ["user_id"], id="max(id)", **value_aggs, **lineage_aggs)


def merge_snapshots(table: UpsertTable, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Merge raw snapshot batches, skipping batch names already merged, and return the updated table."""
    table.merge_deliveries(
        {name: _clean_with_lineage(raw_df) for name, raw_df in batches.items()},
        _aggregate_latest_fields,
    )
    return table.read().select("user_id", "id", *MEMBER_FIELDS)


def update_members(spark: SparkSession, inbox: str, store_dir: str) -> DataFrame:
    """Merge each new Parquet file or folder in ``<inbox>/user_logs`` into the member table and return its rows."""
    table = get_member_table(spark, store_dir)
    input_dir = join_path(inbox, MEMBERS.name)
    merged_names = set(table.receipts())
    new_names = [
        name
        for name in list_names(spark, input_dir)
        if name not in merged_names and not name.startswith(("_", "."))
    ]
    batches = {
        name: spark.read.schema(MEMBERS.schema).parquet(join_path(input_dir, name))
        for name in new_names
    }
    return merge_snapshots(table, batches)

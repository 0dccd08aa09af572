"""Incremental column profiling of the referral stream."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.literals import create_literal_df
from vouchline.operators.cells import Cells, unpivot_to_cells
from vouchline.operators.collapse import aggregate
from vouchline.profiling.columns import NULL_PLACEHOLDER
from vouchline.sources.catalog import DataFolder, Tables, normalise_nulls
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRAL_FIELDS, REFERRALS
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.stored import BatchTable
from vouchline.streaming.job import StreamJob, count_row_occurrences
from vouchline.streaming.replay import replay


def _to_profile_cells(raw_df: DataFrame) -> Cells:
    """Unpivot the referral fields to cells. Column 0 is an added all-null column whose null count is the row count."""
    return unpivot_to_cells(
        {
            REFERRALS.name: normalise_nulls(raw_df).selectExpr(
                "bigint(NULL) AS row_marker", *REFERRAL_FIELDS
            )
        }
    )


class FeedProfile(StreamJob):
    """Maintains exact null counts, distinct counts and min/max values for the raw referral columns.

    The state store tracks previously seen values, so each batch processes only its own values and the previous
    batch's profile.
    """

    sources = (REFERRALS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._layout = _to_profile_cells(create_literal_df(spark, [], REFERRALS.schema))
        self._profiles = BatchTable(spark, join_path(folder, "profiles"))

    def changes(self, streams: Tables) -> DataFrame:
        return count_row_occurrences(_to_profile_cells(streams[REFERRALS]).rows)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_null = self._layout.is_null
        bounds = [
            (agg_name, value_column)
            for value_column in self._layout.slots
            for agg_name in ("min", "max")
        ]
        stats_df = batch_df.selectExpr(
            "column_no",
            f"if({is_null}, copies, 0) AS null_count",
            f"bigint(is_new AND NOT {is_null}) AS distinct_count",
            *(
                f"{value_column} AS {agg_name}_{value_column}"
                for agg_name, value_column in bounds
            ),
        )
        if batch_no > 0:
            stats_df = stats_df.unionByName(self._profiles.read([batch_no - 1]))
        min_max_aggs = {
            f"{agg_name}_{value_column}": f"{agg_name}({agg_name}_{value_column})"
            for agg_name, value_column in bounds
        }
        profile_df = aggregate(
            stats_df,
            ["column_no"],
            null_count="max(null_count)",
            distinct_count="sum(distinct_count)",
            **min_max_aggs,
        )
        self._profiles.write(profile_df, batch_no)

    def result(self) -> DataFrame:
        profile_df = self._profiles.read(self._profiles.batches()[-1:])
        total_rows = profile_df.where("column_no = 0").select("null_count").scalar()
        column_stats_df = (
            self._layout.names()
            .where("column_no > 0")
            .join(profile_df, "column_no", "left")
        )
        result_df = column_stats_df.select(
            "column_name",
            total_rows.alias("total_rows"),
            "null_count",
            "distinct_count",
            self._layout.text("min_{}").alias("min_value"),
            self._layout.text("max_{}").alias("max_value"),
        )
        return result_df.fillna(0).fillna(NULL_PLACEHOLDER)


def stream_profile_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals in ``data_dir`` and return their column profile."""
    return replay(
        FeedProfile(spark, create_scratch_folder(spark, "stream")),
        DataFolder(spark, data_dir),
    )

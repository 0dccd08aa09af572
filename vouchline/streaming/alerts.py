"""Validate streaming referrals against the reward rules."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.filters import filter_without_pushdown
from vouchline.plans.cleaning import clean_table
from vouchline.plans.enrich import Dimensions
from vouchline.plans.rules import assess_referrals
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.folders import join_path
from vouchline.sources.schemas import REFERRALS
from vouchline.sources.scratch import materialize, create_scratch_folder
from vouchline.sources.stored import BatchTable
from vouchline.streaming.job import StreamJob
from vouchline.streaming.replay import replay

ALERT_COLUMNS = (
    "referral_id",
    "referrer_id",
    "referral_at",
    "num_reward_days",
    "invalid_reason",
)

# For a batch below this fraction of all referrals, prefiltering the static tables is cheaper than joining them in full.
SMALL_BATCH_SHARE = 0.1


class ReferralAlerts(StreamJob):
    """Appends one alert per invalid referral. The other ``tables`` are static and deduplicated only once."""

    sources = (REFERRALS,)

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self._dimensions = Dimensions(tables, keep=materialize)
        self._alerts = BatchTable(spark, join_path(folder, "alerts"))

    def changes(self, streams: Tables) -> DataFrame:
        return streams[REFERRALS]

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        referrals_df = clean_table(batch_df, REFERRALS)
        row_count = batch_df.count()
        dimensions = self._dimensions
        if row_count < SMALL_BATCH_SHARE * self._logged_referrals:
            dimensions = dimensions.limited_to(referrals_df, row_count)
        invalid_df = filter_without_pushdown(
            assess_referrals(referrals_df, dimensions), "NOT is_business_logic_valid"
        )
        self._alerts.write(invalid_df.select(*ALERT_COLUMNS), batch_no)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @cached_property
    def _logged_referrals(self) -> int:
        return self._dimensions.logs.count()


def stream_validate_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals in ``data_dir`` and return alerts for those that violate the reward rules."""
    tables = DataFolder(spark, data_dir)
    return replay(
        ReferralAlerts(spark, create_scratch_folder(spark, "stream"), tables), tables
    )

"""Define and build the referral report: 22 non-null columns, with rows numbered in referral file order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vouchline.functions.text import blank_if_missing
from vouchline.functions.times import format_datetime
from vouchline.operators.ranking import number_rows
from vouchline.plans.cleaning import clean_table
from vouchline.plans.enrich import Dimensions, enrich
from vouchline.plans.rules import apply_rules
from vouchline.sources.catalog import Tables
from vouchline.sources.schemas import REFERRALS, ROW_POSITION

ROW_NUMBER_COLUMN = "referral_details_id"


@dataclass(frozen=True)
class ReportColumn:
    """A report column's name, business definition and, if named differently, source column."""

    name: str
    meaning: str
    source: str | None = None

    @property
    def description(self) -> str:
        """The business definition, with the datetime format appended for timestamp columns."""
        is_timestamp = (self.source or "").endswith("_local")
        return (
            f"{self.meaning} Written as yyyy-MM-dd HH:mm:ss."
            if is_timestamp
            else self.meaning
        )


REPORT_LAYOUT = (
    ReportColumn(
        ROW_NUMBER_COLUMN,
        "The row's number, from 1 without gaps, in the order of the referral file.",
    ),
    ReportColumn("referral_id", "The referral's id in the programme's database."),
    ReportColumn(
        "referral_source",
        "How the referral was entered: User Sign Up, Draft Transaction or Lead.",
    ),
    ReportColumn(
        "referral_source_category",
        "The channel: Online, Offline, or for a lead its own category.",
    ),
    ReportColumn(
        "referral_at",
        "When the referral was made, on the referrer's clock.",
        "referral_at_local",
    ),
    ReportColumn("referrer_id", "The member who made the referral."),
    ReportColumn("referrer_name", "The hash of that member's latest known name."),
    ReportColumn(
        "referrer_phone_number", "The hash of that member's latest known phone number."
    ),
    ReportColumn(
        "referrer_homeclub", "The code of that member's latest known home club."
    ),
    ReportColumn("referee_id", "The invited person, who may also be a sales lead."),
    ReportColumn("referee_name", "The hash of the invited person's name."),
    ReportColumn("referee_phone", "The hash of the invited person's phone number."),
    ReportColumn(
        "referral_status",
        "Menunggu (pending), Berhasil (successful) or Tidak Berhasil (failed).",
    ),
    ReportColumn(
        "num_reward_days",
        "The whole free days attached to the referral; 0 for none.",
        "reward_days",
    ),
    ReportColumn("transaction_id", "The payment that the referral itself names."),
    ReportColumn(
        "transaction_status",
        "The status of the payment named by the referral, or else by its log.",
    ),
    ReportColumn(
        "transaction_at",
        "When that payment was made, on its club's clock.",
        "transaction_at_local",
    ),
    ReportColumn(
        "transaction_location", "The code of the club that took that payment."
    ),
    ReportColumn(
        "transaction_type", "What that payment bought; only New earns a reward."
    ),
    ReportColumn(
        "updated_at",
        "When the referral last changed, on the referrer's clock.",
        "updated_at_local",
    ),
    ReportColumn(
        "reward_granted_at",
        "The time of the leading audit entry, on the referrer's clock, even if it granted nothing.",
        "log_at_local",
    ),
    ReportColumn(
        "is_business_logic_valid",
        "Whether the referral and its reward obey the reward rules.",
    ),
)
REPORT_COLUMNS = tuple(column.name for column in REPORT_LAYOUT)


def _format_column(source: str, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return format_datetime(source)
    return blank_if_missing(source) if data_type == "string" else col(source)


def _sources(assessed: DataFrame) -> dict[str, str]:
    column_mapping = {
        column.name: column.source or column.name for column in REPORT_LAYOUT
    }
    return {
        name: source
        for name, source in column_mapping.items()
        if source in assessed.columns
    }


def apply_report_layout(
    assessed: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and format the report columns, skipping any whose source is missing, then append ``extra_columns``."""
    dtypes = dict(assessed.dtypes)
    formatted_columns = (
        _format_column(source, dtypes[source]).alias(name)
        for name, source in _sources(assessed).items()
    )
    return assessed.select(*formatted_columns, *extra_columns)


def format_report(assessed: DataFrame, referrals: DataFrame) -> DataFrame:
    """Assign row numbers to assessed referrals and format them as the report, sorted by row number.

    The rows are eagerly computed once and checkpointed. Their count must match that of ``referrals``.
    """
    projected = assessed.selectExpr(ROW_POSITION, *_sources(assessed).values())
    return apply_report_layout(
        number_rows(
            projected, ROW_POSITION, "referral_id", ROW_NUMBER_COLUMN, referrals
        )
    )


def build_report(tables: Tables) -> DataFrame:
    """Build the report from the seven raw tables. Fail unless it has exactly one row per referral."""
    referrals = clean_table(tables[REFERRALS], REFERRALS)
    return format_report(apply_rules(enrich(referrals, Dimensions(tables))), referrals)

"""Type casting and normalisation of the raw tables. Cleaning is one projection: no shuffle and no dropped rows."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from vouchline.functions.literals import quote_identifier
from vouchline.functions.text import (
    first_number,
    label,
    null_if_missing,
    parse_flag,
    parse_integer,
)
from vouchline.functions.times import to_local_datetime, parse_instant
from vouchline.functions.zones import repair_zone, usable_zone
from vouchline.sources.catalog import Tables, read_source
from vouchline.sources.schemas import (
    LEADS,
    MEMBERS,
    REFERRAL_LOGS,
    REFERRALS,
    REWARDS,
    TRANSACTIONS,
    ColumnKind,
    SourceTable,
)

_CLEANERS = {
    ColumnKind.INTEGER: parse_integer,
    ColumnKind.CODE: null_if_missing,
    ColumnKind.LABEL: lambda text: null_if_missing(text, label(text)),
    ColumnKind.TIME: parse_instant,
    ColumnKind.FLAG: parse_flag,
    ColumnKind.ZONE: lambda text: null_if_missing(text, repair_zone(text)),
}

# Tables with a per-row time zone, mapped to their (timestamp column, time zone column).
_LOCAL_TIME_COLUMNS = {
    MEMBERS: ("membership_expired_date", "timezone_homeclub"),
    LEADS: ("created_at", "timezone_location"),
    TRANSACTIONS: ("transaction_at", "timezone_transaction"),
}

# Columns that hold club codes, and column name keywords that indicate an ID or hashed PII.
CLUB_COLUMNS = (
    "homeclub",
    "transaction_location",
    "preferred_location",
    "referrer_homeclub",
)
IDENTIFIER_KEYWORDS = ("user_id", "phone", "name")


def infer_column_kind(column: str) -> ColumnKind:
    """Infer the kind of a string column not in the schema: IDs, PII and club codes are codes, the rest labels."""
    name = column.lower()
    is_id = name.rpartition("_")[2] == "id"
    if (
        is_id
        or column in CLUB_COLUMNS
        or any(keyword in name for keyword in IDENTIFIER_KEYWORDS)
    ):
        return ColumnKind.CODE
    return ColumnKind.LABEL


@cache
def cleaned_column(name: str, kind: ColumnKind) -> Column:
    """Return the expression that cleans a raw string column."""
    return _CLEANERS[kind](quote_identifier(name))


def clean_table(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Clean every string column of a raw batch or streaming DataFrame, skipping schema columns that are missing.

    Tables with a time zone column also get a ``*_local`` column with the local time, which is null if the time
    zone is invalid. Rewards get ``num_reward_days``.
    """
    column_kinds = {
        name: table.columns.get(name) or infer_column_kind(name)
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    }
    cleaned_df = raw_df.withColumns(
        {name: cleaned_column(name, kind) for name, kind in column_kinds.items()}
    )
    if table in _LOCAL_TIME_COLUMNS and set(_LOCAL_TIME_COLUMNS[table]) <= set(
        raw_df.columns
    ):
        time_col, zone_col = _LOCAL_TIME_COLUMNS[table]
        cleaned_df = cleaned_df.withColumn(
            f"{time_col}_local", to_local_datetime(time_col, usable_zone(zone_col))
        )
    if table is REWARDS and "reward_value" in column_kinds:
        cleaned_df = cleaned_df.withColumn(
            "num_reward_days", first_number("reward_value")
        )
    return cleaned_df


def clean_tables(tables: Tables) -> Tables:
    """Clean every table in ``tables``."""
    return {table: clean_table(raw_df, table) for table, raw_df in tables.items()}


def clean_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load referrals with UTC timestamps and a title-cased source. IDs, names and phone numbers are unchanged."""
    return clean_table(read_source(spark, data_dir, REFERRALS), REFERRALS)


def clean_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audit log with UTC timestamps and strictly parsed boolean flags. Duplicate rows are kept."""
    return clean_table(read_source(spark, data_dir, REFERRAL_LOGS), REFERRAL_LOGS)


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load member snapshots with repaired time zones, adding the expiry (UTC midnight) in home club local time."""
    return clean_table(read_source(spark, data_dir, MEMBERS), MEMBERS)


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lead history with title-cased labels, adding each timestamp in the preferred club's local time."""
    return clean_table(read_source(spark, data_dir, LEADS), LEADS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions with title-cased labels, adding each timestamp in the processing club's local time."""
    return clean_table(read_source(spark, data_dir, TRANSACTIONS), TRANSACTIONS)

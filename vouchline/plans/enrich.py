"""Enrich referrals with their referrer, status, reward, audit log, payment and channel.

All enrichment joins are left joins on exact key matches, so a null or unmatched key yields nulls. History tables
are aggregated to one row per key first, so only a duplicate payment or lookup key can cause join fan-out.
"""

from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from vouchline.functions.times import to_local_datetime
from vouchline.operators.joins import (
    salted_lookup_join,
    require_same_row_count,
    union_all,
)
from vouchline.plans.cleaning import clean_table, clean_referrals, clean_tables
from vouchline.plans.history import collapse_leads, collapse_logs, collapse_members
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.schemas import (
    LEADS,
    MEMBERS,
    REFERRAL_LOGS,
    REFERRALS,
    REWARDS,
    STATUSES,
    TRANSACTIONS,
    SourceTable,
)

ENRICHED_COLUMNS = (
    "referral_id",
    "row_pos",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "referrer_zone",
    "referral_at_local",
    "updated_at_local",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referrer_is_deleted",
    "referrer_expiry",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "has_log",
    "source_transaction_id",
    "is_reward_granted",
    "log_at_local",
    "transaction_id",
    "transaction_key",
    "transaction_status",
    "transaction_at",
    "transaction_at_local",
    "transaction_location",
    "transaction_type",
)

MAX_BROADCAST_REFERRALS = 500_000

_REFERRAL_LOCAL_TIME_COLUMNS = (
    "referrer_zone",
    "referral_at_local",
    "updated_at_local",
)

_CHANNEL_EXPR = """
    CASE
        WHEN contains(referral_source, 'Draft Transaction') THEN 'Offline'
        WHEN contains(referral_source, 'User Sign Up') THEN 'Online'
        WHEN contains(referral_source, 'Lead') THEN coalesce(lead_source_category, 'Unknown')
    END
"""


class Dimensions:
    """Cleaned dimension tables with one row per key and columns aliased for joining to referrals.

    Each dimension is built lazily and passed once through ``keep``. Jobs that join them repeatedly pass
    ``materialize`` so that the underlying history is aggregated only once.
    """

    def __init__(
        self, tables: Tables, keep: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self._tables = tables
        self._keep = keep

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Dimensions":
        """Load the dimensions from a data directory."""
        return cls(DataFolder(spark, data_dir))

    @cached_property
    def referrers(self) -> DataFrame:
        """The latest state of each member, which may differ from their state at referral time."""
        return self._project(
            collapse_members(self._cleaned(MEMBERS)),
            "user_id AS referrer_id",
            "name AS referrer_name",
            "phone_number AS referrer_phone_number",
            "homeclub AS referrer_homeclub",
            "is_deleted AS referrer_is_deleted",
            "usable_expiry AS referrer_expiry",
            "current_zone AS referrer_zone",
        )

    @cached_property
    def logs(self) -> DataFrame:
        """The audit log, aggregated to one row per referral."""
        return self._project(
            collapse_logs(self._cleaned(REFERRAL_LOGS)),
            "user_referral_id AS referral_id",
            "true AS has_log",
            "source_transaction_id",
            "is_reward_granted",
            "created_at AS log_at",
        )

    @cached_property
    def leads(self) -> DataFrame:
        """Each lead's first recorded category."""
        leads = collapse_leads(self._cleaned(LEADS))
        return self._project(
            leads, "lead_id AS referee_id", "source_category AS lead_source_category"
        )

    @cached_property
    def statuses(self) -> DataFrame:
        """The status name lookup table."""
        statuses = self._cleaned(STATUSES)
        return self._project(
            statuses, "id AS user_referral_status_id", "description AS referral_status"
        )

    @cached_property
    def rewards(self) -> DataFrame:
        """The reward lookup table, with each reward's text and parsed number of days."""
        return self._project(
            self._cleaned(REWARDS),
            "id AS referral_reward_id",
            "reward_value",
            "num_reward_days",
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Payments, with both the absolute timestamp and the local time at the transaction's club."""
        return self._project(
            self._cleaned(TRANSACTIONS),
            "transaction_id AS transaction_key",
            "transaction_status",
            "transaction_at",
            "transaction_at_local",
            "transaction_location",
            "transaction_type",
        )

    def repeats_a_key(self) -> bool:
        """Check for duplicate join keys in the three dimensions that are not aggregated before joining."""
        tables = enumerate([self.statuses, self.rewards, self.payments])
        keys = union_all(
            df.selectExpr(f"{i} AS table_no", f"string({df.columns[0]}) AS key")
            for i, df in tables
        )
        return (
            not keys.groupBy("table_no", "key")
            .count()
            .where("count > 1 AND key IS NOT NULL")
            .isEmpty()
        )

    def for_verdicts(self) -> "Dimensions":
        """Return a copy without display-only values, which Spark cannot prune once the rows are materialized."""
        pruned = copy(self)
        pruned.referrers = self.referrers.drop(
            "referrer_name", "referrer_phone_number", "referrer_homeclub"
        )
        pruned.logs = self.logs.withColumn("log_at", expr("timestamp(NULL)"))
        pruned.payments = self.payments.drop("transaction_location")
        return pruned

    def limited_to(self, referrals: DataFrame, referral_count: int) -> "Dimensions":
        """Filter the large dimensions to these referrals' join keys, unless there are too many to broadcast.

        An outer join would shuffle each large dimension in full. A broadcast semi-join filters it during the
        scan, even before its history is aggregated.
        """
        if referral_count > MAX_BROADCAST_REFERRALS:
            return self

        def filter_by_keys(dimension: DataFrame, keys: DataFrame) -> DataFrame:
            return dimension.join(broadcast(keys.distinct()), keys.columns, "left_semi")

        filtered = copy(self)
        filtered.statuses, filtered.rewards = self.statuses, self.rewards
        filtered.referrers = filter_by_keys(
            self.referrers, referrals.select("referrer_id")
        )
        filtered.logs = filter_by_keys(self.logs, referrals.select("referral_id"))
        payment_keys = [
            referrals.select("transaction_id"),
            filtered.logs.select("source_transaction_id"),
        ]
        filtered.payments = filter_by_keys(
            self.payments,
            union_all(keys.toDF("transaction_key") for keys in payment_keys),
        )
        return filtered

    def _cleaned(self, table: SourceTable) -> DataFrame:
        return clean_table(self._tables[table], table)

    def _project(self, df: DataFrame, *columns: str) -> DataFrame:
        return self._keep(df.selectExpr(*columns))


def with_status(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``referral_status``."""
    return salted_lookup_join(referrals, dimensions.statuses, "user_referral_status_id")


def with_status_and_reward(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``referral_status``, ``reward_value`` and ``num_reward_days``."""
    return salted_lookup_join(
        with_status(referrals, dimensions), dimensions.rewards, "referral_reward_id"
    )


def with_channel(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the marketing channel, derived from the referral source or, for leads, from the lead's category."""
    with_lead = salted_lookup_join(referrals, dimensions.leads, "referee_id")
    return with_lead.withColumn("referral_source_category", expr(_CHANNEL_EXPR))


def with_audit_log(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the audit log columns and ``transaction_key``: the referral's transaction id, falling back to the log's."""
    # Both sides have one row per referral, so this join cannot be skewed and reuses the aggregation's shuffle.
    return referrals.join(dimensions.logs, "referral_id", "left").withColumns(
        {
            "has_log": expr("has_log IS NOT NULL"),
            "transaction_key": expr("coalesce(transaction_id, source_transaction_id)"),
        }
    )


def with_log_and_payment(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the audit log columns, then join payments on the referral's transaction id, falling back to the log's."""
    return salted_lookup_join(
        with_audit_log(referrals, dimensions),
        dimensions.payments,
        "transaction_key",
        spread_by="referral_id",
    )


def with_referrer(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the referrer's details, and ``referral_at`` and ``updated_at`` in their home club's time zone."""
    local_times = {
        f"{column}_local": to_local_datetime(column, "referrer_zone")
        for column in ("referral_at", "updated_at")
    }
    return salted_lookup_join(
        referrals, dimensions.referrers, "referrer_id", spread_by="referral_at"
    ).withColumns(local_times)


def with_rule_inputs(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add all columns required by the reward rules.

    Status is joined first so that a filter on it runs before any shuffle. The wide referrer dimension is joined last.
    """
    return (
        referrals.transform(with_status_and_reward, dimensions)
        .transform(with_log_and_payment, dimensions)
        .transform(with_referrer, dimensions)
        .withColumn("log_at_local", to_local_datetime("log_at", "referrer_zone"))
    )


def enrich(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join cleaned referrals to all six dimensions."""
    return with_rule_inputs(with_channel(referrals, dimensions), dimensions)


def enrich_checked(referrals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Like :func:`enrich`, but fail fast if the joins change the row count.

    Only duplicate join keys can cause fan-out, so the row count check runs only when a dimension has any.
    """
    enriched = enrich(referrals, dimensions)
    if dimensions.repeats_a_key():
        require_same_row_count(enriched, referrals)
    return enriched


def localize_tables(tables: Tables) -> Tables:
    """Clean raw tables and add local times to referrals and audit logs.

    Neither table has a time zone column, so both use the referrer's time zone.
    """
    cleaned = dict(clean_tables(tables))
    referrals = with_referrer(cleaned[REFERRALS], Dimensions(tables))
    cleaned[REFERRALS] = referrals.select(
        *cleaned[REFERRALS].columns, *_REFERRAL_LOCAL_TIME_COLUMNS
    )
    if REFERRAL_LOGS in cleaned:
        timezones = referrals.selectExpr(
            "referral_id AS user_referral_id", "referrer_zone"
        )
        logs = salted_lookup_join(cleaned[REFERRAL_LOGS], timezones, "user_referral_id")
        cleaned[REFERRAL_LOGS] = logs.withColumn(
            "created_at_local", to_local_datetime("created_at", "referrer_zone")
        )
    return cleaned


def enrich_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the seven source tables into one typed row per referral. Fail if the joins change the row count."""
    enriched = enrich_checked(
        clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
    )
    return enriched.selectExpr(*ENRICHED_COLUMNS)


def resolve_status_and_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's status name and reward days, parsed from the lookup table's free text."""
    resolved = with_status_and_reward(
        clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
    )
    return resolved.select(
        "referral_id", "referral_status", "reward_value", "num_reward_days"
    )


def source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's marketing channel, with the source and lead category it is derived from."""
    return with_channel(
        clean_referrals(spark, data_dir), Dimensions.read(spark, data_dir)
    ).select(
        "referral_id",
        "referral_source",
        "lead_source_category",
        "referral_source_category",
    )


def localize_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert referral timestamps to the referrer's home club time zone, or null if it is missing or invalid."""
    tables = DataFolder(spark, data_dir, [REFERRALS, MEMBERS])
    return localize_tables(tables)[REFERRALS].select(
        "referral_id", *_REFERRAL_LOCAL_TIME_COLUMNS
    )


def localize_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each audit log timestamp to the referrer's time zone."""
    logs = localize_tables(
        DataFolder(spark, data_dir, [REFERRALS, REFERRAL_LOGS, MEMBERS])
    )[REFERRAL_LOGS]
    return logs.select(
        "id", "user_referral_id", "created_at", "referrer_zone", "created_at_local"
    )

"""Referential integrity and join cardinality checks.

The joins being checked are never executed, since a key that is frequent on both sides would cause a row
explosion. Instead, each key value is counted on both sides and all metrics are derived from the two counts.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.literals import create_literal_df
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import union_all
from vouchline.sources.catalog import DataFolder, Tables, normalise_nulls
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


@dataclass(frozen=True)
class KeyRelationship:
    """A column that references the key of a target table."""

    table: SourceTable
    column: str
    target: SourceTable


_REFERRAL_LOOKUPS = (
    KeyRelationship(REFERRALS, "referrer_id", MEMBERS),
    KeyRelationship(REFERRALS, "referee_id", LEADS),
    KeyRelationship(REFERRALS, "transaction_id", TRANSACTIONS),
    KeyRelationship(REFERRALS, "user_referral_status_id", STATUSES),
    KeyRelationship(REFERRALS, "referral_reward_id", REWARDS),
)
REPORT_JOINS = (
    KeyRelationship(REFERRALS, "referral_id", REFERRAL_LOGS),
    *_REFERRAL_LOOKUPS,
)
FOREIGN_KEYS = (
    *_REFERRAL_LOOKUPS,
    KeyRelationship(REFERRAL_LOGS, "user_referral_id", REFERRALS),
    KeyRelationship(REFERRAL_LOGS, "source_transaction_id", TRANSACTIONS),
)


def summarise_relationships(
    tables: Tables, relationships: Sequence[KeyRelationship], **agg_exprs: str
) -> DataFrame:
    """Return one row per relationship by applying ``agg_exprs`` to per-key counts.

    The expressions see one row per key ``value``, with its row counts in the referencing table (``referring``)
    and the target table (``matches``). Missing keys are grouped into one null row with no matches.
    """
    stack_args_by_table = defaultdict(list)
    for index, relationship in enumerate(relationships):
        stack_args_by_table[relationship.table].append(
            f"{index}, string({relationship.column}), true"
        )
        stack_args_by_table[relationship.target].append(
            f"{index}, string({relationship.target.key}), false"
        )
    keys_df = union_all(
        tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_no, value, refers)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    key_counts_df = aggregate(
        normalise_nulls(keys_df),
        ["link_no", "value"],
        referring="count_if(refers)",
        matches="count_if(NOT refers AND value IS NOT NULL)",
    )
    metadata_df = create_literal_df(
        keys_df.sparkSession,
        [
            (index, rel.table.name, rel.column, rel.target.name)
            for index, rel in enumerate(relationships)
        ],
        "link_no int, table_name string, column_name string, target_name string",
    )
    return (
        metadata_df.join(
            aggregate(key_counts_df, ["link_no"], **agg_exprs), "link_no", "left"
        )
        .drop("link_no")
        .fillna(0)
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the report's six joins would fan out referral rows if history were not deduplicated first."""
    agg_exprs = {
        "referral_rows": "sum(referring)",
        "joined_rows": "sum(referring * greatest(matches, 1))",
        "multiplied_referrals": "sum(if(matches > 1, referring, 0))",
        "max_matches": "max(if(referring > 0, matches, 0))",
    }
    join_stats_df = summarise_relationships(
        DataFolder(spark, data_dir), REPORT_JOINS, **agg_exprs
    )
    return join_stats_df.selectExpr(
        "target_name AS table_name",
        *agg_exprs,
        "joined_rows = referral_rows AS keeps_grain",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, matched and orphaned rows for each foreign key."""
    return summarise_relationships(
        DataFolder(spark, data_dir),
        FOREIGN_KEYS,
        missing_rows="sum(if(value IS NULL, referring, 0))",
        matched_rows="sum(if(matches > 0, referring, 0))",
        orphan_rows="sum(if(value IS NOT NULL AND matches = 0, referring, 0))",
        orphan_values="count_if(value IS NOT NULL AND matches = 0)",
    ).drop("target_name")

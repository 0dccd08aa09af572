"""The report's documented column constraints and their violation counts.

The report passes dirty source data through rather than hiding it, so violations are expected and only counted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.text import HASH_PATTERN
from vouchline.operators.joins import union_all
from vouchline.plans.cleaning import clean_table
from vouchline.plans.enrich import Dimensions, enrich_checked
from vouchline.plans.report import ROW_NUMBER_COLUMN, format_report, apply_report_layout
from vouchline.plans.rules import FAILED, PENDING, SUCCESSFUL, apply_rules
from vouchline.sources.catalog import DataFolder, Tables
from vouchline.sources.schemas import REFERRALS, ROW_POSITION


@dataclass(frozen=True)
class Constraint:
    """A constraint on one column. For row-level constraints, ``is_broken`` is the SQL predicate for a violation."""

    name: str
    column: str
    statement: str
    is_broken: str | None = None


def _build_column_constraints(
    name: str, description: str, violation_expr: str, *columns: str
) -> list[Constraint]:
    """Build a row-level constraint for each column, replacing ``$`` in ``violation_expr`` with the column name."""
    return [
        Constraint(name, column, description, violation_expr.replace("$", column))
        for column in columns
    ]


def _build_allowed_values_constraints(column: str, *values: str) -> list[Constraint]:
    description = f"One of: {', '.join(value or 'empty' for value in values)}."
    return _build_column_constraints(
        "allowed", description, f"$ NOT IN ({', '.join(map(repr, values))})", column
    )


_HASHED_COLUMNS = (
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referee_name",
    "referee_phone",
)
_TRANSACTION_COLUMNS = (
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
)

ROW_CONSTRAINTS = (
    *_build_column_constraints(
        "code",
        "32 ASCII letters or digits.",
        r"$ NOT RLIKE r'\A[A-Za-z0-9]{32}\z'",
        "referral_id",
    ),
    *_build_column_constraints(
        "hash",
        "Empty, or 32 lower-case hex digits.",
        f"$ <> '' AND $ NOT RLIKE r'{HASH_PATTERN}'",
        *_HASHED_COLUMNS,
    ),
    *_build_allowed_values_constraints(
        "referral_source", "User Sign Up", "Draft Transaction", "Lead"
    ),
    *_build_allowed_values_constraints("referral_status", PENDING, SUCCESSFUL, FAILED),
    *_build_allowed_values_constraints("transaction_type", "New", "Rejoin", ""),
    *_build_column_constraints(
        "present", "Never empty.", "$ = ''", "referral_source_category", "updated_at"
    ),
    *_build_column_constraints(
        "upper_case",
        "In upper case.",
        "$ <> upper($)",
        "referrer_homeclub",
        "transaction_location",
    ),
    *_build_column_constraints(
        "lead_only",
        "Empty unless the source is Lead.",
        "$ <> '' AND referral_source <> 'Lead'",
        "referee_id",
    ),
    *_build_column_constraints(
        "needs_transaction",
        "Empty without a transaction_id.",
        "$ <> '' AND transaction_id = ''",
        *_TRANSACTION_COLUMNS,
    ),
    *_build_column_constraints(
        "needs_grant",
        "Empty until granted.",
        "$ <> '' AND is_reward_granted IS NOT TRUE",
        "reward_granted_at",
    ),
)
UNIQUE_CONSTRAINTS = tuple(
    Constraint("unique", name, "No value twice.")
    for name in (ROW_NUMBER_COLUMN, "referral_id")
)
REPORT_CONSTRAINTS = UNIQUE_CONSTRAINTS + ROW_CONSTRAINTS


def build_unnumbered_report(tables: Tables) -> DataFrame:
    """Build unsorted report rows for counting, with ``row_pos`` instead of the row number, plus the grant flag."""
    enriched_df = enrich_checked(
        clean_table(tables[REFERRALS], REFERRALS), Dimensions(tables)
    )
    return apply_report_layout(
        apply_rules(enriched_df), (ROW_POSITION, "is_reward_granted")
    )


def count_unique_violations(tables: Tables) -> DataFrame:
    """Count violations of the two ``unique`` constraints.

    The report has one row per referral, and its row number depends only on ``row_pos`` and ``referral_id``. The
    report's numbering is therefore applied to just these two columns, skipping the enrichment joins.
    """
    ids_df = clean_table(tables[REFERRALS], REFERRALS).select(
        ROW_POSITION, "referral_id"
    )
    numbered_df = format_report(ids_df, ids_df)
    return union_all(
        numbered_df.selectExpr(
            f"'{constraint.name}' AS constraint_name",
            f"'{constraint.column}' AS column_name",
            f"count(*) - count(DISTINCT {constraint.column}) AS violations",
        )
        for constraint in UNIQUE_CONSTRAINTS
    )


def count_violations(
    df: DataFrame, constraints: tuple[Constraint, ...] = ROW_CONSTRAINTS
) -> DataFrame:
    """Count violations in a single aggregation, returning one row per row-level constraint, including zero counts."""
    counts_df = df.selectExpr(
        *(
            f"count_if({constraint.is_broken}) AS count_{i}"
            for i, constraint in enumerate(constraints)
        )
    )
    stack_args = ", ".join(
        f"'{constraint.name}', '{constraint.column}', count_{i}"
        for i, constraint in enumerate(constraints)
    )
    return counts_df.selectExpr(
        f"stack({len(constraints)}, {stack_args}) AS (constraint_name, column_name, violations)"
    )


def check_report_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows that violate each column constraint in the data dictionary."""
    tables = DataFolder(spark, data_dir)
    return union_all(
        [
            count_unique_violations(tables),
            count_violations(build_unnumbered_report(tables)),
        ]
    )

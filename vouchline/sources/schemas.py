"""Source table definitions for the referral programme: columns, column kinds, keys and row order."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

ROW_POSITION = "row_pos"


class ColumnKind(Enum):
    """The logical type of a raw column, which determines how it is cleaned."""

    INTEGER = "a whole number"
    CODE = "an id, hash or club code, compared exactly as it is written"
    LABEL = "free text in any case"
    TIME = "an ISO date or time"
    FLAG = "true or false"
    ZONE = "an IANA time zone name"

    @property
    def raw_type(self) -> str:
        """The column's Spark data type before cleaning."""
        return "bigint" if self is ColumnKind.INTEGER else "string"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A raw source table. The first column is the row ID, and ``key`` is the join key used by the report."""

    name: str
    file_name: str
    description: str
    key: str
    columns: Mapping[str, ColumnKind]

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        return ", ".join(
            f"{name} {kind.raw_type}" for name, kind in self.columns.items()
        )

    @property
    def row_id(self) -> str:
        """The row ID column. In the history tables, rows with the same ID are duplicates."""
        return next(iter(self.columns))

    @property
    def order_column(self) -> str:
        """The column that reproduces the source file's row order when sorted ascending."""
        return ROW_POSITION if ROW_POSITION in self.columns else "id"

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        """Return the names of the columns of the given kinds."""
        return [name for name, kind in self.columns.items() if kind in kinds]


REFERRALS = SourceTable(
    name="user_referrals",
    file_name="user_referrals.csv",
    description="One row per invitation that a member (the referrer) made to someone (the referee).",
    key="referral_id",
    columns={
        "referral_id": ColumnKind.CODE,
        "referral_at": ColumnKind.TIME,
        "referee_id": ColumnKind.CODE,
        "referee_name": ColumnKind.CODE,
        "referee_phone": ColumnKind.CODE,
        "referral_reward_id": ColumnKind.INTEGER,
        "referral_source": ColumnKind.LABEL,
        "referrer_id": ColumnKind.CODE,
        "transaction_id": ColumnKind.CODE,
        "updated_at": ColumnKind.TIME,
        "user_referral_status_id": ColumnKind.INTEGER,
        ROW_POSITION: ColumnKind.INTEGER,
    },
)

REFERRAL_LOGS = SourceTable(
    name="user_referral_logs",
    file_name="user_referral_logs.csv",
    description="The audit trail of referrals and their rewards, with any number of rows per referral.",
    key="user_referral_id",
    columns={
        "id": ColumnKind.INTEGER,
        "user_referral_id": ColumnKind.CODE,
        "source_transaction_id": ColumnKind.CODE,
        "created_at": ColumnKind.TIME,
        "is_reward_granted": ColumnKind.FLAG,
    },
)

MEMBERS = SourceTable(
    name="user_logs",
    file_name="user_logs.csv",
    description="Snapshots of member accounts; a member's highest id is the latest.",
    key="user_id",
    columns={
        "id": ColumnKind.INTEGER,
        "user_id": ColumnKind.CODE,
        "name": ColumnKind.CODE,
        "phone_number": ColumnKind.CODE,
        "homeclub": ColumnKind.CODE,
        "timezone_homeclub": ColumnKind.ZONE,
        "membership_expired_date": ColumnKind.TIME,
        "is_deleted": ColumnKind.FLAG,
    },
)

LEADS = SourceTable(
    name="lead_logs",
    file_name="lead_log.csv",
    description="The history of sales leads, some of whom are referees.",
    key="lead_id",
    columns={
        "id": ColumnKind.INTEGER,
        "lead_id": ColumnKind.CODE,
        "source_category": ColumnKind.LABEL,
        "created_at": ColumnKind.TIME,
        "preferred_location": ColumnKind.CODE,
        "timezone_location": ColumnKind.ZONE,
        "current_status": ColumnKind.LABEL,
    },
)

STATUSES = SourceTable(
    name="user_referral_statuses",
    file_name="user_referral_statuses.csv",
    description="The names of the referral statuses.",
    key="id",
    columns={
        "id": ColumnKind.INTEGER,
        "description": ColumnKind.LABEL,
        "created_at": ColumnKind.TIME,
    },
)

REWARDS = SourceTable(
    name="referral_rewards",
    file_name="referral_rewards.csv",
    description="The rewards on offer, as text such as '14 days'.",
    key="id",
    columns={
        "id": ColumnKind.INTEGER,
        "reward_value": ColumnKind.LABEL,
        "created_at": ColumnKind.TIME,
        "reward_type": ColumnKind.INTEGER,
    },
)

TRANSACTIONS = SourceTable(
    name="paid_transactions",
    file_name="paid_transactions.csv",
    description="One row per payment, whether or not a referral led to it.",
    key="transaction_id",
    columns={
        "transaction_id": ColumnKind.CODE,
        "transaction_status": ColumnKind.LABEL,
        "transaction_at": ColumnKind.TIME,
        "transaction_location": ColumnKind.CODE,
        "timezone_transaction": ColumnKind.ZONE,
        "transaction_type": ColumnKind.LABEL,
        ROW_POSITION: ColumnKind.INTEGER,
    },
)

SOURCE_TABLES = (
    REFERRALS,
    REFERRAL_LOGS,
    MEMBERS,
    LEADS,
    STATUSES,
    REWARDS,
    TRANSACTIONS,
)
GROWING_TABLES = (REFERRALS, REFERRAL_LOGS, MEMBERS, LEADS, TRANSACTIONS)

# Referral columns excluding the row position. Follow-up extracts contain these too.
REFERRAL_FIELDS = tuple(name for name in REFERRALS.columns if name != ROW_POSITION)

"""DuckDB SQL versions of the data quality checks, which the tests compare with the Spark results."""

from vouchline.functions.sql import (
    count_where,
    parse_boolean_sql,
    text,
    time,
    total,
    union_all,
    valid_timezone_sql,
    with_ctes,
    clean_timezone_sql,
)
from vouchline.jobs.sql import REPORT_SQL
from vouchline.plans.sql import (
    CLEAN_REFERRAL_LOGS_SQL,
    CLEAN_REFERRALS_SQL,
    COLLAPSED_LOGS_SQL,
    EXTRACT_LINES_SQL,
    EXTRACT_RECORDS_SQL,
)
from vouchline.sources.schemas import REFERRAL_FIELDS, SOURCE_TABLES


def _select_keys_sql(table: str, column: str) -> str:
    return f"SELECT {text(f'{column}::VARCHAR')} AS key FROM {table}"


SOURCE_CENSUS_SQL = union_all(
    f"""SELECT '{table.name}' AS table_name, '{table.key}' AS key_column, {total("n")} AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table.name})) AS distinct_rows,
        {total("n", "key IS NULL")} AS missing_keys, count(key) AS distinct_keys,
        coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key
    FROM (SELECT key, count(*) AS n FROM ({_select_keys_sql(table.name, table.key)}) GROUP BY key)"""
    for table in SOURCE_TABLES
)

_REFERRAL_RELATIONSHIPS = [
    ("user_referrals", "referrer_id", "user_logs", "user_id"),
    ("user_referrals", "referee_id", "lead_logs", "lead_id"),
    ("user_referrals", "transaction_id", "paid_transactions", "transaction_id"),
    ("user_referrals", "user_referral_status_id", "user_referral_statuses", "id"),
    ("user_referrals", "referral_reward_id", "referral_rewards", "id"),
]
_LOG_RELATIONSHIPS = [
    ("user_referral_logs", "user_referral_id", "user_referrals", "referral_id"),
    (
        "user_referral_logs",
        "source_transaction_id",
        "paid_transactions",
        "transaction_id",
    ),
]


def _match_counts_sql(
    table: str, column: str, target_table: str, target_column: str
) -> str:
    return f"""SELECT key, coalesce(n, 0) AS matches FROM ({_select_keys_sql(table, column)})
        LEFT JOIN (SELECT key, count(*) AS n FROM ({_select_keys_sql(target_table, target_column)}) GROUP BY key) USING (key)"""


JOIN_GRAIN_SQL = union_all(
    f"""SELECT '{relationship[2]}' AS table_name, count(*) AS referral_rows,
        {total("greatest(matches, 1)")} AS joined_rows, {count_where("matches >= 2")} AS multiplied_referrals,
        coalesce(max(matches), 0) AS max_matches, joined_rows = referral_rows AS keeps_grain
    FROM ({_match_counts_sql(*relationship)})"""
    for relationship in [
        ("user_referrals", "referral_id", "user_referral_logs", "user_referral_id"),
        *_REFERRAL_RELATIONSHIPS,
    ]
)

ORPHAN_KEYS_SQL = union_all(
    f"""SELECT '{relationship[0]}' AS table_name, '{relationship[1]}' AS column_name, count(*) - count(key) AS missing_rows,
        {count_where("matches > 0")} AS matched_rows, count(key) FILTER (WHERE matches = 0) AS orphan_rows,
        count(DISTINCT key) FILTER (WHERE matches = 0) AS orphan_values
    FROM ({_match_counts_sql(*relationship)})"""
    for relationship in [*_REFERRAL_RELATIONSHIPS, *_LOG_RELATIONSHIPS]
)

PAYMENT_RECONCILIATION_SQL = f"""
SELECT referral_id, transaction_id, source_transaction_id, coalesce(len(named), 0) AS logged_transactions,
    CASE WHEN transaction_id IS NULL AND named IS NULL THEN 'neither'
        WHEN named IS NULL THEN 'referral_only'
        WHEN transaction_id IS NULL THEN 'log_only'
        WHEN named = [transaction_id] THEN 'agree'
        ELSE 'conflict'
    END AS outcome
FROM ({CLEAN_REFERRALS_SQL})
LEFT JOIN ({COLLAPSED_LOGS_SQL}) c ON c.user_referral_id = referral_id
LEFT JOIN (
    SELECT user_referral_id, list(DISTINCT source_transaction_id) AS named
    FROM ({CLEAN_REFERRAL_LOGS_SQL})
    WHERE source_transaction_id IS NOT NULL
    GROUP BY user_referral_id) n ON n.user_referral_id = referral_id
"""

LATE_LOG_ROWS_SQL = f"""
SELECT *, (epoch_us(newest_before) - epoch_us(created_at)) // 1000000 AS late_seconds
FROM (
    SELECT *, max(created_at) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest_before
    FROM (SELECT DISTINCT id, user_referral_id, created_at FROM ({CLEAN_REFERRAL_LOGS_SQL})))
WHERE created_at < newest_before - INTERVAL 1 HOUR
"""

_VIOLATION_CONDITIONS = [
    ("code", "NOT regexp_full_match(value, '[0-9a-zA-Z]{32}')", "referral_id"),
    (
        "hash",
        "NOT regexp_full_match(value, '([0-9a-f]{32})?')",
        "referrer_id referrer_name referrer_phone_number referee_name referee_phone",
    ),
    (
        "allowed",
        "value NOT IN ('User Sign Up', 'Draft Transaction', 'Lead')",
        "referral_source",
    ),
    (
        "allowed",
        "value NOT IN ('Menunggu', 'Berhasil', 'Tidak Berhasil')",
        "referral_status",
    ),
    ("allowed", "value NOT IN ('New', 'Rejoin', '')", "transaction_type"),
    ("present", "value = ''", "referral_source_category updated_at"),
    ("upper_case", "value <> upper(value)", "referrer_homeclub transaction_location"),
    ("lead_only", "value <> '' AND referral_source <> 'Lead'", "referee_id"),
    (
        "needs_transaction",
        "value <> '' AND transaction_id = ''",
        "transaction_status transaction_at transaction_location transaction_type",
    ),
    (
        "needs_grant",
        "value <> '' AND is_reward_granted IS NOT TRUE",
        "reward_granted_at",
    ),
]
_VIOLATION_COUNTS = [
    ("unique", "count(*) - count(DISTINCT value)", "referral_details_id referral_id"),
    *(
        (name, count_where(condition), columns)
        for name, condition, columns in _VIOLATION_CONDITIONS
    ),
]

CONSTRAINT_VIOLATIONS_SQL = with_ctes(
    union_all(
        f"""SELECT '{name}' AS constraint_name, '{column}' AS column_name, {count_expr} AS violations
        FROM (SELECT *, {column} AS value FROM report)"""
        for name, count_expr, columns in _VIOLATION_COUNTS
        for column in columns.split()
    ),
    report=f"SELECT * FROM ({REPORT_SQL}) LEFT JOIN ({COLLAPSED_LOGS_SQL}) ON user_referral_id = referral_id",
)

_PARSE_EXPRESSIONS = {
    "bad_time": time("cell"),
    "bad_flag": parse_boolean_sql("cell"),
    "bad_zone": valid_timezone_sql(clean_timezone_sql("cell")),
    "no_number": "nullif(regexp_extract(cell, '[0-9]'), '')",
}
_PARSED_COLUMNS = [
    ("user_referrals", "referral_id", "referral_at", "bad_time"),
    ("user_referrals", "referral_id", "updated_at", "bad_time"),
    ("user_referral_logs", "id", "created_at", "bad_time"),
    ("user_referral_logs", "id", "is_reward_granted", "bad_flag"),
    ("user_logs", "id", "timezone_homeclub", "bad_zone"),
    ("user_logs", "id", "membership_expired_date", "bad_time"),
    ("user_logs", "id", "is_deleted", "bad_flag"),
    ("lead_logs", "id", "created_at", "bad_time"),
    ("lead_logs", "id", "timezone_location", "bad_zone"),
    ("user_referral_statuses", "id", "created_at", "bad_time"),
    ("referral_rewards", "id", "reward_value", "no_number"),
    ("referral_rewards", "id", "created_at", "bad_time"),
    ("paid_transactions", "transaction_id", "transaction_at", "bad_time"),
    ("paid_transactions", "transaction_id", "timezone_transaction", "bad_zone"),
]

UNPARSEABLE_CELLS_SQL = union_all(
    f"""SELECT '{table}' AS table_name, row_key, '{column}' AS column_name, cell AS raw_value,
        '{problem}' AS problem
    FROM (SELECT DISTINCT {key}::VARCHAR AS row_key, {text(column)} AS cell FROM {table})
    WHERE cell IS NOT NULL AND {_PARSE_EXPRESSIONS[problem]} IS NULL"""
    for table, key, column, problem in _PARSED_COLUMNS
)

EXTRACT_AUDIT_SQL = with_ctes(
    f"""
    SELECT f.file_id,
        {count_where("outcome = 'accepted'")} AS accepted,
        {count_where("outcome = 'bad_quoting'")} AS bad_quoting,
        {count_where("outcome = 'bad_cell_count'")} AS bad_cell_count,
        {count_where("outcome = 'missing_id'")} AS missing_id,
        list_sort(list_filter(expected, lambda name: name NOT IN found)) AS absent_columns,
        list_sort(list_filter(found, lambda name: name NOT IN expected)) AS unknown_columns,
        copy_of
    FROM files f LEFT JOIN ({EXTRACT_RECORDS_SQL}) r ON r.file_id = f.file_id
    GROUP BY f.file_id, expected, found, copy_of
    """,
    files=f"""
    SELECT f.file_id, {list(REFERRAL_FIELDS)} AS expected, coalesce(list_distinct(cells), []) AS found,
        CASE WHEN content <> '' THEN nullif(min(f.file_id) OVER (PARTITION BY content), f.file_id) END AS copy_of
    FROM referral_files f LEFT JOIN ({EXTRACT_LINES_SQL}) h ON h.file_id = f.file_id AND line_no = 1
    """,
)

_CLUB_TIMEZONE_COLUMNS = (
    ("user_logs", "id", "homeclub", "timezone_homeclub"),
    ("lead_logs", "id", "preferred_location", "timezone_location"),
    (
        "paid_transactions",
        "transaction_id",
        "transaction_location",
        "timezone_transaction",
    ),
)

TIMEZONE_REPAIRS_SQL = with_ctes(
    """
    SELECT table_name, row_key, club, old_zone, new_zone, support
    FROM judged LEFT JOIN (SELECT * FROM shares WHERE support > 0.5) USING (club)
    WHERE vote IS NULL
    """,
    listed=union_all(
        f"""SELECT DISTINCT '{table}' AS table_name, {key}::VARCHAR AS row_key, {text(club_column)} AS club,
            {clean_timezone_sql(timezone_column)} AS old_zone FROM {table}"""
        for table, key, club_column, timezone_column in _CLUB_TIMEZONE_COLUMNS
    ),
    judged=f"SELECT *, {valid_timezone_sql('old_zone')} AS vote FROM listed",
    shares="""
    SELECT club, vote AS new_zone, count(*) / sum(count(*)) OVER (PARTITION BY club) AS support
    FROM judged WHERE vote IS NOT NULL GROUP BY club, vote
    """,
)

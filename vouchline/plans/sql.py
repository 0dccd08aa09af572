"""DuckDB SQL reference implementation of the report stages, used by tests to verify the Spark results."""

from vouchline.functions.sql import (
    is_present_sql,
    parse_boolean_sql,
    clean_label_sql,
    local_time_sql,
    text,
    time,
    valid_timezone_sql,
    with_ctes,
    clean_timezone_sql,
)

CLEAN_REFERRAL_FIELDS = f"""
    {text("referral_id")} AS referral_id, {time("referral_at")} AS referral_at,
    {text("referee_id")} AS referee_id, {text("referee_name")} AS referee_name,
    {text("referee_phone")} AS referee_phone, referral_reward_id, {clean_label_sql("referral_source")} AS referral_source,
    {text("referrer_id")} AS referrer_id, {text("transaction_id")} AS transaction_id,
    {time("updated_at")} AS updated_at, user_referral_status_id
"""

CLEAN_REFERRALS_SQL = f"SELECT {CLEAN_REFERRAL_FIELDS}, row_pos FROM user_referrals"

CLEAN_REFERRAL_LOGS_SQL = f"""
SELECT id, {text("user_referral_id")} AS user_referral_id,
    {text("source_transaction_id")} AS source_transaction_id, {time("created_at")} AS created_at,
    {parse_boolean_sql("is_reward_granted")} AS is_reward_granted
FROM user_referral_logs
"""

CLEAN_MEMBERS_SQL = f"""
SELECT *, {local_time_sql("membership_expired_date", valid_timezone_sql("timezone_homeclub"))} AS membership_expired_date_local
FROM (
    SELECT id, {text("user_id")} AS user_id, {text("name")} AS name, {text("phone_number")} AS phone_number,
        {text("homeclub")} AS homeclub, {clean_timezone_sql("timezone_homeclub")} AS timezone_homeclub,
        {time("membership_expired_date")} AS membership_expired_date, {parse_boolean_sql("is_deleted")} AS is_deleted
    FROM user_logs)
"""

CLEAN_LEADS_SQL = f"""
SELECT *, {local_time_sql("created_at", valid_timezone_sql("timezone_location"))} AS created_at_local
FROM (
    SELECT id, {text("lead_id")} AS lead_id, {clean_label_sql("source_category")} AS source_category,
        {time("created_at")} AS created_at, {text("preferred_location")} AS preferred_location,
        {clean_timezone_sql("timezone_location")} AS timezone_location, {clean_label_sql("current_status")} AS current_status
    FROM lead_logs)
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT *, {local_time_sql("transaction_at", valid_timezone_sql("timezone_transaction"))} AS transaction_at_local
FROM (
    SELECT {text("transaction_id")} AS transaction_id, {clean_label_sql("transaction_status")} AS transaction_status,
        {time("transaction_at")} AS transaction_at, {text("transaction_location")} AS transaction_location,
        {clean_timezone_sql("timezone_transaction")} AS timezone_transaction,
        {clean_label_sql("transaction_type")} AS transaction_type, row_pos
    FROM paid_transactions)
"""

_LOG_ORDER = "source_transaction_id IS NULL, created_at DESC NULLS LAST, id"


def _first_non_null_sql(order_by: str, *columns: str) -> str:
    return ", ".join(
        f"first({c} ORDER BY {order_by}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in columns
    )


LOG_PRIORITY_SQL = f"""
SELECT id, user_referral_id,
    row_number() OVER (PARTITION BY user_referral_id ORDER BY {_LOG_ORDER}) AS priority,
    count(*) OVER (PARTITION BY user_referral_id) AS log_count
FROM (SELECT DISTINCT * FROM ({CLEAN_REFERRAL_LOGS_SQL}))
WHERE user_referral_id IS NOT NULL
"""

COLLAPSED_LOGS_SQL = f"""
SELECT user_referral_id,
    {_first_non_null_sql(_LOG_ORDER, "id", "source_transaction_id", "created_at", "is_reward_granted")}
FROM ({CLEAN_REFERRAL_LOGS_SQL})
WHERE user_referral_id IS NOT NULL
GROUP BY user_referral_id
"""

LATEST_MEMBER_SQL = f"""
SELECT user_id, {_first_non_null_sql("id DESC", "id", "name", "phone_number", "homeclub", "timezone_homeclub")},
    {_first_non_null_sql("id DESC", "membership_expired_date", "is_deleted")},
    max_by(membership_expired_date, id) FILTER (WHERE membership_expired_date_local IS NOT NULL) AS usable_expiry
FROM ({CLEAN_MEMBERS_SQL})
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

MEMBER_ZONE_SQL = f"""
SELECT user_id, {valid_timezone_sql("last_zone")} AS current_zone, last_recorded_zone
FROM (
    SELECT user_id, last(timezone_homeclub ORDER BY id) AS last_zone,
        max_by(timezone_homeclub, id) FILTER (WHERE timezone_homeclub IS NOT NULL) AS last_recorded_zone
    FROM ({CLEAN_MEMBERS_SQL})
    WHERE user_id IS NOT NULL
    GROUP BY user_id)
"""

FIRST_LEAD_SQL = f"""
SELECT lead_id, {_first_non_null_sql("id", "id", "source_category", "created_at", "preferred_location")},
    {_first_non_null_sql("id", "timezone_location", "current_status")}
FROM ({CLEAN_LEADS_SQL})
WHERE lead_id IS NOT NULL
GROUP BY lead_id
"""

_STATUSES_SQL = f"SELECT id, {clean_label_sql('description')} AS referral_status FROM user_referral_statuses"
_REWARDS_SQL = rf"""
SELECT id, try_cast(regexp_extract(reward_value, '\d+(\.\d+)?') AS DOUBLE) AS num_reward_days,
    {clean_label_sql("reward_value")} AS reward_value
FROM referral_rewards
"""

STATUS_AND_REWARD_SQL = f"""
SELECT referral_id, referral_status, reward_value, num_reward_days
FROM ({CLEAN_REFERRALS_SQL})
LEFT JOIN ({_STATUSES_SQL}) s ON s.id = user_referral_status_id
LEFT JOIN ({_REWARDS_SQL}) w ON w.id = referral_reward_id
"""

SOURCE_CATEGORY_SQL = f"""
SELECT referral_id, referral_source, source_category AS lead_source_category,
    CASE WHEN referral_source LIKE '%Draft Transaction%' THEN 'Offline'
        WHEN referral_source LIKE '%User Sign Up%' THEN 'Online'
        WHEN referral_source LIKE '%Lead%' THEN coalesce(source_category, 'Unknown')
    END AS referral_source_category
FROM ({CLEAN_REFERRALS_SQL}) LEFT JOIN ({FIRST_LEAD_SQL}) ON lead_id = referee_id
"""

LOCAL_REFERRALS_SQL = f"""
SELECT referral_id, current_zone AS referrer_zone, {local_time_sql("referral_at", "current_zone")} AS referral_at_local,
    {local_time_sql("updated_at", "current_zone")} AS updated_at_local
FROM ({CLEAN_REFERRALS_SQL}) LEFT JOIN ({MEMBER_ZONE_SQL}) ON user_id = referrer_id
"""

LOCAL_REFERRAL_LOGS_SQL = f"""
SELECT id, user_referral_id, created_at, referrer_zone, {local_time_sql("created_at", "referrer_zone")} AS created_at_local
FROM ({CLEAN_REFERRAL_LOGS_SQL}) LEFT JOIN ({LOCAL_REFERRALS_SQL}) ON referral_id = user_referral_id
"""

_JOINED_SQL = f"""
SELECT r.referral_id, r.row_pos, referral_source, referral_at, current_zone AS referrer_zone,
    {local_time_sql("referral_at", "current_zone")} AS referral_at_local,
    {local_time_sql("updated_at", "current_zone")} AS updated_at_local,
    referrer_id, m.name AS referrer_name, m.phone_number AS referrer_phone_number,
    m.homeclub AS referrer_homeclub, m.is_deleted AS referrer_is_deleted, m.usable_expiry AS referrer_expiry,
    referee_id, referee_name, referee_phone, referral_status, num_reward_days,
    l.id IS NOT NULL AS has_log, source_transaction_id, is_reward_granted,
    {local_time_sql("l.created_at", "current_zone")} AS log_at_local,
    r.transaction_id, coalesce(r.transaction_id, source_transaction_id) AS transaction_key,
    transaction_status, transaction_at, transaction_at_local, transaction_location, transaction_type
FROM referrals r
LEFT JOIN ({MEMBER_ZONE_SQL}) z ON z.user_id = referrer_id
LEFT JOIN ({LATEST_MEMBER_SQL}) m ON m.user_id = referrer_id
LEFT JOIN ({_STATUSES_SQL}) s ON s.id = user_referral_status_id
LEFT JOIN ({_REWARDS_SQL}) w ON w.id = referral_reward_id
LEFT JOIN ({COLLAPSED_LOGS_SQL}) l ON l.user_referral_id = r.referral_id
LEFT JOIN ({CLEAN_TRANSACTIONS_SQL}) t ON t.transaction_id = coalesce(r.transaction_id, source_transaction_id)
"""

ENRICHED_REFERRALS_SQL = with_ctes(
    f"""
    SELECT j.referral_id, row_pos, j.referral_source, referral_source_category,
        j.* EXCLUDE (referral_id, row_pos, referral_source)
    FROM ({_JOINED_SQL}) j JOIN ({SOURCE_CATEGORY_SQL}) c ON c.referral_id = j.referral_id
    """,
    referrals=CLEAN_REFERRALS_SQL,
)

RULE_FLAGS = (
    "has_reward",
    "has_transaction",
    "is_paid",
    "is_new",
    "after_referral",
    "same_month",
    "membership_active",
    "not_deleted",
    "reward_granted",
)

_FLAGGED_SQL = f"""
SELECT *,
    referral_at_local IS NOT NULL AND transaction_at_local IS NOT NULL AS both_known,
    (referral_status = 'Berhasil') IS TRUE AS succeeded,
    coalesce(trunc(num_reward_days), 0)::BIGINT AS whole_days,
    coalesce(strftime(referral_at_local, '%Y-%m'), '') AS referral_month,
    (num_reward_days > 0) IS TRUE AS has_reward,
    {is_present_sql("transaction_id")} AS has_transaction,
    (transaction_status ILIKE 'paid') IS TRUE AS is_paid,
    (transaction_type ILIKE 'new') IS TRUE AS is_new,
    both_known AND transaction_at > referral_at AS after_referral,
    both_known AND referral_month = strftime(transaction_at_local, '%Y-%m') AS same_month,
    referrer_expiry IS NULL
        OR (referral_at_local IS NOT NULL AND referrer_expiry > referral_at) AS membership_active,
    NOT coalesce(referrer_is_deleted, false) AS not_deleted,
    is_reward_granted IS TRUE OR NOT has_log AS reward_granted
FROM ({_JOINED_SQL})
"""

_VALIDATED_SQL = f"""
SELECT *,
    CASE WHEN succeeded THEN {" AND ".join(RULE_FLAGS)}
        WHEN referral_status IN ('Menunggu', 'Tidak Berhasil') THEN NOT has_reward
        ELSE false
    END AS is_business_logic_valid,
    CASE WHEN is_business_logic_valid THEN ''
        WHEN succeeded THEN coalesce(nullif(concat_ws('; ',
            CASE WHEN NOT has_reward THEN 'no reward value' END,
            CASE WHEN NOT has_transaction THEN 'no transaction id' END,
            CASE WHEN NOT is_paid THEN 'txn_status=' || coalesce(transaction_status, 'nan') END,
            CASE WHEN NOT is_new THEN 'txn_type=' || coalesce(transaction_type, 'nan') END,
            CASE WHEN both_known AND NOT after_referral THEN 'transaction before referral' END,
            CASE WHEN NOT reward_granted THEN 'reward not granted' END), ''), 'multiple conditions')
        WHEN referral_status IN ('Menunggu', 'Tidak Berhasil') THEN 'reward on pending/failed referral'
        ELSE 'unknown status: ' || coalesce(referral_status, 'nan')
    END AS invalid_reason
FROM ({_FLAGGED_SQL})
"""


def build_assessed_sql(referrals_sql: str) -> str:
    """Build SQL that adds enriched columns, rule flags and the validation result to a query of cleaned referrals."""
    return with_ctes(_VALIDATED_SQL, referrals=referrals_sql)


ASSESSED_SQL = build_assessed_sql(CLEAN_REFERRALS_SQL)

ASSESSED_WITH_CHANNEL_SQL = f"""
SELECT a.*, coalesce(referral_source_category, '') AS referral_source_category
FROM ({ASSESSED_SQL}) a JOIN ({SOURCE_CATEGORY_SQL}) c ON c.referral_id = a.referral_id
"""

RULE_CHECKS_SQL = f"SELECT referral_id, {', '.join(RULE_FLAGS)} FROM ({ASSESSED_SQL})"

VERDICTS_SQL = f"""
SELECT referral_id, referral_status, is_business_logic_valid, invalid_reason FROM ({ASSESSED_SQL})
"""

_CSV_FIELD_PATTERN = '"([^"]|"")*"|[^",]*'

EXTRACT_LINES_SQL = rf"""
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)*') THEN list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END)
    END AS cells
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM referral_files))
WHERE line <> ''
"""

EXTRACT_RECORDS_SQL = with_ctes(
    f"""
    SELECT r.file_id, r.line_no, r.cells, h.cells AS header,
        CASE WHEN r.cells IS NULL THEN 'bad_quoting'
            WHEN len(r.cells) <> coalesce(len(h.cells), 0) THEN 'bad_cell_count'
            WHEN {text("r.cells[list_position(h.cells, 'referral_id')]")} IS NULL THEN 'missing_id'
            ELSE 'accepted'
        END AS outcome
    FROM file_lines r LEFT JOIN file_lines h ON h.file_id = r.file_id AND h.line_no = 1
    WHERE r.line_no > 1
    """,
    file_lines=EXTRACT_LINES_SQL,
)

"""Batch DuckDB reference queries that the tests compare against the streaming jobs' final results."""

from vouchline.functions.sql import count_where, micros_between_sql, with_ctes
from vouchline.jobs.sql import CATALOG_PROFILE_SQL
from vouchline.plans.sql import (
    ASSESSED_SQL,
    CLEAN_REFERRAL_LOGS_SQL,
    CLEAN_REFERRALS_SQL,
    CLEAN_TRANSACTIONS_SQL,
)

INGESTED_LOGS_SQL = (
    f"SELECT DISTINCT *, created_at::DATE AS log_date FROM ({CLEAN_REFERRAL_LOGS_SQL})"
)

REFERRAL_ALERTS_SQL = f"""
SELECT referral_id, referrer_id, referral_at, num_reward_days, invalid_reason
FROM ({ASSESSED_SQL})
WHERE NOT is_business_logic_valid
"""

REFERRAL_WINDOWS_SQL = f"""
SELECT window_start, coalesce(referral_source, '') AS referral_source, count(*) AS referrals,
    count(referral_reward_id) AS with_reward_id, {count_where("referrer_id IS NULL")} AS without_referrer
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, referral_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({CLEAN_REFERRALS_SQL})
    WHERE referral_at IS NOT NULL)
GROUP BY 1, 2
"""

MATCHED_PAYMENTS_SQL = f"""
SELECT referral_id, transaction_id, referral_at, transaction_at,
    {micros_between_sql("referral_at", "transaction_at")} // 1000 AS delay_ms
FROM ({CLEAN_REFERRALS_SQL}) JOIN ({CLEAN_TRANSACTIONS_SQL}) USING (transaction_id)
WHERE transaction_status = 'Paid' AND transaction_at > referral_at
    AND transaction_at <= referral_at + INTERVAL 31 DAY
"""

REFERRER_SESSIONS_SQL = with_ctes(
    """
    SELECT referrer_id, min(referral_at) AS started_at, max(referral_at) AS ended_at, count(*) AS referrals,
        count(DISTINCT referee_phone) AS referee_phones
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY referrer_id ORDER BY referral_at) AS session_no FROM marked)
    GROUP BY referrer_id, session_no
    HAVING count(*) >= 3
    """,
    marked=f"""
    SELECT *, (referral_at > lag(referral_at) OVER timeline + INTERVAL 1800 SECOND) IS NOT FALSE AS opens
    FROM ({CLEAN_REFERRALS_SQL})
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY referrer_id ORDER BY referral_at)
    """,
)

FEED_PROFILE_SQL = f"""
SELECT column_name, total_rows, null_count, distinct_count, min_value, max_value
FROM ({CATALOG_PROFILE_SQL})
WHERE table_name = 'user_referrals'
"""

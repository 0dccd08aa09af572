"""DuckDB reference queries for the management reports. Tests compare them with the Spark results."""

from vouchline.functions.sql import count_where, micros_between_sql, total, with_ctes
from vouchline.plans.sql import (
    ASSESSED_SQL,
    ASSESSED_WITH_CHANNEL_SQL,
    CLEAN_LEADS_SQL,
    CLEAN_MEMBERS_SQL,
    CLEAN_REFERRALS_SQL,
)

CHANNEL_FUNNEL_SQL = f"""
SELECT referral_month, referral_source_category, count(*) AS referrals,
    {count_where("has_transaction")} AS with_transaction,
    {count_where("has_transaction AND is_paid")} AS paid,
    {count_where("has_transaction AND is_paid AND is_new")} AS paid_new,
    {count_where("has_transaction AND is_paid AND is_new AND succeeded")} AS successful,
    {count_where("succeeded AND is_business_logic_valid")} AS rewarded,
    rewarded / referrals AS conversion
FROM ({ASSESSED_WITH_CHANNEL_SQL})
GROUP BY referral_month, referral_source_category
"""

CONVERSION_DELAY_SQL = f"""
SELECT referral_source_category, count(*) AS conversions, avg(delay) AS mean_seconds,
    list(delay ORDER BY delay)[(50 * conversions + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(90 * conversions + 99) // 100] AS p90_seconds,
    list(delay ORDER BY delay)[(99 * conversions + 99) // 100] AS p99_seconds
FROM (SELECT *, {micros_between_sql("referral_at", "transaction_at")} / 1000000 AS delay FROM ({ASSESSED_WITH_CHANNEL_SQL}))
WHERE is_paid AND after_referral
GROUP BY referral_source_category
"""

CLUB_ROLLUP_SQL = f"""
SELECT grouping(club, channel, month)::INT AS rolled_up, coalesce(club, 'ALL') AS referrer_homeclub,
    coalesce(channel, 'ALL') AS referral_source_category, coalesce(month, 'ALL') AS referral_month,
    count(*) AS referrals, {count_where("NOT is_business_logic_valid")} AS invalid,
    count(DISTINCT referrer_id) AS referrers, {total("whole_days", "is_business_logic_valid")} AS valid_days,
    {total("whole_days", "NOT is_business_logic_valid")} AS invalid_days
FROM (
    SELECT *, coalesce(referrer_homeclub, '') AS club, referral_source_category AS channel, referral_month AS month
    FROM ({ASSESSED_WITH_CHANNEL_SQL}))
GROUP BY CUBE (club, channel, month)
"""

TOP_REFERRERS_SQL = f"""
SELECT referrer_homeclub,
    row_number() OVER (club ORDER BY reward_days DESC, rewards DESC, referrer_id)::INT AS place,
    referrer_id, rewards, reward_days, (sum(reward_days) OVER club)::BIGINT AS club_reward_days
FROM (
    SELECT referrer_homeclub, referrer_id, count(*) AS rewards, {total("whole_days")} AS reward_days
    FROM ({ASSESSED_SQL})
    WHERE succeeded AND is_business_logic_valid AND referrer_homeclub <> ''
    GROUP BY referrer_homeclub, referrer_id)
WINDOW club AS (PARTITION BY referrer_homeclub)
QUALIFY place <= 10
"""

REWARD_LEDGER_SQL = f"""
SELECT referral_id, referrer_id, row_number() OVER entries AS entry_no, transaction_at AS earned_at,
    whole_days AS reward_days, (sum(whole_days) OVER entries)::BIGINT AS balance_days
FROM ({ASSESSED_SQL})
WHERE succeeded AND is_business_logic_valid
WINDOW entries AS (PARTITION BY referrer_id ORDER BY transaction_at, row_pos ROWS UNBOUNDED PRECEDING)
"""

REFERRER_COHORTS_SQL = with_ctes(
    """
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
        count(DISTINCT referrer_id) AS active_referrers, count(*) AS referrals, cohort_size,
        active_referrers / cohort_size AS retention
    FROM dated JOIN cohorts USING (referrer_id)
    GROUP BY cohort, month, cohort_size
    """,
    dated=f"""
    SELECT referrer_id, date_trunc('month', referral_at) AS month
    FROM ({CLEAN_REFERRALS_SQL})
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
    """,
    cohorts="""
    SELECT referrer_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated
    GROUP BY referrer_id
    """,
)

MEMBER_VERSIONS_SQL = with_ctes(
    """
    SELECT user_id, row_number() OVER history AS version_no, id AS from_id, lead(id) OVER history AS to_id,
        unnest(state)
    FROM starts
    WINDOW history AS (PARTITION BY user_id ORDER BY id)
    """,
    states=f"""
    SELECT user_id, id, struct_pack(
        phone_number := last_value(phone_number IGNORE NULLS) OVER history,
        homeclub := last_value(homeclub IGNORE NULLS) OVER history,
        membership_expired_date := last_value(membership_expired_date IGNORE NULLS) OVER history,
        is_deleted := last_value(is_deleted IGNORE NULLS) OVER history) AS state
    FROM (SELECT DISTINCT * FROM ({CLEAN_MEMBERS_SQL}))
    WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY id)
    """,
    starts="SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY id)",
)

LEAD_TRANSITIONS_SQL = with_ctes(
    f"""
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT lead_id) AS leads,
        avg({micros_between_sql("created_at", "ended_at")} / 1000000) AS mean_seconds
    FROM (
        SELECT *, current_status AS from_status, lead(current_status) OVER history AS to_status,
            lead(created_at) OVER history AS ended_at
        FROM stays
        WINDOW history AS (PARTITION BY lead_id ORDER BY created_at, id))
    WHERE to_status IS NOT NULL
    GROUP BY from_status, to_status
    """,
    stays=f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({CLEAN_LEADS_SQL}))
    WHERE lead_id IS NOT NULL AND created_at IS NOT NULL AND current_status IS NOT NULL
    QUALIFY current_status IS DISTINCT FROM lag(current_status) OVER (PARTITION BY lead_id ORDER BY created_at, id)
    """,
)

LEAD_STATE_SQL = with_ctes(
    f"""
    SELECT referral_id, count(DISTINCT id) AS earlier_rows,
        last(current_status ORDER BY created_at, id) AS lead_status,
        last(source_category ORDER BY created_at, id) AS lead_category, max(created_at) AS lead_row_at
    FROM ({CLEAN_REFERRALS_SQL}) LEFT JOIN leads ON lead_id = referee_id AND created_at <= referral_at
    WHERE referee_id IN (SELECT lead_id FROM leads)
    GROUP BY referral_id
    """,
    leads=CLEAN_LEADS_SQL,
)

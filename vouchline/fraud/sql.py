"""DuckDB reference SQL for the fraud analyses, which the tests compare with the Spark results."""

from vouchline.functions.sql import (
    count_where,
    is_present_sql,
    local_time_sql,
    micros_between_sql,
    total,
    union_all,
    with_ctes,
)
from vouchline.plans.sql import (
    ASSESSED_SQL,
    CLEAN_LEADS_SQL,
    CLEAN_MEMBERS_SQL,
    CLEAN_REFERRAL_LOGS_SQL,
    CLEAN_REFERRALS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    RULE_FLAGS,
)

FRAUD_SIGNALS_SQL = f"""
SELECT referral_id,
    has_reward AND NOT succeeded AS reward_on_wrong_status,
    has_reward AND NOT has_transaction AS reward_without_transaction,
    NOT has_reward AND has_transaction AND is_paid AND after_referral AS paid_but_unrewarded,
    succeeded AND NOT has_reward AS successful_but_unrewarded,
    both_known AND transaction_at < referral_at AS transaction_came_first,
    reward_on_wrong_status::INT + reward_without_transaction::INT + paid_but_unrewarded::INT
        + successful_but_unrewarded::INT + transaction_came_first::INT AS signal_count
FROM ({ASSESSED_SQL})
"""

_FAILURE_COUNT_SQL = " + ".join(f"(NOT {name})::INT" for name in RULE_FLAGS)

POLICY_GAPS_SQL = f"""
SELECT referral_id,
    CASE WHEN succeeded AND NOT reward_granted AND {_FAILURE_COUNT_SQL} = 1 THEN 'undocumented_grant_check'
        WHEN is_business_logic_valid AND signal_count >= 1 THEN 'signal_ignored'
        WHEN is_business_logic_valid AND succeeded AND NOT has_log THEN 'grant_without_log'
    END AS gap,
    referral_status, is_business_logic_valid, whole_days AS num_reward_days
FROM ({ASSESSED_SQL}) JOIN ({FRAUD_SIGNALS_SQL}) USING (referral_id)
WHERE gap IS NOT NULL
"""

MONTH_TIMEZONE_MISMATCHES_SQL = f"""
SELECT referral_id, referral_at_local, transaction_at_local, same_month AS on_own_clocks,
    referral_month = strftime({local_time_sql("transaction_at", "referrer_zone")}, '%Y-%m') AS on_referrer_clock,
    strftime(referral_at, '%Y-%m') = strftime(transaction_at, '%Y-%m') AS on_utc_clock
FROM ({ASSESSED_SQL})
WHERE both_known AND on_own_clocks::INT + on_referrer_clock::INT + on_utc_clock::INT IN (1, 2)
"""

# Labels are in title case, so a lowercase letter after the separator always starts the next reason.
REASON_COUNTS_SQL = rf"""
SELECT referral_month, reason, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers,
    {total("whole_days")} AS reward_days
FROM (
    SELECT *, unnest(split(regexp_replace(invalid_reason, '; ([a-z])', ' and \1', 'g'), ' and ')) AS reason
    FROM ({ASSESSED_SQL})
    WHERE NOT is_business_logic_valid)
GROUP BY referral_month, reason
"""

RULE_IMPACT_SQL = with_ctes(
    union_all(
        f"""SELECT '{rule}' AS rule_name, count(*) AS checked, {count_where(f"NOT {rule}")} AS failed,
            {count_where(f"NOT {rule} AND failures = 1")} AS failed_alone,
            {total("whole_days", f"NOT {rule} AND failures = 1")} AS reward_days_alone
        FROM successful"""
        for rule in RULE_FLAGS
    ),
    successful=f"SELECT *, {_FAILURE_COUNT_SQL} AS failures FROM ({ASSESSED_SQL}) WHERE succeeded",
)

UNCLASSIFIED_FAILURE_CAUSES_SQL = f"""
SELECT referral_id, cause, cause LIKE 'no_%' OR cause LIKE 'unreadable_%' AS is_data_gap, reward_days
FROM (
    SELECT referral_id, whole_days AS reward_days,
        referral_at IS NULL AS unreadable_referral_time,
        referrer_id IS NULL AS no_referrer,
        NOT no_referrer AND referrer_zone IS NULL AS no_referrer_zone,
        transaction_at IS NULL AS unreadable_payment_time,
        NOT unreadable_payment_time AND transaction_at_local IS NULL AS no_payment_zone,
        date_diff('month', referral_at_local, transaction_at_local) <> 0 AS paid_in_another_month,
        referral_at >= referrer_expiry AS membership_expired,
        referrer_is_deleted AS account_deleted
    FROM ({ASSESSED_SQL})
    WHERE invalid_reason = 'multiple conditions'
) UNPIVOT (holds FOR cause IN (COLUMNS(* EXCLUDE (referral_id, reward_days))))
WHERE holds
"""

REVIEW_SAMPLE_SQL = f"""
SELECT *, stratum_size / count(*) OVER (PARTITION BY invalid_reason) AS weight
FROM (
    SELECT referral_id, invalid_reason,
        row_number() OVER (PARTITION BY invalid_reason ORDER BY sha256(referral_id))::INT AS sample_no,
        count(*) OVER (PARTITION BY invalid_reason) AS stratum_size
    FROM ({ASSESSED_SQL})
    WHERE NOT is_business_logic_valid)
WHERE sample_no <= 25
"""

REUSED_PAYMENTS_SQL = f"""
SELECT transaction_key, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers,
    first(referral_id ORDER BY referral_at NULLS LAST, row_pos) AS first_referral_id,
    {count_where("succeeded AND is_business_logic_valid")} AS accepted_rewards,
    {total("whole_days", "succeeded AND is_business_logic_valid")} AS accepted_days
FROM ({ASSESSED_SQL})
WHERE {is_present_sql("transaction_key")}
GROUP BY transaction_key
HAVING count(*) >= 2
"""

REPEATED_PHONES_SQL = f"""
SELECT referral_id, referee_phone, row_number() OVER claims AS claim_no,
    first_value(referral_id) OVER claims AS first_referral_id,
    lag(referral_id) OVER claims AS previous_referral_id,
    (lag(referrer_id) OVER claims = referrer_id) IS TRUE AS same_referrer,
    {micros_between_sql("lag(referral_at) OVER claims", "referral_at")} // 1000000 AS gap_seconds
FROM ({CLEAN_REFERRALS_SQL})
WHERE referee_phone IS NOT NULL
WINDOW claims AS (PARTITION BY referee_phone ORDER BY referral_at NULLS LAST, row_pos)
QUALIFY claim_no >= 2
"""

SELF_REFERRALS_SQL = f"""
SELECT * FROM (
    SELECT referral_id, referrer_id, (referee_id = referrer_id) IS TRUE AS same_id,
        EXISTS (
            SELECT 1 FROM ({CLEAN_MEMBERS_SQL}) m
            WHERE m.user_id = r.referrer_id AND m.phone_number = r.referee_phone) AS same_phone
    FROM ({CLEAN_REFERRALS_SQL}) r)
WHERE same_id OR same_phone
"""

REFERRAL_VELOCITY_SQL = f"""
SELECT referral_id, referrer_id, referral_at,
    count(*) OVER (timeline RANGE 3599999999 PRECEDING) AS last_hour,
    count(*) OVER (timeline RANGE 86399999999 PRECEDING) AS last_day
FROM ({CLEAN_REFERRALS_SQL})
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
WINDOW timeline AS (PARTITION BY referrer_id ORDER BY epoch_us(referral_at))
"""

GRANT_HISTORY_SQL = f"""
SELECT user_referral_id, {count_where("is_reward_granted AND NOT previous")} AS grants,
    {count_where("previous AND NOT is_reward_granted")} AS revocations,
    min(created_at) FILTER (WHERE is_reward_granted) AS first_granted_at,
    last(is_reward_granted ORDER BY created_at, id) AS is_granted_now
FROM (
    SELECT *,
        lag(is_reward_granted, 1, false) OVER (PARTITION BY user_referral_id ORDER BY created_at, id) AS previous
    FROM (SELECT DISTINCT * FROM ({CLEAN_REFERRAL_LOGS_SQL}))
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL AND is_reward_granted IS NOT NULL)
GROUP BY user_referral_id
HAVING bool_or(is_reward_granted)
"""

REFERRER_SCORECARD_SQL = f"""
SELECT referrer_id, coalesce(min(referrer_homeclub), '') AS referrer_homeclub, count(*) AS referrals,
    {count_where("succeeded")} AS successful, {count_where("NOT is_business_logic_valid")} AS invalid,
    invalid / referrals AS invalid_share, count(DISTINCT referee_phone) AS referee_phones,
    {total("whole_days", "is_business_logic_valid")} AS valid_days,
    {total("whole_days", "NOT is_business_logic_valid")} AS invalid_days,
    min(referral_at) AS first_referral_at, max(referral_at) AS last_referral_at
FROM ({ASSESSED_SQL})
WHERE referrer_id IS NOT NULL
GROUP BY referrer_id
"""

_DETECTORS = (
    "invalid_verdict",
    "reward_on_wrong_status",
    "reward_without_transaction",
    "paid_but_unrewarded",
    "successful_but_unrewarded",
    "transaction_came_first",
    "self_referral",
    "repeated_referee",
    "reused_transaction",
)

DETECTOR_ACCURACY_SQL = with_ctes(
    union_all(f"""SELECT '{name}' AS detector, {count_where(name)} AS flagged,
            {count_where(f"{name} AND is_fraud")} AS true_positives,
            {count_where(f"{name} AND NOT is_fraud")} AS false_positives,
            {count_where(f"NOT {name} AND is_fraud")} AS false_negatives,
            {count_where(f"NOT {name} AND NOT is_fraud")} AS true_negatives,
            true_positives / nullif(true_positives + false_positives, 0) AS precision,
            true_positives / nullif(true_positives + false_negatives, 0) AS recall
        FROM flags""" for name in _DETECTORS),
    flags=f"""
    SELECT s.*, is_fraud, NOT is_business_logic_valid AS invalid_verdict,
        referral_id IN (SELECT referral_id FROM ({SELF_REFERRALS_SQL})) AS self_referral,
        referral_id IN (SELECT referral_id FROM ({REPEATED_PHONES_SQL})) AS repeated_referee,
        (transaction_key IN (SELECT transaction_key FROM ({REUSED_PAYMENTS_SQL}))) IS TRUE AS reused_transaction
    FROM ({ASSESSED_SQL}) JOIN ({FRAUD_SIGNALS_SQL}) s USING (referral_id)
    LEFT JOIN referral_reviews USING (referral_id)
    """,
)

REFERRAL_TIMELINE_SQL = with_ctes(
    f"""
    SELECT referral_id, row_number() OVER history AS event_no, event_kind, source_key, event_at, detail,
        {micros_between_sql("lag(event_at) OVER history", "event_at")} // 1000000 AS gap_seconds
    FROM happenings
    WINDOW history AS (PARTITION BY referral_id ORDER BY event_at NULLS LAST, kind_no, try_cast(source_key AS BIGINT))
    """,
    assessed=ASSESSED_SQL,
    happenings=f"""
    SELECT DISTINCT referral_id, 1 AS kind_no, 'lead' AS event_kind, id::VARCHAR AS source_key,
        created_at AS event_at, current_status AS detail
    FROM assessed JOIN ({CLEAN_LEADS_SQL}) ON lead_id = referee_id
    UNION ALL SELECT referral_id, 2, 'referred', referral_id, referral_at, referral_source FROM assessed
    UNION ALL SELECT referral_id, 3, 'payment', t.transaction_id, t.transaction_at, t.transaction_status
    FROM assessed JOIN ({CLEAN_TRANSACTIONS_SQL}) t ON t.transaction_id = transaction_key
    UNION ALL SELECT DISTINCT referral_id, 4, 'log', id::VARCHAR, created_at, l.is_reward_granted::VARCHAR
    FROM assessed JOIN ({CLEAN_REFERRAL_LOGS_SQL}) l ON user_referral_id = referral_id
    UNION ALL SELECT referral_id, 5, 'updated', referral_id, updated_at, referral_status
    FROM assessed JOIN ({CLEAN_REFERRALS_SQL}) USING (referral_id)
    """,
)

REWARD_CORRECTIONS_SQL = with_ctes(
    """
    SELECT *, if(referrer_id IS NULL, NULL, sum(adjustment_days) OVER (PARTITION BY referrer_id))::BIGINT
        AS referrer_net_days
    FROM corrections
    """,
    compared=f"""
    SELECT *, succeeded AND {_FAILURE_COUNT_SQL} = (NOT reward_granted)::INT AS is_due,
        referral_id IN (SELECT user_referral_id FROM ({GRANT_HISTORY_SQL}) WHERE is_granted_now) AS is_granted,
        referral_id IN (
            SELECT referral_id FROM ({UNCLASSIFIED_FAILURE_CAUSES_SQL}) GROUP BY 1 HAVING bool_and(is_data_gap)) AS only_gaps
    FROM ({ASSESSED_SQL})
    WHERE has_reward
    """,
    corrections="""
    SELECT referral_id, referrer_id, if(is_due, 'pay', if(only_gaps, 'hold', 'take_back')) AS correction,
        whole_days AS reward_days, whole_days * if(is_due, 1, if(only_gaps, 0, -1)) AS adjustment_days
    FROM compared
    WHERE is_due <> is_granted
    """,
)

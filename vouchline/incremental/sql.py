"""DuckDB reference queries that fully rebuild the incremental tables. Tests compare them with the Spark results."""

from vouchline.jobs.sql import EXTRACTED_REFERRALS_SQL
from vouchline.plans.sql import CLEAN_REFERRALS_SQL, VERDICTS_SQL, build_assessed_sql

LATEST_REFERRALS_SQL = f"""
SELECT * EXCLUDE (row_pos, line_no)
FROM (({CLEAN_REFERRALS_SQL}) UNION ALL BY NAME ({EXTRACTED_REFERRALS_SQL}))
QUALIFY row_number() OVER (
    PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC) = 1
"""

REFRESHED_VERDICTS_SQL = f"""
SELECT referral_id, n.is_business_logic_valid, n.invalid_reason, o.is_business_logic_valid AS was_valid,
    o.invalid_reason AS old_reason,
    CASE WHEN o.referral_id IS NULL THEN 'new'
        WHEN n.is_business_logic_valid <> was_valid THEN 'flipped'
        WHEN n.invalid_reason <> old_reason THEN 'reason_changed'
        ELSE 'same'
    END AS change_kind
FROM ({build_assessed_sql(f"SELECT *, 0 AS row_pos FROM ({LATEST_REFERRALS_SQL})")}) n
LEFT JOIN ({VERDICTS_SQL}) o USING (referral_id)
"""

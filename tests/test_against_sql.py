"""Every exact query against the same result stated as plain DuckDB SQL, on usual, awkward and empty data."""

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from vouchline import queries
from vouchline.fraud import sql as fraud_sql
from vouchline.incremental import sql as incremental_sql
from vouchline.insights import sql as insights_sql
from vouchline.jobs import sql as jobs_sql
from vouchline.plans import sql as plans_sql
from vouchline.profiling import sql as profiling_sql
from vouchline.quality import sql as quality_sql
from vouchline.streaming import sql as streaming_sql

EQUIVALENT_SQL = {
    queries.referral_report: jobs_sql.REPORT_SQL,
    queries.load_sources: jobs_sql.LOAD_TOTALS_SQL,
    queries.profile_catalog: jobs_sql.CATALOG_PROFILE_SQL,
    queries.parse_referral_files: jobs_sql.EXTRACTED_REFERRALS_SQL,
    queries.publish_report_months: jobs_sql.MONTHLY_REPORT_TOTALS_SQL,
    queries.settle_rewards: fraud_sql.REWARD_CORRECTIONS_SQL,
    queries.repair_zones: quality_sql.TIMEZONE_REPAIRS_SQL,
    queries.rule_accuracy: fraud_sql.DETECTOR_ACCURACY_SQL,
    queries.referral_timeline: fraud_sql.REFERRAL_TIMELINE_SQL,
    queries.clean_referrals: plans_sql.CLEAN_REFERRALS_SQL,
    queries.clean_referral_logs: plans_sql.CLEAN_REFERRAL_LOGS_SQL,
    queries.clean_members: plans_sql.CLEAN_MEMBERS_SQL,
    queries.clean_leads: plans_sql.CLEAN_LEADS_SQL,
    queries.clean_transactions: plans_sql.CLEAN_TRANSACTIONS_SQL,
    queries.log_priority: plans_sql.LOG_PRIORITY_SQL,
    queries.collapse_referral_logs: plans_sql.COLLAPSED_LOGS_SQL,
    queries.latest_member: plans_sql.LATEST_MEMBER_SQL,
    queries.member_zone: plans_sql.MEMBER_ZONE_SQL,
    queries.first_lead: plans_sql.FIRST_LEAD_SQL,
    queries.resolve_status_and_reward: plans_sql.STATUS_AND_REWARD_SQL,
    queries.localize_referrals: plans_sql.LOCAL_REFERRALS_SQL,
    queries.localize_referral_logs: plans_sql.LOCAL_REFERRAL_LOGS_SQL,
    queries.source_category: plans_sql.SOURCE_CATEGORY_SQL,
    queries.enrich_referrals: plans_sql.ENRICHED_REFERRALS_SQL,
    queries.rule_checks: plans_sql.RULE_CHECKS_SQL,
    queries.validate_referrals: plans_sql.VERDICTS_SQL,
    queries.profile_top_values: profiling_sql.TOP_VALUES_SQL,
    queries.profile_value_shapes: profiling_sql.VALUE_SHAPES_SQL,
    queries.profile_monthly_drift: profiling_sql.MONTHLY_DRIFT_SQL,
    queries.discover_join_keys: profiling_sql.COLUMN_OVERLAPS_SQL,
    queries.infer_column_types: profiling_sql.COLUMN_TYPES_SQL,
    queries.reconcile_log_transactions: quality_sql.PAYMENT_RECONCILIATION_SQL,
    queries.late_log_rows: quality_sql.LATE_LOG_ROWS_SQL,
    queries.source_census: quality_sql.SOURCE_CENSUS_SQL,
    queries.check_report_constraints: quality_sql.CONSTRAINT_VIOLATIONS_SQL,
    queries.audit_referral_files: quality_sql.EXTRACT_AUDIT_SQL,
    queries.check_grain: quality_sql.JOIN_GRAIN_SQL,
    queries.orphan_keys: quality_sql.ORPHAN_KEYS_SQL,
    queries.quarantine_bad_values: quality_sql.UNPARSEABLE_CELLS_SQL,
    queries.reward_grant_history: fraud_sql.GRANT_HISTORY_SQL,
    queries.audit_rules: fraud_sql.FRAUD_SIGNALS_SQL,
    queries.verdict_policy_gaps: fraud_sql.POLICY_GAPS_SQL,
    queries.month_rule_by_clock: fraud_sql.MONTH_TIMEZONE_MISMATCHES_SQL,
    queries.invalid_reason_counts: fraud_sql.REASON_COUNTS_SQL,
    queries.rule_failure_impact: fraud_sql.RULE_IMPACT_SQL,
    queries.unnamed_failure_causes: fraud_sql.UNCLASSIFIED_FAILURE_CAUSES_SQL,
    queries.review_sample: fraud_sql.REVIEW_SAMPLE_SQL,
    queries.referral_velocity: fraud_sql.REFERRAL_VELOCITY_SQL,
    queries.referrer_scorecard: fraud_sql.REFERRER_SCORECARD_SQL,
    queries.reused_transactions: fraud_sql.REUSED_PAYMENTS_SQL,
    queries.repeated_referees: fraud_sql.REPEATED_PHONES_SQL,
    queries.self_referrals: fraud_sql.SELF_REFERRALS_SQL,
    queries.channel_funnel: insights_sql.CHANNEL_FUNNEL_SQL,
    queries.conversion_delay: insights_sql.CONVERSION_DELAY_SQL,
    queries.club_rollup: insights_sql.CLUB_ROLLUP_SQL,
    queries.top_referrers_per_club: insights_sql.TOP_REFERRERS_SQL,
    queries.lead_status_transitions: insights_sql.LEAD_TRANSITIONS_SQL,
    queries.lead_state_at_referral: insights_sql.LEAD_STATE_SQL,
    queries.reward_ledger: insights_sql.REWARD_LEDGER_SQL,
    queries.referrer_cohorts: insights_sql.REFERRER_COHORTS_SQL,
    queries.member_versions: insights_sql.MEMBER_VERSIONS_SQL,
    queries.upsert_referrals: incremental_sql.LATEST_REFERRALS_SQL,
    queries.refresh_verdicts: incremental_sql.REFRESHED_VERDICTS_SQL,
    queries.stream_referral_windows: streaming_sql.REFERRAL_WINDOWS_SQL,
    queries.stream_referrer_sessions: streaming_sql.REFERRER_SESSIONS_SQL,
    queries.stream_validate_referrals: streaming_sql.REFERRAL_ALERTS_SQL,
    queries.stream_ingest_logs: streaming_sql.INGESTED_LOGS_SQL,
    queries.stream_collapse_logs: plans_sql.COLLAPSED_LOGS_SQL,
    queries.stream_match_transactions: streaming_sql.MATCHED_PAYMENTS_SQL,
    queries.stream_profile_referrals: streaming_sql.FEED_PROFILE_SQL,
}

# Operators that would run Python on rows or pair every row with every other.
UNWANTED_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(
    spark, on_each, stage_plans, medium_dir, awkward_dir, empty_dir, query
):
    def check(data_dir):
        result = query(spark, data_dir)
        stage_plans.append(get_physical_plan(result))
        assert_matches_sql(result, EQUIVALENT_SQL[query], data_dir)

    on_each([medium_dir, awkward_dir, empty_dir], check)
    assert [
        name for name in UNWANTED_OPERATORS for plan in stage_plans if name in plan
    ] == []


def test_typed_profile_matches_its_sql(spark, medium_dir):
    profile = queries.profile_table(spark, medium_dir).drop(
        "data_type", "sample_values"
    )
    assert_matches_sql(profile, profiling_sql.LINEITEM_STATISTICS_SQL, medium_dir)

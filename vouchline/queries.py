"""Re-export all queries in one namespace. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from vouchline.fraud.accuracy import rule_accuracy
from vouchline.fraud.grants import reward_grant_history
from vouchline.fraud.policy import audit_rules, month_rule_by_clock, verdict_policy_gaps
from vouchline.fraud.reasons import (
    invalid_reason_counts,
    review_sample,
    rule_failure_impact,
    unnamed_failure_causes,
)
from vouchline.fraud.referrers import referral_velocity, referrer_scorecard
from vouchline.fraud.reuse import repeated_referees, reused_transactions, self_referrals
from vouchline.fraud.timeline import referral_timeline
from vouchline.incremental.referrals import upsert_referrals
from vouchline.incremental.verdicts import refresh_verdicts
from vouchline.insights.audit_delay import approx_log_delay_quantiles
from vouchline.insights.channels import channel_funnel, conversion_delay
from vouchline.insights.clubs import (
    approx_referee_reach,
    club_rollup,
    top_referrers_per_club,
)
from vouchline.insights.leads import lead_state_at_referral, lead_status_transitions
from vouchline.insights.members import member_versions, referrer_cohorts, reward_ledger
from vouchline.jobs.dictionary import data_dictionary, rule_book
from vouchline.jobs.extracts import parse_referral_files
from vouchline.jobs.profile import profile_catalog
from vouchline.jobs.publish import publish_report_months
from vouchline.jobs.report import load_sources, referral_report
from vouchline.jobs.settlement import settle_rewards
from vouchline.models.anomalies import referrer_anomalies
from vouchline.models.conversion import predict_conversion
from vouchline.models.forecast import forecast_club_referrals
from vouchline.models.risk import score_fraud_risk
from vouchline.models.segments import segment_referrers
from vouchline.network.collusion import (
    distance_from_fraud,
    linked_referrer_groups,
    referral_cycles,
)
from vouchline.network.reach import (
    referral_chains,
    referral_downline,
    referrer_influence,
)
from vouchline.plans.cleaning import (
    clean_leads,
    clean_members,
    clean_referral_logs,
    clean_referrals,
    clean_transactions,
)
from vouchline.plans.enrich import (
    enrich_referrals,
    localize_referral_logs,
    localize_referrals,
    resolve_status_and_reward,
    source_category,
)
from vouchline.plans.history import (
    collapse_referral_logs,
    first_lead,
    latest_member,
    log_priority,
    member_zone,
)
from vouchline.plans.rules import rule_checks, validate_referrals
from vouchline.profiling.columns import (
    profile_table,
    profile_top_values,
    profile_value_shapes,
)
from vouchline.profiling.drift import profile_monthly_drift
from vouchline.profiling.overlap import discover_join_keys
from vouchline.profiling.sketches import approx_hot_keys, approx_profile_distinct
from vouchline.profiling.suggestions import suggest_constraints
from vouchline.profiling.types import infer_column_types
from vouchline.quality.audit_log import late_log_rows, reconcile_log_transactions
from vouchline.quality.census import source_census
from vouchline.quality.constraints import check_report_constraints
from vouchline.quality.extracts import audit_referral_files
from vouchline.quality.links import check_grain, orphan_keys
from vouchline.quality.quarantine import quarantine_bad_values
from vouchline.quality.zones import repair_zones
from vouchline.streaming.activity import (
    stream_referral_windows,
    stream_referrer_sessions,
)
from vouchline.streaming.alerts import stream_validate_referrals
from vouchline.streaming.audit_log import stream_collapse_logs, stream_ingest_logs
from vouchline.streaming.matching import stream_match_transactions
from vouchline.streaming.profile import stream_profile_referrals

__all__ = [
    "approx_hot_keys",
    "approx_log_delay_quantiles",
    "approx_profile_distinct",
    "approx_referee_reach",
    "audit_referral_files",
    "audit_rules",
    "channel_funnel",
    "check_grain",
    "check_report_constraints",
    "clean_leads",
    "clean_members",
    "clean_referral_logs",
    "clean_referrals",
    "clean_transactions",
    "club_rollup",
    "collapse_referral_logs",
    "conversion_delay",
    "data_dictionary",
    "discover_join_keys",
    "distance_from_fraud",
    "enrich_referrals",
    "first_lead",
    "forecast_club_referrals",
    "infer_column_types",
    "invalid_reason_counts",
    "late_log_rows",
    "latest_member",
    "lead_state_at_referral",
    "lead_status_transitions",
    "linked_referrer_groups",
    "load_sources",
    "localize_referral_logs",
    "localize_referrals",
    "log_priority",
    "member_versions",
    "member_zone",
    "month_rule_by_clock",
    "orphan_keys",
    "parse_referral_files",
    "predict_conversion",
    "profile_catalog",
    "profile_monthly_drift",
    "profile_table",
    "profile_top_values",
    "profile_value_shapes",
    "publish_report_months",
    "quarantine_bad_values",
    "reconcile_log_transactions",
    "referral_chains",
    "referral_cycles",
    "referral_downline",
    "referral_report",
    "referral_timeline",
    "referral_velocity",
    "referrer_anomalies",
    "referrer_cohorts",
    "referrer_influence",
    "referrer_scorecard",
    "refresh_verdicts",
    "repair_zones",
    "repeated_referees",
    "resolve_status_and_reward",
    "reused_transactions",
    "review_sample",
    "reward_grant_history",
    "reward_ledger",
    "rule_accuracy",
    "rule_book",
    "rule_checks",
    "rule_failure_impact",
    "score_fraud_risk",
    "segment_referrers",
    "self_referrals",
    "settle_rewards",
    "source_category",
    "source_census",
    "stream_collapse_logs",
    "stream_ingest_logs",
    "stream_match_transactions",
    "stream_profile_referrals",
    "stream_referral_windows",
    "stream_referrer_sessions",
    "stream_validate_referrals",
    "suggest_constraints",
    "top_referrers_per_club",
    "unnamed_failure_causes",
    "upsert_referrals",
    "validate_referrals",
    "verdict_policy_gaps",
]

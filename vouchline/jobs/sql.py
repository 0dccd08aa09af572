"""DuckDB reference queries for the batch job outputs, which the tests compare with the Spark results."""

from vouchline.functions.sql import count_where, total, union_all
from vouchline.plans.sql import (
    ASSESSED_WITH_CHANNEL_SQL,
    CLEAN_REFERRAL_FIELDS,
    EXTRACT_RECORDS_SQL,
)
from vouchline.profiling.sql import column_values_sql, list_raw_columns
from vouchline.sources.schemas import REFERRAL_FIELDS, ROW_POSITION, SOURCE_TABLES


def _blank_if_missing_sql(*columns: str) -> str:
    return ", ".join(
        f"coalesce(nullif({column}, 'nan'), '') AS {column}" for column in columns
    )


def _format_datetime_sql(column: str) -> str:
    return f"coalesce(strftime({column}, '%Y-%m-%d %H:%M:%S'), '')"


REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY row_pos) AS referral_details_id,
    {_blank_if_missing_sql("referral_id", "referral_source", "referral_source_category")},
    {_format_datetime_sql("referral_at_local")} AS referral_at,
    {_blank_if_missing_sql("referrer_id", "referrer_name", "referrer_phone_number", "referrer_homeclub")},
    {_blank_if_missing_sql("referee_id", "referee_name", "referee_phone", "referral_status")},
    whole_days AS num_reward_days, {_blank_if_missing_sql("transaction_id", "transaction_status")},
    {_format_datetime_sql("transaction_at_local")} AS transaction_at, {_blank_if_missing_sql("transaction_location", "transaction_type")},
    {_format_datetime_sql("updated_at_local")} AS updated_at, {_format_datetime_sql("log_at_local")} AS reward_granted_at,
    is_business_logic_valid
FROM ({ASSESSED_WITH_CHANNEL_SQL})
"""

MONTHLY_REPORT_TOTALS_SQL = f"""
SELECT coalesce(nullif(referral_at[1:7], ''), 'unknown') AS referral_month, count(*) AS referrals,
    {count_where("NOT is_business_logic_valid")} AS invalid, {total("num_reward_days")} AS reward_days,
    min(referral_details_id) AS first_details_id, max(referral_details_id) AS last_details_id
FROM ({REPORT_SQL})
GROUP BY 1
"""

LOAD_TOTALS_SQL = union_all(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS missing_count, {total("length(value::VARCHAR)")} AS total_chars
    FROM ({column_values_sql(table, name, raw_type)})"""
    for table, name, raw_type in list_raw_columns(SOURCE_TABLES)
)

CATALOG_PROFILE_SQL = union_all(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{raw_type}' AS data_type,
        {total("n")} AS total_rows, {total("n", "value IS NULL")} AS null_count,
        round_even(null_count * 10000 / greatest(total_rows, 1), 0) / 100 AS null_pct,
        count(value) AS distinct_count,
        coalesce(min(value)::VARCHAR, 'nan') AS min_value, coalesce(max(value)::VARCHAR, 'nan') AS max_value,
        coalesce(array_to_string(
            (list(value ORDER BY position) FILTER (WHERE value IS NOT NULL))[1:3], ' | '), '') AS sample_values
    FROM (SELECT value, count(*) AS n, min(position) AS position
        FROM ({column_values_sql(table, name, raw_type)}) GROUP BY value)"""
    for table, name, raw_type in list_raw_columns(SOURCE_TABLES)
    if name != ROW_POSITION
)


def _parse_lookup_id_sql(column: str) -> str:
    return rf"try_cast(regexp_extract({column}, '^(\d{{1,18}})(\.0)?$', 1) AS BIGINT) AS {column}"


EXTRACTED_REFERRALS_SQL = f"""
SELECT file_id, line_no, {CLEAN_REFERRAL_FIELDS}
FROM (
    SELECT * REPLACE ({_parse_lookup_id_sql("referral_reward_id")}, {_parse_lookup_id_sql("user_referral_status_id")})
    FROM (
        SELECT file_id, line_no,
            {", ".join(f"cells[list_position(header, '{name}')] AS {name}" for name in REFERRAL_FIELDS)}
        FROM ({EXTRACT_RECORDS_SQL})
        WHERE outcome = 'accepted'))
"""

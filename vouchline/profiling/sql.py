"""DuckDB reference queries for the exact profiles, used in tests to validate the Spark results."""

from collections.abc import Sequence

from vouchline.functions.sql import count_where, text, total, union_all, with_ctes
from vouchline.plans.sql import CLEAN_REFERRALS_SQL, EXTRACT_RECORDS_SQL
from vouchline.sources.schemas import GROWING_TABLES, ROW_POSITION, SourceTable


def list_raw_columns(
    tables: Sequence[SourceTable],
) -> list[tuple[SourceTable, str, str]]:
    """Return the table, name and raw type of each column."""
    return [
        (table, name, kind.raw_type)
        for table in tables
        for name, kind in table.columns.items()
    ]


def column_values_sql(table: SourceTable, column_name: str, raw_type: str) -> str:
    """Build a query for one column's ``value`` and file ``position``, converting missing-value tokens to null."""
    value_expr = text(column_name) if raw_type == "string" else column_name
    return f"SELECT {value_expr} AS value, {table.order_column} AS position FROM {table.name}"


def _unpivot_sql(*raw_types: str) -> str:
    return union_all(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, value::VARCHAR AS value
        FROM ({column_values_sql(table, name, raw_type)})"""
        for table, name, raw_type in list_raw_columns(GROWING_TABLES)
        if raw_type in raw_types and name != ROW_POSITION
    )


def _column_profile_sql(
    column_name: str, value_expr: str, number_expr: str, text_expr: str
) -> str:
    return f"""SELECT '{column_name}' AS column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        min({number_expr})::DOUBLE AS min_number, max({number_expr})::DOUBLE AS max_number,
        min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
    FROM (SELECT {value_expr} AS value FROM lineitem)"""


_LINEITEM_NUMERIC_COLUMNS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
)

# Omits data type names and sample values, which are engine-dependent.
LINEITEM_STATISTICS_SQL = union_all(
    [
        *(
            _column_profile_sql(
                name, f"if(isnan({name}), NULL, {name})", "value", "NULL"
            )
            for name in _LINEITEM_NUMERIC_COLUMNS
        ),
        *(
            _column_profile_sql(name, name, "NULL", "value")
            for name in ("l_returnflag", "l_linestatus")
        ),
        _column_profile_sql(
            "l_shipdate", "l_shipdate", "NULL", "strftime(value, '%Y-%m-%d %H:%M:%S')"
        ),
    ]
)

TOP_VALUES_SQL = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value)::INT AS value_rank,
    value AS cell_value, row_count, share
FROM (
    SELECT table_name, column_name, value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM ({_unpivot_sql("string", "bigint")})
    GROUP BY table_name, column_name, value)
WHERE value IS NOT NULL
QUALIFY value_rank <= 5
"""

VALUE_SHAPES_SQL = f"""
SELECT table_name, column_name,
    CASE WHEN regexp_full_match(value, '[0-9a-f]{{32}}') THEN 'hash'
        ELSE value.regexp_replace('[a-z]+', 'a', 'g').regexp_replace('[A-Z]+', 'A', 'g')
            .regexp_replace('[0-9]+', '9', 'g')
    END AS shape,
    count(*) AS row_count, min(value) AS example
FROM ({_unpivot_sql("string")})
WHERE value IS NOT NULL
GROUP BY ALL
"""

COLUMN_OVERLAPS_SQL = with_ctes(
    """
    SELECT a.name AS from_column, b.name AS to_column, a.size AS from_values, b.size AS to_values,
        count(*) AS shared_values, count(*) / a.size AS containment
    FROM sized a JOIN sized b ON a.value = b.value AND a.name <> b.name
    GROUP BY a.name, b.name, a.size, b.size
    """,
    sized=f"""
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT table_name || '.' || column_name AS name, value FROM ({_unpivot_sql("string")}))
    WHERE value IS NOT NULL
    """,
)

MONTHLY_DRIFT_SQL = with_ctes(
    f"""
    SELECT strftime(month, '%Y-%m') AS referral_month, column_name, {total("n")} AS row_count,
        {total("n", "value IS NULL")} AS null_count, count(value) AS distinct_count,
        CASE WHEN month - INTERVAL 1 MONTH IN (SELECT month FROM dated)
            THEN 1 - sum(least(share, share_before)) END AS drift
    FROM (
        SELECT s.*, coalesce(p.share, 0) AS share_before
        FROM shares s LEFT JOIN shares p ON p.column_name = s.column_name
            AND p.value IS NOT DISTINCT FROM s.value AND p.month = s.month - INTERVAL 1 MONTH)
    GROUP BY month, column_name
    """,
    dated=f"""
    SELECT date_trunc('month', referral_at) AS month, referral_source, referrer_id,
        referral_reward_id::VARCHAR AS referral_reward_id,
        user_referral_status_id::VARCHAR AS user_referral_status_id
    FROM ({CLEAN_REFERRALS_SQL})
    WHERE referral_at IS NOT NULL
    """,
    shares="""
    SELECT month, column_name, value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share
    FROM dated UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (referral_source, referrer_id, referral_reward_id, user_referral_status_id))
    GROUP BY month, column_name, value
    """,
)

COLUMN_TYPES_SQL = f"""
SELECT column_name, count(value) AS value_count,
    {count_where("regexp_full_match(value, '[+-]?[0-9]{1,18}')")} AS integer_count,
    {count_where("regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?')")} AS number_count,
    {count_where("value IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')")} AS boolean_count,
    CASE WHEN value_count = 0 THEN 'string' WHEN integer_count = value_count THEN 'bigint'
        WHEN number_count = value_count THEN 'double' WHEN boolean_count = value_count THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT column_name, {text("cells[list_position(header, column_name)]")} AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({EXTRACT_RECORDS_SQL}))
    WHERE outcome = 'accepted')
GROUP BY column_name
"""

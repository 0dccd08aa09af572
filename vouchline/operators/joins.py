"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# A 4 MiB Bloom filter: the low bits of a key's hash select a word, and four groups of high bits each select one bit.
_BLOOM_FILTER_WORDS = 1 << 19
_BLOOM_FILTER_SHIFTS = (32, 38, 44, 50)


class GrainError(RuntimeError):
    """Raised when joins that should preserve the row count drop or duplicate rows."""

    def __init__(self, expected: int, actual: int):
        super().__init__(
            f"The joins turned {expected} rows into {actual}; does a joined table repeat a key?"
        )


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, splitting skewed and null keys across tasks.

    The join keys must have the same names on both sides, and null keys never match. No broadcast is forced: Spark
    broadcasts the dimension if it is small enough, and otherwise shuffles and splits the skewed partitions.

    AQE only splits a skewed join if both sides come directly from a shuffle. A dimension that was just grouped by
    the join key would keep its partitioning instead, leaving a hot key in one task. Also joining on the key's
    hash does not change the result, but forces the separate dimension shuffle that skew handling requires.

    AQE only splits very large partitions. If a key is often null, pass a high-cardinality fact column as
    ``spread_by``: null-key rows are then salted with its hash and distributed evenly at any data size.
    """

    def fact_hash_sql(key: str) -> str:
        return (
            f"if({key} IS NULL, hash({spread_by}), hash({key}))"
            if spread_by
            else f"hash({key})"
        )

    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    predicates = [f"{key} = {alias}" for key, alias in aliases.items()]
    # Equal values of different types, such as int and bigint, have different hashes.
    same_type_keys = [key for key in aliases if fact_types[key] == dimension_types[key]]
    predicates += [
        f"{fact_hash_sql(key)} = hash({aliases[key]})" for key in same_type_keys
    ]
    condition = expr(" AND ".join(predicates))
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose keys may occur in ``keys_df``, without shuffling ``df``.

    The result can contain false positives, so an exact join must follow. Only a bounded-size Bloom filter is
    broadcast. It removes most non-matching rows for up to about ten million keys, and degrades gradually beyond that.
    """
    # Equal values of different types, such as int and bigint, have different hashes.
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        return df
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"{hash_sql} & {_BLOOM_FILTER_WORDS - 1}")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & expr(f"(({mask_sql}) & ~_bits) = 0"),
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_same_row_count(joined: DataFrame, source: DataFrame) -> None:
    """Raise :class:`GrainError` unless ``joined`` has the same row count as ``source``."""
    tagged_rows = union_all(
        [
            joined.selectExpr("true AS is_joined"),
            source.selectExpr("false AS is_joined"),
        ]
    )
    actual, expected = tagged_rows.selectExpr(
        "count_if(is_joined)", "count_if(NOT is_joined)"
    ).first()
    if actual != expected:
        raise GrainError(expected, actual)

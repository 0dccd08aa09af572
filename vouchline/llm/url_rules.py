"""URL allowlist and blocklist matching using hashed host-suffix and path-prefix expressions.

Each URL is expanded into every ``<host suffix><path prefix>`` expression that could match a rule. Expressions are
equi-joined to rules on the first four bytes of their SHA-256 digests, and each match is verified against the full
digest. The cost per URL is therefore independent of the number of rules. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from vouchline.functions.literals import array_literal
from vouchline.llm.frames import (
    lower_ascii,
    pack_extra_columns,
    stage,
    unpack_extra_columns,
)
from vouchline.operators.joins import salted_lookup_join

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Match each row's ``url`` against ``rules`` and add its ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. No other normalisation is applied, so a port is part of the host.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. The longest rule takes precedence; ties go to the longer
    host, then to block. Unmatched URLs get a null rule and the ``default`` verdict. A rule with a null path matches
    every path, and rules with no host or an unknown verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    rule_index = stage(_build_rule_index(rules, prefix_bytes))
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    pages = pack_extra_columns(pages, url="string").withColumns(
        {"host": lower_ascii(host), "path": path}
    )
    expressions = _expand_url_expressions(
        pages.select("host", "path").distinct(), rule_index, prefix_bytes
    )
    # Compare full digests inside the aggregate so that Spark does not add the long digest as a second join key.
    verified_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = (
        salted_lookup_join(
            expressions,
            rule_index.select("prefix", "rule_digest", "precedence"),
            "prefix",
            "inner",
        )
        .groupBy("host", "path")
        .agg(F.max(verified_precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined_df = salted_lookup_join(pages, best_matches, ["host", "path"])
    return unpack_extra_columns(
        joined_df.select("url", "host", "path", "winner.rule", verdict, "extras")
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of a host and path, delimited by ``?`` because a host never contains one."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, prefix_bytes)), 16, -10).cast("bigint")


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    digest = _digest(host, path)
    precedence = struct(
        F.length(rule).alias("size"),
        F.length(host).alias("host"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        pack_extra_columns(rules, host="string", path="string", verdict="string")
        .where((col("host") != "") & col("verdict").isin(*VERDICTS))
        .groupBy(
            _hash_prefix(digest, prefix_bytes).alias("prefix"),
            digest.alias("rule_digest"),
            size(split(host, r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("precedence"))
    )


def _expand_url_expressions(
    urls: DataFrame, rule_index: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Expand each URL into hashed expressions, using only the suffix and prefix lengths that occur in the rules."""
    label_counts, path_lengths = rule_index.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()
    host, path = col("host"), col("path")
    host_suffixes = transform(
        array_literal(label_counts, "int"),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    path_prefixes = transform(
        array_literal(path_lengths, "int"), lambda length: left(path, length)
    )
    return (
        urls.withColumn("host_suffix", explode(array_distinct(host_suffixes)))
        .withColumn("path_prefix", explode(array_distinct(path_prefixes)))
        .select(
            "host",
            "path",
            _digest(col("host_suffix"), col("path_prefix")).alias("digest"),
        )
        .withColumn("prefix", _hash_prefix(col("digest"), prefix_bytes))
    )

"""Per-language interpolated modified Kneser-Ney n-gram models, trained with aggregations and joins.

Let ``c`` be an n-gram's occurrence count at the highest order, and its continuation count (the number of distinct
preceding words) at lower orders::

    P(w | h) = (c(h w) - D(c(h w))) / sum of c(h v) + backoff(h) * P(w | h without its first word)

The discount ``D`` has three values per order, for counts of 1, 2, and 3 or more, and ``backoff(h)`` is the discounted
probability mass (Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1999).
Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word. Nothing is pruned.

The model is several times larger than its training text, so it is never materialized in full. Training keeps only the
corpus-wide statistics: discounts and unigram probabilities. The rest is computed on demand, one partition at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchline.llm.frames import pack_extra_columns, compute_num_parts, stage
from vouchline.llm.ngrams import (
    COUNTS_SCHEMA,
    END,
    START,
    Ngrams,
    NgramPartition,
    count_ngrams,
    hash_ngrams,
    count_occurrences,
    sum_shard,
)
from vouchline.llm.packed import (
    PLAIN_PARQUET_OPTIONS,
    lookup_indices,
    map_cogroups,
    map_groups,
    pack,
    pack_shard,
    find_run_starts,
    build_packed_schema,
    assign_shards,
    unpack_field,
)
from vouchline.llm.tasks import SMALL_BATCH_CONF, Columns, map_slices
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import union_all
from vouchline.session import temporary_defaults
from vouchline.sources.scratch import release_materialized

__all__ = [
    "END",
    "ORDER",
    "START",
    "WEIGHT_UNIT",
    "LanguageModel",
    "context_keys",
    "part_weights",
    "train_model",
]

ORDER = 3
# Weights are fixed-point integers in units of this many nats, so sums do not depend on the order of addition.
WEIGHT_UNIT = 2.0**-24

# Discounts for counts of 1, 2, and 3 or more, used when a language has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Counting needs scratch space of about six times the text size, so it is split into up to this many passes.
_MAX_PARTS = 3
_PART_TEXT_BYTES = 32 << 20
_SHARD_TEXT_BYTES = 2 << 20
_TERM_FIELDS = ("keys", "weights", "counts")
_COUNT_STATS_SCHEMA = (
    "language bigint, size int, times bigint, ngrams bigint, total bigint"
)
_COUNT_STATS_ARRAY_TYPE = f"array<struct<{_COUNT_STATS_SCHEMA}>>"
_COUNTS_WITH_STATS_SCHEMA = f"{COUNTS_SCHEMA}, tallies {_COUNT_STATS_ARRAY_TYPE}"


@dataclass(frozen=True)
class LanguageModel:
    """The materialized training ``texts`` and the statistics shared by all partitions. A null language becomes ``''``.

    ``words`` holds the packed unigram counts. The arrays are indexed by position in ``languages``, n-gram size and
    count (capped at 5): ``tallies`` holds the number of n-grams in each bucket (the counts of counts), and ``totals``
    the sum of their counts.
    """

    order: int
    texts: DataFrame
    languages: Sequence[str]
    words: DataFrame
    tallies: np.ndarray
    totals: np.ndarray

    @property
    def discounts(self) -> np.ndarray:
        """The three discounts per language and n-gram size, estimated from the counts of counts 1 to 4."""
        n, counts = self.tallies, np.arange(1, 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            base_discount = n[..., [1]] / (n[..., [1]] + 2 * n[..., [2]])
            estimates = counts - (counts + 1) * base_discount * (
                n[..., counts + 1] / n[..., counts]
            )
        return np.where(
            (estimates > 0) & (estimates < counts), estimates, _FALLBACK_DISCOUNTS
        )

    @property
    def unknown(self) -> np.ndarray:
        """The unknown-word probability per language, which is also the backoff term of every known word."""
        num_unigrams = self.tallies[:, 1, 1:]
        discounted_mass = (num_unigrams * self.discounts[:, 1, [0, 1, 2, 2, 2]]).sum(
            axis=1
        )
        return (
            discounted_mass
            / self.totals[:, 1].sum(axis=1)
            / (num_unigrams.sum(axis=1) + 1)
        )

    @property
    def unknown_weights(self) -> np.ndarray:
        """The weight of the empty context per language, applied to every word and end marker."""
        return _to_log_weights(self.unknown)


def train_model(trusted: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train on the ``lang`` and ``text`` of every row. A null or empty text counts as a document with no words."""
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    texts = stage(
        pack_extra_columns(trusted, lang="string", text="string").selectExpr(
            "nvl(lang, '') AS lang", "text"
        ),
        "zstd",
    )
    bytes_by_language = dict(
        aggregate(texts, ["lang"], size="sum(nvl(octet_length(text), 0))").collect()
    )
    languages = sorted(bytes_by_language)
    text_bytes = sum(bytes_by_language.values())
    num_parts = min(compute_num_parts(text_bytes, _PART_TEXT_BYTES), _MAX_PARTS)
    num_shards = compute_num_parts(text_bytes, num_parts * _SHARD_TEXT_BYTES)

    unigram_dfs, count_stats = [], np.zeros((len(languages), order + 1, 6, 2), np.int64)
    with temporary_defaults(
        texts.sparkSession, SMALL_BATCH_CONF | PLAIN_PARQUET_OPTIONS
    ):
        for part_index in range(num_parts):
            counts = count_occurrences(
                texts,
                languages,
                order,
                NgramPartition(part_index, num_parts, num_shards),
            )
            counts = counts.selectExpr(
                "*", f"CAST(NULL AS {_COUNT_STATS_ARRAY_TYPE}) AS tallies"
            )
            for size in range(order, 1, -1):
                counts = map_groups(
                    counts,
                    ["shard"],
                    partial(_compute_stats_and_lower_order, size, num_shards),
                    _COUNTS_WITH_STATS_SCHEMA,
                )
            counts = union_all([counts, *(df.drop("tallies") for df in unigram_dfs)])
            previous_dfs, unigram_dfs = unigram_dfs, [
                stage(
                    map_groups(
                        counts,
                        ["shard"],
                        _sum_unigram_counts,
                        _COUNTS_WITH_STATS_SCHEMA,
                    )
                )
            ]
            stats_dfs = [unigram_dfs[0].selectExpr("inline(tallies)")]
            if part_index == num_parts - 1:
                stats_dfs.append(
                    map_slices(
                        unigram_dfs[0],
                        _compute_unigram_stats,
                        _COUNT_STATS_SCHEMA,
                        "words",
                    )
                )
            summed_stats_df = (
                union_all(stats_dfs)
                .groupBy("language", "size", "times")
                .sum("ngrams", "total")
            )
            for language, size, count_bucket, *sums in summed_stats_df.collect():
                count_stats[language, size, count_bucket] += sums
            release_materialized(*previous_dfs)
    return LanguageModel(
        order,
        texts,
        languages,
        unigram_dfs[0].drop("tallies"),
        count_stats[..., 0],
        count_stats[..., 1],
    )


def part_weights(model: LanguageModel, part: NgramPartition) -> DataFrame:
    """Materialize one model partition as one row per shard, with sorted ``keys`` and their ``weights`` and ``counts``.

    An n-gram's weight is the log ratio of its probability to its backoff term. A context's weight is its log backoff.
    """
    counts = count_ngrams(model.texts, model.languages, model.order, part)
    discounts = model.discounts
    estimate_unigrams = partial(
        _estimate_unigrams, discounts, model.totals[:, 1].sum(axis=1), model.unknown
    )
    estimates_schema = build_packed_schema(*_TERM_FIELDS, "probabilities")
    estimates_df = map_slices(
        model.words,
        partial(estimate_unigrams, NgramPartition(0, 1, part.shards)),
        estimates_schema,
        "words",
    )
    term_dfs = [
        map_slices(
            model.words, partial(estimate_unigrams, part), estimates_schema, "words"
        )
    ]
    for size, counts_df in sorted(counts.items()):
        discounted_schema = build_packed_schema(
            "keys", "shorter", "own", "backoffs", "counts"
        )
        discounted_df = map_slices(
            counts_df,
            partial(_apply_discounts, discounts, size, part.shards),
            discounted_schema,
            "words",
        )
        output_schema = (
            build_packed_schema(*_TERM_FIELDS)
            if size == model.order
            else estimates_schema
        )
        lower_order_df = estimates_df.select("shard", "keys", "probabilities")
        estimates_df = map_cogroups(
            discounted_df,
            lower_order_df,
            ["shard"],
            partial(_interpolate, part.shards),
            output_schema,
        )
        if size < model.order:
            estimates_df = stage(estimates_df)
        compute_context_weights = partial(
            _compute_context_weights, discounts, size, part.shards
        )
        term_dfs += [
            estimates_df,
            map_slices(
                counts_df,
                compute_context_weights,
                build_packed_schema(*_TERM_FIELDS),
                "words",
            ),
        ]
    all_terms_df = union_all(df.select("shard", *_TERM_FIELDS) for df in term_dfs)
    weights_df = stage(
        map_groups(
            all_terms_df, ["shard"], _sum_terms, build_packed_schema(*_TERM_FIELDS)
        ),
        "zstd",
    )
    release_materialized(*counts.values(), *term_dfs)
    return weights_df


def context_keys(languages: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash contexts to keys. Only unigrams reuse their n-gram key, as only they keep their partition as a context."""
    keys = hash_ngrams(languages, words)
    return keys if words.shape[1] == 1 else ~keys


def _to_log_weights(ratios: np.ndarray) -> np.ndarray:
    """Convert ratios to int32 fixed-point logs. The rare weight beyond 128 nats raises instead of overflowing."""
    return pa.array(np.rint(np.log(ratios) / WEIGHT_UNIT)).cast(pa.int32()).to_numpy()


def _compute_count_stats(ngrams: Ngrams) -> Columns:
    languages, words, counts = ngrams
    buckets = languages * 6 + np.minimum(counts, 5)
    num_ngrams = np.bincount(buckets)
    totals = np.bincount(buckets, counts).astype(np.int64)
    nonempty_buckets = np.flatnonzero(num_ngrams)
    key_columns = {
        "language": nonempty_buckets // 6,
        "size": [words.shape[1]] * len(nonempty_buckets),
        "times": nonempty_buckets % 6,
    }
    return key_columns | {
        "ngrams": num_ngrams[nonempty_buckets],
        "total": totals[nonempty_buckets],
    }


def _compute_unigram_stats(rows: pa.RecordBatch) -> Columns:
    return _compute_count_stats(Ngrams.read(rows, 1))


def _extract_count_stats(rows: pa.Table) -> list[dict]:
    return [
        entry
        for row_stats in rows["tallies"].drop_null().to_pylist()
        for entry in row_stats
    ]


def _compute_stats_and_lower_order(size: int, shards: int, rows: pa.Table) -> Columns:
    """Aggregate a shard and emit its lower-order n-grams. One row carries the count stats, to avoid materializing."""
    ngrams = Ngrams.read(rows, size).merged()
    lower_order = ngrams.shortened().dealt(shards)
    count_stats = [None] * len(lower_order["shard"])
    count_stats[rows["shard"][0].as_py() % len(count_stats)] = (
        _extract_count_stats(rows) + pa.table(_compute_count_stats(ngrams)).to_pylist()
    )
    return lower_order | {"tallies": count_stats}


def _sum_unigram_counts(rows: pa.Table) -> Columns:
    return sum_shard(1, rows) | {"tallies": [_extract_count_stats(rows)]}


def _estimate_unigrams(
    discounts: np.ndarray,
    totals: np.ndarray,
    unknown: np.ndarray,
    part: NgramPartition,
    rows: pa.RecordBatch,
) -> Columns:
    unigrams = Ngrams.read(rows, 1)
    indices = np.flatnonzero(part.has(unigrams.words[:, 0]))
    languages, words, counts = (field[indices] for field in unigrams)
    discounted_probs = (
        counts - discounts[languages, 1, np.minimum(counts, 3) - 1]
    ) / totals[languages]
    return _pack_estimates(
        hash_ngrams(languages, words),
        discounted_probs,
        unknown[languages],
        counts,
        part.shards,
    )


def _pack_estimates(
    keys: np.ndarray,
    own: np.ndarray,
    backoff_probs: np.ndarray,
    counts: np.ndarray,
    shards: int,
) -> Columns:
    probabilities = own + backoff_probs
    terms = {
        "keys": keys,
        "weights": _to_log_weights(probabilities / backoff_probs),
        "counts": counts,
    }
    return pack(assign_shards(keys, shards), terms | {"probabilities": probabilities})


def _compute_context_stats(
    discounts: np.ndarray, ngrams: Ngrams
) -> tuple[np.ndarray, ...]:
    """Return each context's key, total count and backoff, followed by each n-gram's context index and discount."""
    languages, words, counts = ngrams
    keys, context_indices = np.unique(
        context_keys(languages, words[:, :-1]), return_inverse=True
    )
    ngram_discounts = discounts[languages, words.shape[1], np.minimum(counts, 3) - 1]
    totals = np.bincount(context_indices, counts)
    return (
        keys,
        totals,
        np.bincount(context_indices, ngram_discounts) / totals,
        context_indices,
        ngram_discounts,
    )


def _apply_discounts(
    discounts: np.ndarray, size: int, shards: int, rows: pa.RecordBatch
) -> Columns:
    """Compute each n-gram's discounted probability and backoff, sharded by its suffix (all but the first word)."""
    languages, words, counts = ngrams = Ngrams.read(rows, size)
    _, totals, backoffs, context_indices, ngram_discounts = _compute_context_stats(
        discounts, ngrams
    )
    fields = {
        "keys": hash_ngrams(languages, words),
        "shorter": hash_ngrams(languages, words[:, 1:]),
        "counts": counts,
    }
    probability_fields = {
        "own": (counts - ngram_discounts) / totals[context_indices],
        "backoffs": backoffs[context_indices],
    }
    return pack(assign_shards(fields["shorter"], shards), fields | probability_fields)


def _compute_context_weights(
    discounts: np.ndarray, size: int, shards: int, rows: pa.RecordBatch
) -> Columns:
    keys, totals, backoffs, *_ = _compute_context_stats(
        discounts, Ngrams.read(rows, size)
    )
    return pack(
        assign_shards(keys, shards),
        {
            "keys": keys,
            "weights": _to_log_weights(backoffs),
            "counts": totals.astype(np.int64),
        },
    )


def _interpolate(shards: int, rows: pa.Table, order_below: pa.Table) -> Columns:
    """Interpolate each n-gram's discounted probability with the backoff-weighted probability of its suffix."""
    suffix_indices = lookup_indices(
        unpack_field(rows, "shorter", np.uint64),
        unpack_field(order_below, "keys", np.uint64),
    )
    suffix_probs = unpack_field(order_below, "probabilities", np.float64)[
        suffix_indices
    ]
    discounted_probs = unpack_field(rows, "own", np.float64)
    backoff_probs = unpack_field(rows, "backoffs", np.float64) * suffix_probs
    return _pack_estimates(
        unpack_field(rows, "keys", np.uint64),
        discounted_probs,
        backoff_probs,
        unpack_field(rows, "counts", np.int64),
        shards,
    )


def _sum_terms(rows: pa.Table) -> Columns:
    keys = unpack_field(rows, "keys", np.uint64)
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    weights = np.add.reduceat(
        unpack_field(rows, "weights", np.int32)[sort_indices], starts, dtype=np.int32
    )
    counts = np.maximum.reduceat(
        unpack_field(rows, "counts", np.int64)[sort_indices], starts
    )
    return pack_shard(
        rows, {"keys": keys[sort_indices[starts]], "weights": weights, "counts": counts}
    )

"""Perplexity scoring with an n-gram model that is sharded across the cluster.

A word's log-probability is a telescoping sum over the n-gram orders. Each known n-gram adds the log ratio of its
probability to its backed-off estimate, each known context adds its log backoff, and unknown ones add nothing. A
document's log-probability is therefore a sum of one *weight* per n-gram occurrence, so each shard can compute a
partial sum. The same holds for model partitions: they are built, joined with the corpus and released one at a time,
which reduces peak scratch space.

The join is salted. A model partition is hashed into shards, the corpus into salt buckets (*lanes*), and each
(lane, shard) cell joins one shard with that lane's n-grams for it. Hot keys, such as a passage found in a third of
all documents, are thus spread over all lanes. A fixed-size broadcast cache of the most frequent n-grams' weights is
applied map-side, which shrinks the shuffle without changing any sum. Lookups are sent per batch of documents
(*bundle*), with each document identified by its index in the batch.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from vouchline.llm.frames import (
    pack_extra_columns,
    compute_num_parts,
    stage,
    count_text_bytes,
)
from vouchline.llm.kneser_ney import (
    WEIGHT_UNIT,
    LanguageModel,
    context_keys,
    part_weights,
)
from vouchline.llm.ngrams import (
    END_HASH,
    NgramPartition,
    extract_ngrams,
    hash_ngrams,
    encode_languages,
)
from vouchline.llm.packed import (
    PLAIN_PARQUET_OPTIONS,
    lookup_indices,
    map_cogroups,
    map_groups,
    pack,
    find_run_starts,
    assign_shards,
    unpack_field,
)
from vouchline.llm.tasks import (
    SLICE_BYTES,
    SMALL_BATCH_CONF,
    Columns,
    to_binary_array,
    flatten_binary,
    map_slices,
)
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import union_all
from vouchline.session import temporary_defaults
from vouchline.sources.scratch import release_materialized

# The full key determines the shard. Within a shard, only the low 48 bits are compared.
_KEY_BYTES = 6
_BATCH_SCHEMA = "bundle bigint, roster binary, owners binary"
_SUMS_SCHEMA = "doc_id bigint, text_hash bigint, lang string, n_words bigint, n_rows bigint, weight bigint"
# Document indices within a batch (one slice) are 16-bit, so even an empty text must count toward the slice size.
_MAX_DOCS_PER_BATCH = 1 << 16
_ROW_SIZE_EXPR = (
    f"nvl(octet_length(text), 0) + {SLICE_BYTES // _MAX_DOCS_PER_BATCH}L AS size"
)


@dataclass(frozen=True)
class ScoringJoinConfig:
    """Partitioning settings for the scoring join. They do not affect the scores.

    Each model partition takes one pass over the corpus, so ``max_parts`` keeps the runtime linear in corpus size.
    """

    shard_ngrams: int = 500_000
    cell_text_bytes: int = 64 << 20
    common_ngrams: int = 1 << 17
    part_bytes: int = 96 << 20
    max_parts: int = 8


def score_perplexity(
    docs: DataFrame, model: LanguageModel, config: ScoringJoinConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each row. All other columns are dropped.

    Perplexity covers all words plus the end token, so a null or empty text is scored on that token alone. It is
    null for languages missing from the model. Rows with null or duplicate ids are scored independently.
    """
    config = config or ScoringJoinConfig()
    docs = pack_extra_columns(docs, doc_id="bigint", lang="string", text="string").drop(
        "extras"
    )
    corpus_bytes = count_text_bytes(docs)
    num_ngrams = int(model.tallies.sum())
    num_parts = min(
        compute_num_parts(corpus_bytes + 16 * num_ngrams, config.part_bytes),
        config.max_parts,
    )
    num_shards = compute_num_parts(num_ngrams, num_parts * config.shard_ngrams)
    num_lanes = compute_num_parts(
        corpus_bytes, num_parts * num_shards * config.cell_text_bytes
    )
    # Sort so that batch membership and row ids are deterministic across task retries.
    numbered_df = (
        docs.selectExpr("*", "xxhash64(lang, 0, text) AS text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .selectExpr("*", "monotonically_increasing_id() AS number", _ROW_SIZE_EXPR)
    )

    partial_sum_dfs = []
    with temporary_defaults(
        docs.sparkSession, SMALL_BATCH_CONF | PLAIN_PARQUET_OPTIONS
    ):
        for part in (
            NgramPartition(part_index, num_parts, num_shards)
            for part_index in range(num_parts)
        ):
            weights_df = part_weights(model, part)
            broadcast_cache = docs.sparkSession.sparkContext.broadcast(
                _build_frequent_ngram_cache(
                    weights_df, config.common_ngrams // num_shards
                )
            )
            build_requests = partial(
                _build_shard_requests,
                model.order,
                model.languages,
                model.unknown_weights,
                part,
                num_lanes,
                broadcast_cache,
            )
            requests_df = map_slices(
                numbered_df,
                build_requests,
                f"lane int, shard int, keys binary, {_BATCH_SCHEMA}",
                sized_by="size",
            )
            replicated_df = weights_df.selectExpr(
                f"explode(sequence(0, {num_lanes - 1})) AS lane",
                "shard",
                "keys",
                "weights",
            )
            responses_df = map_cogroups(
                requests_df,
                replicated_df,
                ["lane", "shard"],
                _lookup_shard_weights,
                f"{_BATCH_SCHEMA}, sums binary",
            )
            partial_sum_dfs.append(
                stage(
                    map_groups(
                        responses_df, ["bundle"], _merge_shard_responses, _SUMS_SCHEMA
                    )
                )
            )
            release_materialized(weights_df)
            broadcast_cache.destroy()
    group_keys = ["doc_id", "text_hash", "lang", "n_words"]
    totals_df = stage(
        aggregate(
            union_all(partial_sum_dfs),
            group_keys,
            n_rows="sum(n_rows)",
            weight="sum(weight)",
        )
    )
    release_materialized(*partial_sum_dfs)
    # Exact duplicate rows were aggregated together, so divide by their count and explode back to one row each.
    perplexity_expr = f"exp(-{WEIGHT_UNIT!r}D * (nullif(weight, 0) DIV n_rows) / (n_words + 1)) AS perplexity"
    return totals_df.selectExpr("*", "explode(sequence(1, n_rows))").selectExpr(
        "doc_id", "lang", "n_words", perplexity_expr
    )


def _build_frequent_ngram_cache(
    weights_df: DataFrame, per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a hash table of the most frequent n-grams' weights, indexed by low key bits. Collisions keep one entry."""
    top_ngrams = map_slices(
        weights_df,
        partial(_top_ngrams_per_shard, per_shard),
        "keys binary, weights binary",
        "keys",
    ).toArrow()
    keys = unpack_field(top_ngrams, "keys", np.uint64)
    values = unpack_field(top_ngrams, "weights", np.int32)
    num_slots = 4 << len(keys).bit_length()
    slots, first_indices = np.unique(keys & (num_slots - 1), return_index=True)
    cache = np.zeros(num_slots, np.uint64), np.zeros(num_slots, np.int32)
    cache[0][slots], cache[1][slots] = keys[first_indices], values[first_indices]
    return cache


def _top_ngrams_per_shard(per_shard: int, shards: pa.RecordBatch) -> Columns:
    counts = unpack_field(shards, "counts", np.int64)
    repeated_indices = np.flatnonzero(counts > 1)
    top_indices = repeated_indices[
        np.argsort(-counts[repeated_indices])[: per_shard * len(shards)]
    ]
    field_dtypes = {"keys": np.uint64, "weights": np.int32}
    return {
        name: [unpack_field(shards, name, dtype)[top_indices].tobytes()]
        for name, dtype in field_dtypes.items()
    }


def _build_shard_requests(
    order: int,
    names: list[str],
    unknown: np.ndarray,
    part: NgramPartition,
    lanes: int,
    common: Broadcast,
    docs: pa.RecordBatch,
) -> Columns:
    """Build a batch's lookup request for each shard, plus a ``roster`` row of document metadata and map-side sums."""
    ngrams, row_indices, n_words = extract_ngrams(docs["text"], order, part)
    lang_ids = encode_languages(docs["lang"], names)
    if lang_ids.min() < 0:
        supported_indices = np.flatnonzero(lang_ids[row_indices] >= 0)
        ngrams, row_indices = (
            ngrams.take(supported_indices, axis=0),
            row_indices[supported_indices],
        )
    ngram_lang_ids = lang_ids.astype(np.intp)[row_indices]
    key_arrays = [
        hash_ngrams(ngram_lang_ids, ngrams[:, start:]) for start in range(order - 1)
    ]
    key_arrays += [
        context_keys(ngram_lang_ids, ngrams[:, start:-1]) for start in range(order - 1)
    ]
    end_token_rows = np.flatnonzero((lang_ids >= 0) & part.has(END_HASH))
    keys = np.append(
        np.column_stack(key_arrays),
        hash_ngrams(
            lang_ids[end_token_rows], np.full((len(end_token_rows), 1), END_HASH)
        ),
    )
    row_indices = np.append(np.repeat(row_indices, len(key_arrays)), end_token_rows)

    is_first_part = int(part.number == 0)
    weights = is_first_part * (n_words + 1) * np.append(unknown, 0)[lang_ids]
    cached_keys, cached_weights = common.value
    slots = keys.view(np.int64) & (len(cached_keys) - 1)
    is_cached = cached_keys[slots] == keys
    np.add.at(
        weights, row_indices, (cached_weights[slots] * is_cached).astype(np.int64)
    )
    cache_misses = np.flatnonzero(~is_cached)
    keys = keys[cache_misses]
    doc_indices = row_indices[cache_misses].astype(np.uint16)

    doc_columns = {name: docs[name] for name in ("doc_id", "text_hash", "lang")}
    doc_metadata = pa.record_batch(
        doc_columns
        | {
            "n_words": n_words,
            "n_rows": np.full(len(docs), is_first_part),
            "weight": weights,
        }
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, doc_metadata.schema) as writer:
        writer.write(doc_metadata)
    truncated_keys = np.ndarray(len(keys), f"V{_KEY_BYTES}", keys, strides=(8,))
    packed = pack(
        assign_shards(keys, part.shards),
        {"keys": truncated_keys, "owners": doc_indices},
    )
    batch_id = docs["number"][0].as_py()
    num_requests = len(packed["shard"])
    cell_index = xxh64_intdigest(batch_id.to_bytes(8, "little")) % (lanes * part.shards)
    return {
        "lane": [cell_index // part.shards] * (num_requests + 1),
        "shard": np.append(packed["shard"], np.int32(cell_index % part.shards)),
        "bundle": [batch_id] * (num_requests + 1),
        "roster": [None] * num_requests + [stream.getvalue().to_pybytes()],
        **{
            name: pa.concat_arrays([packed[name], pa.array([b""])])
            for name in ("keys", "owners")
        },
    }


def _lookup_shard_weights(requests: pa.Table, shard: pa.Table) -> Columns:
    """Look up each request's keys in the shard and sum the matched weights per document."""
    data, offsets = flatten_binary(requests["keys"])
    offsets = offsets // _KEY_BYTES
    key_mask = np.uint64((1 << 8 * _KEY_BYTES) - 1)
    keys = (
        np.ndarray(
            offsets[-1],
            "<u8",
            np.append(data, np.zeros(8, np.uint8)),
            strides=(_KEY_BYTES,),
        )
        & key_mask
    )
    match_indices = lookup_indices(
        keys, unpack_field(shard, "keys", np.uint64) & key_mask
    )
    hits = np.flatnonzero(match_indices >= 0)
    request_bases = np.arange(len(offsets)) * _MAX_DOCS_PER_BATCH
    group_ids = np.repeat(request_bases[:-1], np.diff(np.searchsorted(hits, offsets)))
    group_ids += unpack_field(requests, "owners", np.uint16)[hits]
    group_starts = find_run_starts(group_ids)
    sums = np.add.reduceat(
        unpack_field(shard, "weights", np.int32)[match_indices[hits]],
        group_starts,
        dtype=np.int64,
    )
    response_offsets = np.searchsorted(group_ids[group_starts], request_bases)
    return {
        **{name: requests[name].combine_chunks() for name in ("bundle", "roster")},
        "owners": to_binary_array(
            group_ids[group_starts].astype(np.uint16), 2 * response_offsets
        ),
        "sums": to_binary_array(sums, 8 * response_offsets),
    }


def _merge_shard_responses(answers: pa.Table) -> Columns:
    """Return a batch's document metadata with the partial sums from all shards added to its weights."""
    doc_metadata = pa.ipc.open_stream(
        answers["roster"].drop_null()[0].as_py()
    ).read_next_batch()
    weights = doc_metadata["weight"].to_numpy().copy()
    np.add.at(
        weights,
        unpack_field(answers, "owners", np.uint16),
        unpack_field(answers, "sums", np.int64),
    )
    return {name: doc_metadata[name] for name in doc_metadata.schema.names} | {
        "weight": weights
    }

"""Find candidate duplicate passages across documents and extract the surrounding words.

An *anchor* is a short word n-gram that is indexed in one document and probed in another. Documents are
hash-partitioned into batches (the ``bundle`` column) of a few megabytes. Each batch sends its distinct anchor hashes,
four bytes each, to the index shards, so even a passage found in a third of all documents costs only one entry per
batch. The shards return the hashes that occur in multiple batches. A false positive only adds an excerpt that will
match nothing.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vouchline.llm.frames import pack_document_extras, compute_num_parts, stage
from vouchline.llm.tasks import (
    arrow_schema,
    to_binary_array,
    flatten_binary,
    ship_package,
)
from vouchline.llm.words import TokenizedBatch
from vouchline.operators.collapse import aggregate

BATCH_BYTES = 4 << 20
# Bytes of text per index shard, chosen to keep the false positive rate below one in ten thousand probes.
SHARD_TEXT_BYTES = 64 << 20

# An excerpt is ``n_words`` words of a document, starting at offset ``shift`` from each of its ``positions``. A null
# ``suffix`` marks a known duplicate of an earlier document. Otherwise each of its windows still needs to be checked,
# and ``before`` and ``suffix`` hold its words, each followed by a space.
EXCERPTS_SCHEMA = """doc_id bigint, text_hash bigint, positions array<int>,
    shift int, n_words int, before binary, suffix binary"""

_PROBES_SCHEMA = "shard bigint, bundle bigint, indexed binary, probes binary"
_MATCHES_SCHEMA = "shard bigint, bundle bigint, shared binary"
_MIN_BATCH_BYTES = 64 << 10
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """A batch's probe anchors: ascending word ``positions``, their ``hashes``, and a mask of those also indexed."""

    positions: np.ndarray
    hashes: np.ndarray
    is_indexed: np.ndarray


class AnchorScheme(Protocol):
    """Strategy for selecting anchors of ``anchor_words`` so that identical windows of ``window_words`` share one."""

    anchor_words: int
    window_words: int

    def pick(self, words: TokenizedBatch) -> Anchors:
        """Select the anchors of a batch."""


def shared_excerpts(
    docs_df: DataFrame, scheme: AnchorScheme, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the excerpts around anchors shared by documents with different ids, as :data:`EXCERPTS_SCHEMA` rows.

    Each suffix starts at its anchor. Every window that contains a shared anchor is assigned to the excerpt of its
    minimum-hash shared anchor, so identical windows map to the same anchor at the same offset. Identical excerpts
    within a document are merged into one row. Within a batch, all but the earliest are marked as known duplicates.
    """
    spark = docs_df.sparkSession
    ship_package(spark)
    docs_df = (
        pack_document_extras(docs_df)
        .where("doc_id IS NOT NULL AND text IS NOT NULL")
        .drop("extras")
    )
    doc_stats_df = aggregate(
        docs_df, ["doc_id"], size="sum(octet_length(text))", n_rows="count(*)"
    )
    total_bytes, has_duplicate_ids = doc_stats_df.selectExpr(
        "nvl(sum(size), 0)", "any(n_rows > 1)"
    ).first()
    if has_duplicate_ids:
        # Deduplicate to avoid skew: identical rows all hash to the same batch.
        docs_df = docs_df.distinct()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_batches = max(
        compute_num_parts(total_bytes, batch_bytes),
        min(compute_num_parts(total_bytes, _MIN_BATCH_BYTES), 2 * num_partitions),
    )
    num_shards = max(
        compute_num_parts(total_bytes, SHARD_TEXT_BYTES),
        min(num_batches, num_partitions),
    )
    grouped_docs = docs_df.selectExpr(
        "doc_id",
        "text",
        "xxhash64(text) AS text_hash",
        f"pmod(xxhash64(doc_id, text_hash), {num_batches}) AS bundle",
    ).groupBy("bundle")

    schema = arrow_schema(EXCERPTS_SCHEMA)
    probes_df = grouped_docs.applyInArrow(
        lambda docs: _build_probes(scheme, num_shards, docs), _PROBES_SCHEMA
    )
    matches_df = probes_df.groupBy("shard").applyInArrow(_match_probes, _MATCHES_SCHEMA)
    cogrouped = grouped_docs.cogroup(matches_df.groupBy("bundle"))
    return stage(
        cogrouped.applyInArrow(
            lambda docs, matches: _extract_excerpts(
                scheme, num_shards, schema, docs, matches
            ),
            EXCERPTS_SCHEMA,
        )
    )


def select_minimisers(
    words: TokenizedBatch, anchors: Anchors, anchor_words: int, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that contain an anchor, and the position of each one's leftmost minimum-hash anchor."""
    span = window_words - anchor_words + 1
    sentinel = np.iinfo(np.int64).max
    min_keys = np.full(len(words) + span, sentinel)
    min_keys[anchors.positions] = (anchors.hashes >> 33 << 32).view(
        np.int64
    ) | anchors.positions
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    windows = np.flatnonzero(
        words.starts_window(window_words) & (min_keys[: len(words)] != sentinel)
    )
    return windows, min_keys[windows] & int(_LOW_32_BITS_MASK)


def has_earlier_duplicate(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag items whose group contains a smaller document id. Group ids must be less than the number of items."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _build_shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each hash's shard id and low 32 bits into a key. Modulo sharding balances even low minimiser hashes."""
    return (hashes >> 32) % np.uint64(num_shards) << 32 | hashes & _LOW_32_BITS_MASK


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _build_probes(scheme: AnchorScheme, num_shards: int, docs: pa.Table) -> pa.Table:
    anchors = scheme.pick(TokenizedBatch(docs["text"]))
    keys = _build_shard_keys(anchors.hashes, num_shards)
    shard_bounds = np.arange(num_shards + 1, dtype=np.uint64) << 32
    indexed, probes = (
        to_binary_array(
            unique_keys.astype("<u4"), 4 * np.searchsorted(unique_keys, shard_bounds)
        )
        for unique_keys in (
            _sorted_unique(keys[anchors.is_indexed]),
            _sorted_unique(keys),
        )
    )
    id_columns = {
        "shard": np.arange(num_shards),
        "bundle": pa.repeat(docs["bundle"][0], num_shards),
    }
    return pa.table(id_columns | {"indexed": indexed, "probes": probes}).filter(
        pc.not_equal(probes, b"")
    )


def _match_probes(offers: pa.Table) -> pa.Table:
    """Return each batch's probes that are indexed by any batch and also probed by another batch."""
    index = flatten_binary(offers["indexed"])[0].view("<u4")
    data, offsets = flatten_binary(offers["probes"])
    probes = data.view("<u4")
    hits = np.flatnonzero(pc.is_in(probes, pa.array(index)))
    _, group_ids, batch_counts = np.unique(
        probes[hits], return_inverse=True, return_counts=True
    )
    shared_hits = hits[batch_counts[group_ids] > 1]
    shared = to_binary_array(
        probes[shared_hits], 4 * np.searchsorted(shared_hits, offsets // 4)
    )
    return (
        offers.select(["shard", "bundle"])
        .append_column("shared", shared)
        .filter(pc.not_equal(shared, b""))
    )


def _extract_excerpts(
    scheme: AnchorScheme,
    num_shards: int,
    schema: pa.Schema,
    docs: pa.Table,
    matches: pa.Table,
) -> pa.Table:
    words = TokenizedBatch(docs["text"])
    anchors = scheme.pick(words)
    is_hit = _is_shared(
        anchors,
        _build_shard_keys(anchors.hashes, num_shards),
        docs["doc_id"].to_numpy()[words.rows],
        matches,
    )
    hits = Anchors(*(values[is_hit] for values in anchors))
    windows, minimisers = select_minimisers(
        words, hits, scheme.anchor_words, scheme.window_words
    )
    positions, first_indices, counts = np.unique(
        minimisers, return_index=True, return_counts=True
    )
    starts = windows[first_indices]
    stops = windows[first_indices + counts - 1] + scheme.window_words
    rows = words.rows[positions]
    excerpts = {
        **{name: docs[name].take(rows) for name in ("doc_id", "text_hash")},
        "position": (positions - words.bounds[rows]).astype(np.int32),
        "shift": (starts - positions).astype(np.int32),
        "n_words": (stops - starts).astype(np.int32),
        "before": pa.array(words.passages(starts, positions), pa.binary()),
        "suffix": pa.array(words.passages(positions, stops), pa.binary()),
    }
    return _deduplicate_excerpts(pa.table(excerpts), schema)


def _deduplicate_excerpts(excerpts: pa.Table, schema: pa.Schema) -> pa.Table:
    group_keys = [name for name in excerpts.column_names if name != "position"]
    grouped = excerpts.group_by(group_keys, use_threads=False).aggregate(
        [("position", "list")]
    )
    texts = pc.binary_join_element_wise(grouped["before"], grouped["suffix"], b"\n")
    text_ids = texts.combine_chunks().dictionary_encode().indices.to_numpy()
    is_duplicate = has_earlier_duplicate(text_ids, grouped["doc_id"].to_numpy())
    columns = {name: grouped[name] for name in group_keys} | {
        "positions": grouped["position_list"]
    }
    columns |= {
        name: pc.if_else(is_duplicate, None, grouped[name])
        for name in ("before", "suffix")
    }
    return pa.table(columns, schema)


def _is_shared(
    anchors: Anchors, keys: np.ndarray, word_doc_ids: np.ndarray, matches: pa.Table
) -> np.ndarray:
    """Flag anchors that are shared with another batch, or indexed in this batch and found in two of its documents."""
    data, offsets = flatten_binary(matches["shared"])
    matched_keys = np.repeat(
        matches["shard"].to_numpy().astype(np.uint64) << 32, np.diff(offsets) // 4
    ) | data.view("<u4")
    lookup_keys = np.concatenate([matched_keys, keys[anchors.is_indexed]])
    # Cross-batch matches come first, so they take precedence in the lookup. The last slot is a sentinel for no match.
    slots = (
        pc.index_in(keys, pa.array(lookup_keys)).fill_null(len(lookup_keys)).to_numpy()
    )
    doc_ids = word_doc_ids[anchors.positions]
    slot_doc_ids = np.zeros(len(lookup_keys) + 1, np.int64)
    slot_doc_ids[slots] = doc_ids
    is_shared = np.arange(len(lookup_keys) + 1) < len(matched_keys)
    is_shared[slots[slot_doc_ids[slots] != doc_ids]] = True
    is_shared[-1] = False
    return is_shared[slots]

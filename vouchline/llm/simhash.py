"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most ``r`` bits, one of their ``m`` segments differs in at most ``r // m`` (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each distinct fingerprint is
therefore indexed by its segments. Candidates are found by probing the small Hamming ball around each segment, then
verified against the full Hamming distance. Exact duplicates share a fingerprint and are processed once.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from vouchline.functions.literals import array_literal
from vouchline.llm.frames import pack_document_extras, stage, unpack_extra_columns
from vouchline.llm.tasks import Columns, add_columns, map_slices
from vouchline.llm.words import XXHASH_SEED, TokenizedBatch, build_translation_table
from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs.components import connected_components
from vouchline.operators.joins import salted_lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Segments should have about log2(distinct fingerprints) bits, so two 32-bit segments suit billions of documents.
SEGMENTS = 2
# Index buckets are split into tiles of about this many fingerprints, which bounds row size under skew.
TILE_SIZE = 256

_BITS = 64
_LOWERCASE_TABLE = build_translation_table(lower=True)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Cast to the type read back from Parquet, so that joins on this key need no cast and can reuse a shuffle.
_ROW_KEY_EXPR = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>)"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the component id is the minimum
    ``doc_id`` in the connected component. Null texts and texts without words have fingerprint zero and are clustered
    like any other. Rows with null or duplicate ids are clustered by their own text. A component with only null ids
    has a null id.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "row_key.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "first.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id (nulls last), breaking ties by text hash."""
    canonical_keys_df = (
        _assign_components(docs, shingle_words, max_distance)
        .where("row_key = first")
        .select("row_key")
        .distinct()
    )
    keyed_df = pack_document_extras(docs).withColumn("row_key", expr(_ROW_KEY_EXPR))
    return unpack_extra_columns(
        keyed_df.dropDuplicates(["row_key"])
        .join(canonical_keys_df.hint("merge"), "row_key")
        .drop("row_key")
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with a 64-bit ``fingerprint``, where a bit is set if over half the shingle hashes set it.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, joined by spaces with ASCII
    letters lowercased. Every occurrence of a repeated shingle counts. The hash is XXH64 with seed 42.
    """
    return add_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        drop=["text"],
    )


def build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as all distinct pairs within ``max_distance``."""
    bit_ranges = list(
        pairwise(_BITS * segment // num_segments for segment in range(num_segments + 1))
    )
    segment_values = [
        shiftrightunsigned(shiftleft("fingerprint", _BITS - high), _BITS - high + low)
        for low, high in bit_ranges
    ]
    segments_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*segment_values)).alias("segment", "value")
    )
    bucket_keys = ["segment", "value"]

    skewed_buckets_df = aggregate(
        segments_df, bucket_keys, tiles=f"ceil(count(*) / {tile_size})"
    ).where("tiles > 1")
    tiled_df = salted_lookup_join(
        segments_df, skewed_buckets_df, bucket_keys
    ).withColumn("tile", expr("pmod(xxhash64(fingerprint), nvl(tiles, 1))"))
    index_df = aggregate(
        tiled_df, [*bucket_keys, "tile"], members="collect_list(fingerprint)"
    ).drop("tile")

    flip_masks = _hamming_ball_masks(
        max(high - low for low, high in bit_ranges), max_distance // num_segments
    )
    probes_df = (
        segments_df.withColumn("flips", explode(array_literal(flip_masks, "bigint")))
        # Hamming distance is symmetric, so probing only smaller or equal values finds every pair.
        .where("(value ^ flips) <= value").selectExpr(
            "fingerprint", "segment", "value ^ flips AS value"
        )
    )
    # Force a sort-merge join: Spark estimates one probe per fingerprint instead of dozens and would broadcast them.
    candidates_df = salted_lookup_join(
        probes_df, index_df.hint("merge"), bucket_keys, "inner"
    ).select("fingerprint", "members")
    return map_slices(
        candidates_df,
        partial(_verify_candidate_pairs, max_distance),
        "src bigint, dst bigint",
        sized_by="members",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key`` and ``fingerprint``, and the key of its component's canonical row (``first``)."""
    fingerprints_df = stage(
        with_fingerprints(
            pack_document_extras(docs).selectExpr(
                f"{_ROW_KEY_EXPR} AS row_key", "text"
            ),
            shingle_words,
        )
    )
    min_key_expr = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"
    distinct_df = stage(
        aggregate(fingerprints_df, ["fingerprint"], row_key=min_key_expr)
    )
    components_df = connected_components(
        stage(build_similarity_edges(distinct_df, max_distance).distinct())
    )
    assigned_df = stage(
        salted_lookup_join(
            distinct_df,
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
        ).selectExpr(
            "fingerprint", "row_key", "nvl(component, fingerprint) AS component"
        )
    )
    # Avoid broadcasts: both lookup tables have nearly one row per document and would take many times their stored size.
    canonical_df = salted_lookup_join(
        assigned_df.drop("row_key"),
        aggregate(assigned_df, ["component"], first=min_key_expr).hint("merge"),
        "component",
    )
    return salted_lookup_join(
        fingerprints_df, canonical_df.drop("component").hint("merge"), "fingerprint"
    )


def _compute_fingerprints(shingle_words: int, rows: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(rows["text"], _LOWERCASE_TABLE)
    is_shingle_start = words.starts_window(shingle_words)
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    row_indices = words.rows[starts].astype(np.int64)
    stops = np.minimum(starts + shingle_words, words.bounds[row_indices + 1])
    shingle_slices = map(
        slice, words.offsets[starts].tolist(), (words.offsets[stops] - 1).tolist()
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(words.stream.__getitem__, shingle_slices),
            repeat(XXHASH_SEED),
        ),
        "<u8",
    )

    # Deriving bit counts from a histogram of each byte is much cheaper than counting bit by bit.
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=256 * len(rows)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts)
        > np.bincount(row_indices, minlength=len(rows))[:, None]
    )
    return {
        "fingerprint": np.packbits(is_set, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the lowest ``num_bits`` bits, as signed integers."""
    bit_combinations = (
        flipped_bits
        for distance in range(radius + 1)
        for flipped_bits in combinations(range(num_bits), distance)
    )
    masks = [sum(1 << bit for bit in flipped_bits) for flipped_bits in bit_combinations]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_candidate_pairs(max_distance: int, rows: pa.RecordBatch) -> Columns:
    """Filter candidate pairs by full Hamming distance and return a spanning forest instead of all matching edges."""
    candidates = rows["members"].flatten().to_numpy()
    probes = np.repeat(
        rows["fingerprint"].to_numpy(), pc.list_value_length(rows["members"]).to_numpy()
    )
    is_edge = (
        np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
    ) & (probes != candidates)
    nodes, endpoints = np.unique(
        np.concatenate([probes[is_edge], candidates[is_edge]]), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_child = nodes != nodes[roots]
    return {"src": nodes[is_child], "dst": nodes[roots[is_child]]}

"""Merging matched word ranges into duplicate spans and removing them from documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vouchline.llm.frames import pack_document_extras, stage, unpack_extra_columns
from vouchline.llm.tasks import Columns, add_columns, to_binary_array, sizes_to_offsets
from vouchline.llm.words import TokenizedBatch
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.sources.scratch import release_materialized

_SPAN_TYPE = "struct<first_word: bigint, n_words: bigint>"
_WINDOW_TEXT_EXPR = (
    "substring_index(substring_index(text, ' ', step + {size}), ' ', -{size})"
)
_EXPLODE_WINDOWS_EXPR = f"""explode(transform(sequence(0, n_words - {{size}}),
    step -> struct(shift + step AS shift, substring(unhex(sha2({_WINDOW_TEXT_EXPR}, 256)), 1, 16) AS digest))) AS window"""


def remove_repeated_spans(
    docs: DataFrame, match_dfs: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Merge duplicate word ranges into maximal spans, remove them from ``docs``, and release ``match_dfs``.

    ``match_dfs`` holds the staged output of successive matching passes, each covering what the previous pass left
    unresolved. A window still unresolved after the last pass is a duplicate if another unresolved window with the
    same digest (SHA-256 truncated to 128 bits) has a smaller ``doc_id``.
    """
    windows_df = stage(
        match_dfs[-1]
        .where("suffix IS NOT NULL")
        .selectExpr("*", "string(before || suffix) AS text")
        .selectExpr(
            "doc_id",
            "text_hash",
            "positions",
            _EXPLODE_WINDOWS_EXPR.format(size=window_words),
        )
        .select("doc_id", "text_hash", "positions", "window.*")
    )
    shared_digests_df = aggregate(
        windows_df, ["digest"], first_id="min(doc_id)", last_id="max(doc_id)"
    ).where("first_id < last_id")
    duplicate_windows_df = salted_lookup_join(
        windows_df, shared_digests_df, "digest", "inner"
    ).where("doc_id > first_id")
    resolved_df = union_all(
        [
            duplicate_windows_df.withColumn("n_words", lit(window_words)),
            union_all(match_dfs).where("suffix IS NULL"),
        ]
    )
    repeats_df = resolved_df.selectExpr(
        "doc_id", "text_hash", "explode(positions) AS position", "shift", "n_words"
    )
    join_keys = ["doc_id", "text_hash"]
    # A document has fewer distinct ranges than words, so the collected set is bounded by the document's size.
    doc_repeats_df = stage(
        aggregate(
            repeats_df,
            join_keys,
            repeats="collect_set(shiftleft(bigint(position + shift), 32) + n_words)",
        )
    )
    release_materialized(windows_df, *match_dfs)
    joined_df = salted_lookup_join(
        pack_document_extras(docs).selectExpr("*", "xxhash64(text) AS text_hash"),
        doc_repeats_df,
        join_keys,
    )
    schema = f"text binary, n_words bigint, n_removed bigint, spans array<{_SPAN_TYPE}>"
    deduplicated_df = add_columns(
        joined_df, _remove_spans_from_batch, schema, drop=["text_hash", "repeats"]
    )
    return unpack_extra_columns(
        deduplicated_df.withColumn("text", deduplicated_df["text"].cast("string"))
    )


def _in_ranges_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans_from_batch(rows: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(rows["text"])
    packed_ranges = rows["repeats"].flatten().to_numpy()
    starts = words.bounds[pc.list_parent_indices(rows["repeats"]).to_numpy()] + (
        packed_ranges >> 32
    )
    starts, stops = words.runs(
        _in_ranges_mask(starts, starts + (packed_ranges & 0xFFFFFFFF), len(words))
    )
    row_indices = words.rows[starts]

    # Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text.
    at_text_start = starts == words.bounds[row_indices]
    at_text_end = stops == words.bounds[row_indices + 1]
    byte_starts = np.where(
        at_text_end & ~at_text_start, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        at_text_end,
        words.ends[stops - 1],
        words.starts[np.minimum(stops, len(words) - 1)],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.original)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[words.text_offsets[1:] - 1] = False
    text_sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(row_indices, byte_ends - byte_starts, len(rows)).astype(np.int64)
    )
    texts = to_binary_array(words.original[keep_mask], sizes_to_offsets(text_sizes))
    return {
        "text": pc.if_else(rows["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, stops - starts, len(rows)).astype(
            np.int64
        ),
        "spans": words.per_text(
            starts,
            {
                "first_word": starts - words.bounds[row_indices],
                "n_words": stops - starts,
            },
        ),
    }

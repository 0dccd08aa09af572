"""Exact substring deduplication using fixed-size blocks as anchors.

1. Index each text as non-overlapping blocks of half a window, so every window contains a complete block.
2. Probe the index with the rolling hash at every word position of every text.
3. Compare each hit with the earliest occurrence of its block, and extend the match word by word in both directions.
4. Past the end of that match, the text may still duplicate a different document, so compare those windows across
   all occurrences of the block. Overlapping matches are then merged into maximal repeated spans.

A block with n occurrences therefore needs n comparisons rather than one per pair, with no false negatives.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    inline_outer,
    reverse,
    struct,
    when,
    zip_with,
)

from vouchline.llm.anchors import BATCH_BYTES, Anchors, shared_excerpts
from vouchline.llm.frames import stage, extract_words
from vouchline.llm.repeat_spans import remove_repeated_spans
from vouchline.llm.words import TokenizedBatch
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join

WINDOW_WORDS = 50


@dataclass(frozen=True)
class FixedBlockScheme:
    """Anchor scheme that probes at every word and indexes only blocks aligned to a multiple of the block size."""

    anchor_words: int
    window_words: int

    def pick(self, words: TokenizedBatch) -> Anchors:
        """Select the anchors for a tokenized batch."""
        positions = np.flatnonzero(words.starts_window(self.anchor_words))
        is_block_start = (
            positions - words.bounds[words.rows[positions]]
        ) % self.anchor_words == 0
        return Anchors(
            positions, words.window_hashes(self.anchor_words)[positions], is_block_start
        )


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bundle_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from each ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words, split on ASCII whitespace and compared exactly. Windows are
    matched against the original input, so a passage is kept only in its earliest document, including any repeats
    within that document. Adds ``n_words`` (before removal), ``n_removed`` and the maximal removed ``spans``. The
    remaining text is preserved verbatim.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against each other, and
    rows with a null id are neither modified nor used as a match source.
    """
    scheme = FixedBlockScheme((window_words + 1) // 2, window_words)
    excerpts = shared_excerpts(docs, scheme, bundle_bytes)
    hits = excerpts.where("suffix IS NOT NULL").selectExpr(
        "doc_id",
        "text_hash",
        "positions",
        "shift AS first",
        "shift + n_words AS stop",
        "string(before) AS before",
        "string(suffix) AS suffix",
        f"unhex(sha2(substring_index(string(suffix), ' ', {scheme.anchor_words}), 256)) AS block",
    )
    earliest_hits = aggregate(
        hits,
        ["block"],
        source="min(struct(doc_id, before, suffix))",
        last_id="max(doc_id)",
        n_hits="count(*)",
    ).where("source.doc_id < last_id")
    matches = stage(
        _extend_matches(
            salted_lookup_join(hits, earliest_hits, "block", "inner"), window_words
        )
    )
    return remove_repeated_spans(docs, [excerpts, matches], window_words)


def _count_matching_words(
    column_name: str, n_words: Column, backwards: bool = False
) -> Column:
    """Return the length in words of the common prefix (suffix if ``backwards``) of an excerpt column and its source."""
    hit_text = col(column_name)
    source_text = col("source")[column_name]
    tokens = [
        reverse(extract_words(text)) if backwards else extract_words(text)
        for text in (hit_text, source_text)
    ]
    is_equal = array_append(
        zip_with(*tokens, lambda left, right: left.eqNullSafe(right)), False
    )
    return (
        when(hit_text == source_text, n_words)
        .otherwise(array_position(is_equal, False) - 1)
        .cast("int")
    )


def _extend_matches(pairs: DataFrame, window_words: int) -> DataFrame:
    """Split each hit's excerpt into the span that matches its source and the undecided windows on either side.

    Offsets are relative to the block start: the excerpt spans ``first`` to ``stop``, and the match ``low`` to ``high``.
    """
    match_bounds = struct(
        (-_count_matching_words("before", -col("first"), backwards=True)).alias("low"),
        _count_matching_words("suffix", col("stop")).alias("high"),
    )
    has_match = f"high - low >= {window_words}"
    segments_expr = f"""stack(3,
        low, high, false, doc_id > source.doc_id,
        first, if({has_match}, low + {window_words - 1}, stop), true, n_hits > 2,
        high - {window_words - 1}, stop, true, n_hits > 2 AND {has_match}
    ) AS (shift, until, is_undecided, is_needed)"""
    text_expr = "substring_index(substring_index(before || suffix, ' ', until - first), ' ', shift - until)"
    return (
        pairs.select("*", inline_outer(array(match_bounds)))
        .selectExpr("*", segments_expr)
        .where(f"is_needed AND until - shift >= {window_words}")
        .selectExpr(
            "doc_id",
            "text_hash",
            "positions",
            "shift",
            "until - shift AS n_words",
            "X'' AS before",
            f"if(is_undecided, binary({text_expr} || ' '), NULL) AS suffix",
        )
    )

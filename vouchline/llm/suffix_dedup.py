"""Exact substring deduplication using a sparse suffix array.

1. For each window, keep only the suffix starting at its minimiser, the word n-gram with the smallest hash. Selection
   depends only on content, so identical windows select the same offset. This keeps about one suffix in twenty.
2. Before sorting, drop suffixes whose minimiser occurs in no other document, since they cannot match.
3. Range-partition and sort the remaining suffixes, and compare adjacent ones. Runs with a long common prefix extend
   matches to the right, and the same comparison on the preceding words extends them to the left.
4. A run of equal prefixes may reach the boundary of a task's slice, which is unavoidable for very common passages.
   Its earliest windows are then re-sorted by their preceding words and compared again. The few that reach a boundary
   in both sort orders are compared across slices.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchline.llm.anchors import (
    BATCH_BYTES,
    EXCERPTS_SCHEMA,
    Anchors,
    select_minimisers,
    has_earlier_duplicate,
    shared_excerpts,
)
from vouchline.llm.frames import stage
from vouchline.llm.repeat_spans import remove_repeated_spans
from vouchline.llm.tasks import Columns, map_slices
from vouchline.llm.words import TokenizedBatch

MIN_REPEAT_WORDS = 50
MINIMISER_WORDS = 12

_UNIQUE, _REPEATED, _UNDECIDED = range(3)


@dataclass(frozen=True)
class MinimiserScheme:
    """Anchor scheme that indexes and probes each window's leftmost minimum-hash n-gram of ``anchor_words`` words."""

    anchor_words: int
    window_words: int

    def pick(self, words: TokenizedBatch) -> Anchors:
        """Select the anchors for a tokenized batch."""
        hashes = words.window_hashes(self.anchor_words)
        candidates = Anchors(np.arange(len(words)), hashes, np.ones(len(words), bool))
        _, selected = select_minimisers(
            words, candidates, self.anchor_words, self.window_words
        )
        return Anchors(
            *(
                values[selected[np.diff(selected, prepend=-1) > 0]]
                for values in candidates
            )
        )


def remove_repeats_by_suffixes(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
    bundle_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Each ``text`` is split on ASCII whitespace and words are compared exactly, with no false negatives. Repeats within
    a single document are kept. Adds ``n_words`` (before removal), ``n_removed`` and the maximal removed ``spans``.
    The remaining text is preserved verbatim.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against each other, and
    rows with a null id are neither modified nor used as a match source.
    """
    scheme = MinimiserScheme(min(minimiser_words, min_words), min_words)
    minimiser_expr = f"substring_index(string(suffix), ' ', {scheme.anchor_words})"
    passes = [shared_excerpts(docs, scheme, bundle_bytes)]
    for by_left, sort_key in (
        (False, "suffix"),
        (True, f"binary({minimiser_expr} || reverse(' ' || string(before)))"),
    ):
        sort_cols = [expr(sort_key), "doc_id"]
        sorted_df = (
            passes[-1]
            .where("suffix IS NOT NULL")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        passes.append(
            stage(
                map_slices(
                    sorted_df,
                    partial(_find_repeated_spans, scheme, by_left),
                    EXCERPTS_SCHEMA,
                    sized_by="suffix",
                )
            )
        )
    return remove_repeated_spans(docs, passes, min_words)


def _find_repeated_spans(
    scheme: MinimiserScheme, by_left: bool, rows: pa.RecordBatch
) -> Columns:
    """Return the repeated and undecided spans in one slice of the suffix array."""
    window_words = scheme.window_words
    words = TokenizedBatch(
        pc.binary_join_element_wise(rows["before"], rows["suffix"], b"")
    )
    anchors = words.bounds[:-1] - rows["shift"].to_numpy()
    statuses = _classify_windows(
        scheme, by_left, words, anchors, rows["doc_id"].to_numpy()
    )

    # Merge adjacent windows with the same status into a single span.
    is_boundary = np.diff(statuses, prepend=_UNIQUE, append=_UNIQUE) != 0
    row_indices, first_windows = np.nonzero(is_boundary[:, :-1] & (statuses != _UNIQUE))
    _, last_windows = np.nonzero(is_boundary[:, 1:] & (statuses != _UNIQUE))
    shifts = first_windows - (window_words - scheme.anchor_words)
    n_words = last_windows - first_windows + window_words
    anchors = anchors[row_indices]
    is_repeat = statuses[row_indices, first_windows] == _REPEATED
    return {
        **{
            name: rows[name].take(row_indices)
            for name in ("doc_id", "text_hash", "positions")
        },
        "shift": shifts,
        "n_words": n_words,
        "before": pa.array(
            words.passages(anchors + shifts, anchors), pa.binary(), mask=is_repeat
        ),
        "suffix": pa.array(
            words.passages(anchors, anchors + shifts + n_words),
            pa.binary(),
            mask=is_repeat,
        ),
    }


def _classify_windows(
    scheme: MinimiserScheme,
    by_left: bool,
    words: TokenizedBatch,
    anchors: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Classify each window as unique, repeated or undecided.

    The result has one row per sorted suffix and one column per window containing its minimiser, from left to right.
    """
    window_words = scheme.window_words
    max_left = scheme.window_words - scheme.anchor_words
    n_before = anchors - words.bounds[:-1]
    n_after = words.bounds[1:] - anchors
    word_ids = words.numbered().indices.to_numpy()

    def gather_word_ids(offsets: np.ndarray) -> np.ndarray:
        in_bounds = (-n_before[:, None] <= offsets) & (offsets < n_after[:, None])
        return np.where(
            in_bounds, word_ids.take(anchors[:, None] + offsets, mode="clip"), -1
        )

    right_lcp = _LcpArray(gather_word_ids(np.arange(window_words)))
    left_lcp = _LcpArray(
        gather_word_ids(
            np.concatenate([np.arange(scheme.anchor_words), -1 - np.arange(max_left)])
        )
    )
    statuses = np.full((len(anchors), max_left + 1), _UNIQUE)
    for n_left in range(max_left + 1):
        # Two windows are equal if their suffixes belong to the same run in both sort orders.
        right_runs = right_lcp.runs(window_words - n_left)
        left_runs = left_lcp.runs(scheme.anchor_words + n_left)
        valid = np.flatnonzero(
            (n_before >= n_left) & (n_after >= window_words - n_left)
        )
        _, groups = np.unique(
            right_runs[valid] << 32 | left_runs[valid], return_inverse=True
        )
        runs = left_runs if by_left else right_runs
        fallback = np.where(
            (runs[valid] == runs[0]) | (runs[valid] == runs[-1]), _UNDECIDED, _UNIQUE
        )
        statuses[valid, max_left - n_left] = np.where(
            has_earlier_duplicate(groups, doc_ids[valid]), _REPEATED, fallback
        )
    return statuses


class _LcpArray:
    """Longest common prefix (LCP) array over sorted sequences of word ids."""

    def __init__(self, sequences: np.ndarray):
        self._order = (
            sequences.view(f"V{sequences[0].nbytes}").ravel().argsort(kind="stable")
        )
        sorted_seqs = sequences[self._order]
        self._common = np.append(
            0,
            np.logical_and.accumulate(sorted_seqs[1:] == sorted_seqs[:-1], axis=1).sum(
                axis=1
            ),
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a run id for each sequence, shared by all sequences with the same first ``length`` words."""
        run_ids = np.empty(len(self._order), np.int64)
        run_ids[self._order] = np.cumsum(self._common < length)
        return run_ids

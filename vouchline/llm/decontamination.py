"""Detect benchmark contamination (questions and answers) in a corpus with an Aho-Corasick automaton.

All word windows of all benchmark items are added to one automaton. Each text is normalised and scanned once, without
a shuffle, and the matches are mapped back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from vouchline.llm.frames import (
    pack_extra_columns,
    pack_document_extras,
    compute_num_parts,
    stage,
    count_text_bytes,
    unpack_extra_columns,
)
from vouchline.llm.tasks import Columns, add_columns
from vouchline.llm.words import TokenizedBatch, build_translation_table

WINDOW_WORDS = 10
# In each Python worker, an automaton uses up to 500 times as much memory as its source text.
MAX_AUTOMATON_TEXT_BYTES = 1 << 20

_NORMALISATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
_SPAN_TYPE = "struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans array<{_SPAN_TYPE}>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has an ``item_id`` and text columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words from one of an item's ``text_columns``, or the whole text if it is shorter.

    - ``n_words``: the word count; ``n_hit``: the number of words in matched windows; ``contaminated``: ``n_hit > 0``.
    - ``item_ids``: the distinct ids of matched items, sorted as strings. Items with a null id match but are not listed.
    - ``spans``: each run of matched words, as word and code point offsets in the original (0-based, end exclusive).

    Null and empty texts have no words in either input. Rows are scanned independently, regardless of id. A benchmark
    larger than ``max_automaton_text_bytes`` is split into blocks of about that size, with one scan per block. This
    does not change the result.
    """
    items = pack_extra_columns(
        benchmark, item_id="string", **{name.lower(): "string" for name in text_columns}
    )
    items = items.select(
        "item_id", explode(array(*text_columns)).alias("text")
    ).distinct()
    num_blocks = compute_num_parts(count_text_bytes(items), max_automaton_text_bytes)
    matches_df = pack_document_extras(docs).selectExpr(
        "*",
        "CAST(array() AS array<string>) AS item_ids",
        f"CAST(array() AS array<{_SPAN_TYPE}>) AS spans",
    )
    for block in range(num_blocks):
        block_items = items.where(
            f"text <> '' AND pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        )
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(block_items.toArrow(), window_words)
        )
        matches_df = add_columns(
            stage(matches_df) if block else matches_df,
            partial(_scan_documents, automaton),
            _MATCHES_SCHEMA,
        )
    return unpack_extra_columns(matches_df.withColumn("contaminated", col("n_hit") > 0))


def _build_automaton(
    items: pa.Table, window_words: int
) -> ahocorasick.Automaton | None:
    """Map each window to its word count and item ids. Windows are space-padded so that only whole words match."""
    words = TokenizedBatch(items["text"], _NORMALISATION_TABLE)
    item_ids_by_window = defaultdict(set)
    for item_id, first_word, num_words in zip(
        items["item_id"].to_pylist(), words.bounds, words.counts, strict=False
    ):
        if window_size := min(num_words, window_words):
            starts = np.arange(first_word, first_word + num_words - window_size + 1)
            for window in words.passages(starts, starts + window_size):
                item_ids_by_window[window].add(item_id)
    if not item_ids_by_window:
        return None
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            " " + window.decode("latin-1"),
            (window.count(b" "), frozenset(item_ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _scan_documents(automaton: Broadcast, rows: pa.RecordBatch) -> Columns:
    """Scan a batch of documents and merge the matches with those from earlier benchmark blocks."""
    words = TokenizedBatch(rows["text"], _NORMALISATION_TABLE)
    is_hit = np.zeros(len(words), bool)
    for first_word, spans in zip(words.bounds, rows["spans"].to_pylist(), strict=False):
        for span in spans:
            is_hit[first_word + span["first_word"] :][: span["n_words"]] = True

    item_ids = rows["item_ids"].to_pylist()
    texts = (
        words.passages(words.bounds[:-1], words.bounds[1:]) if automaton.value else []
    )
    for row_index, text in enumerate(texts):
        matched_id_sets = set()
        # Latin-1 decodes one character per byte. The leading space aligns a match's end with the next word's start.
        for end, (window_size, window_item_ids) in automaton.value.iter(
            " " + text.decode("latin-1")
        ):
            stop = words.offsets.searchsorted(
                words.offsets[words.bounds[row_index]] + end
            )
            is_hit[stop - window_size : stop] = True
            matched_id_sets.add(window_item_ids)
        if matched_id_sets:
            item_ids[row_index] = sorted(
                set(item_ids[row_index]).union(*matched_id_sets)
            )

    span_starts, span_stops = words.runs(is_hit)
    span_rows = words.rows[span_starts]
    spans = {
        "first_word": span_starts - words.bounds[span_rows],
        "n_words": span_stops - span_starts,
        "start": words.character_offsets(words.starts[span_starts], span_rows),
        "end": words.character_offsets(words.ends[span_stops - 1], span_rows),
    }
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(words.rows[is_hit], minlength=len(rows)),
        "item_ids": item_ids,
        "spans": words.per_text(span_starts, spans),
    }

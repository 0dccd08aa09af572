"""Extract and count hashed n-grams, one language model partition at a time.

N-grams are partitioned by their second-to-last word, so all n-grams with the same context, and all their suffixes down
to bigrams, are in the same partition. Within a partition they are sharded by full context to limit skew: a very
frequent word is spread over all shards, and no group holds more n-grams for a context than it has distinct next words.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vouchline.llm.frames import stage
from vouchline.llm.packed import (
    map_groups,
    pack,
    pack_shard,
    find_run_starts,
    build_packed_schema,
    assign_shards,
    unpack_field,
)
from vouchline.llm.tasks import Columns, map_slices
from vouchline.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    build_translation_table,
    scramble,
)

# Document boundary markers. Words are lower-cased (A to Z), so they cannot collide with these.
START, END = "<S>", "</S>"
# Word delimiters in addition to whitespace.
PUNCTUATION = ".,;:"
COUNTS_SCHEMA = build_packed_schema("languages", "words", "counts")

_NORMALISATION_TABLE = build_translation_table(
    WHITESPACE + PUNCTUATION.encode(), lower=True
)


def _hash_words(
    words: TokenizedBatch, tags: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Hash the words at ``indices``. The top byte is the word's tag, so filtering by partition needs no hashing."""
    return words.hashes(scramble, indices) >> 8 | tags[indices].astype(np.uint64) << 56


_BOUNDARY_MARKERS = TokenizedBatch(pa.array([START, END]))
START_HASH, END_HASH = _hash_words(
    _BOUNDARY_MARKERS, _BOUNDARY_MARKERS.tags(), np.arange(2)
)


class NgramPartition(NamedTuple):
    """Partition ``number`` of ``count``, split into ``shards`` shards."""

    number: int
    count: int
    shards: int

    def has(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the word hashes that belong to this partition."""
        return self.has_tags(word_hashes >> 56)

    def has_tags(self, tags: np.ndarray) -> np.ndarray:
        """Return a mask of the word tags that belong to this partition."""
        return (tags >= 256 * self.number // self.count) & (
            tags < 256 * (self.number + 1) // self.count
        )


class Ngrams(NamedTuple):
    """A batch of same-size n-grams, each with a language index, a row of word hashes and a count."""

    languages: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, size: int) -> "Ngrams":
        """Unpack n-grams from packed rows."""
        words = unpack_field(rows, "words", np.uint64).reshape(-1, size)
        return cls(
            unpack_field(rows, "languages", np.int32),
            words,
            unpack_field(rows, "counts", np.int64),
        )

    def merged(self) -> "Ngrams":
        """Deduplicate the n-grams and sum their counts. Input order is preserved because it compresses best."""
        keys = hash_ngrams(self.languages, self.words)
        sort_indices = np.argsort(keys)
        starts = find_run_starts(keys[sort_indices])
        sums = np.zeros(len(keys), np.int64)
        sums[sort_indices[starts]] = np.add.reduceat(self.counts[sort_indices], starts)
        unique_indices = np.flatnonzero(sums)
        return Ngrams(
            self.languages[unique_indices],
            self.words.take(unique_indices, axis=0),
            sums[unique_indices],
        )

    def shortened(self) -> "Ngrams":
        """Return the suffixes (all but the first word) of these distinct n-grams, with their continuation counts."""
        return Ngrams(
            self.languages, self.words[:, 1:], np.ones_like(self.counts)
        ).merged()

    def dealt(self, shards: int) -> Columns:
        """Pack into rows sharded by context. Unigrams all share the empty context, so they are sharded by word."""
        shard_key_words = self.words[:, : max(self.words.shape[1] - 1, 1)]
        return pack(
            assign_shards(hash_ngrams(self.languages, shard_key_words), shards),
            self._asdict(),
        )


def hash_ngrams(languages: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each language index and its row of word hashes into a 64-bit hash."""
    keys = scramble(np.arange(1, languages.max(initial=0) + 2, dtype=np.uint64))[
        languages
    ]
    for column in words.T:
        keys = (keys << 21 | keys >> 43) ^ column
    return keys


def encode_languages(values: pa.Array, languages: Sequence[str]) -> np.ndarray:
    """Return each value's index in ``languages``, or -1 if absent. A null language is treated as ``''``."""
    return (
        pc.index_in(values.fill_null(""), pa.array(languages, values.type))
        .fill_null(-1)
        .to_numpy()
    )


def extract_ngrams(
    texts: pa.Array, order: int, part: NgramPartition
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the partition's n-grams ending at a word or end marker, their row indices, and each row's word count."""
    words = TokenizedBatch(texts, _NORMALISATION_TABLE)
    tags = words.tags()
    context_ends = np.flatnonzero(part.has_tags(tags))
    bounds = np.searchsorted(context_ends, words.bounds)
    if part.has(START_HASH):
        context_ends = np.insert(context_ends, bounds[:-1], words.bounds[:-1] - 1)
        bounds = bounds + np.arange(len(bounds))
    row_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    word_indices = context_ends[:, None] + np.arange(2 - order, 2)
    ngrams = np.empty(word_indices.shape, np.uint64)
    if len(words):
        ngrams = _hash_words(
            words, tags, word_indices.ravel().clip(0, len(words) - 1)
        ).reshape(word_indices.shape)
    ngrams[word_indices < words.bounds[row_indices, None]] = START_HASH
    ngrams[word_indices[:, -1] == words.bounds[row_indices + 1], -1] = END_HASH
    return ngrams, row_indices, words.counts


def count_ngrams(
    docs: DataFrame, languages: Sequence[str], order: int, part: NgramPartition
) -> dict[int, DataFrame]:
    """Materialize a partition's counts for each n-gram size from ``order`` down to 2, with one row per shard.

    The highest order uses occurrence counts. Lower orders use continuation counts (distinct preceding words).
    """
    counts = {order: sum_counts(count_occurrences(docs, languages, order, part), order)}
    for size in range(order, 2, -1):
        counts[size - 1] = sum_counts(
            count_continuations(counts[size], size, part.shards), size - 1
        )
    return counts


def count_occurrences(
    docs: DataFrame, languages: Sequence[str], order: int, part: NgramPartition
) -> DataFrame:
    """Compute partial counts of a partition's n-grams for each batch of documents."""
    return map_slices(
        docs, partial(_count_batch_occurrences, languages, order, part), COUNTS_SCHEMA
    )


def count_continuations(counts: DataFrame, size: int, shards: int) -> DataFrame:
    """Compute partial continuation counts: each distinct n-gram adds one to its suffix (all but the first word)."""
    return map_slices(
        counts, partial(_to_lower_order, size, shards), COUNTS_SCHEMA, sized_by="words"
    )


def sum_counts(counts: DataFrame, size: int) -> DataFrame:
    """Sum the partial counts within each shard and materialize the result."""
    return stage(map_groups(counts, ["shard"], partial(sum_shard, size), COUNTS_SCHEMA))


def sum_shard(size: int, rows: pa.Table) -> Columns:
    """Merge a shard's rows into one, summing the counts of each n-gram."""
    return pack_shard(rows, Ngrams.read(rows, size).merged()._asdict())


def _count_batch_occurrences(
    languages: Sequence[str], order: int, part: NgramPartition, docs: pa.RecordBatch
) -> Columns:
    words, row_indices, _ = extract_ngrams(docs["text"], order, part)
    ngrams = Ngrams(
        encode_languages(docs["lang"], languages)[row_indices],
        words,
        np.ones(len(row_indices), np.int64),
    )
    return ngrams.merged().dealt(part.shards)


def _to_lower_order(size: int, shards: int, rows: pa.RecordBatch) -> Columns:
    return Ngrams.read(rows, size).shortened().dealt(shards)

"""Text quality statistics, computed with built-in Spark expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchline.llm.frames import WORD_PATTERN, bind_once, extract_words

REPEAT_WINDOW_WORDS = 3

_SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_BITS = 32


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts, computed over the full ``text``. All are 0 for a null text.

    - ``n_words``: words, split on ASCII whitespace; ``word_chars``: total code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals`` and ``n_digits``: characters in A-Z and 0-9.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any word trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))

    def compute_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: compute_stats(words, lines)
        ),
    )
    # Spark inlines a projection into every filter on its columns, whereas a generator is evaluated only once.
    return docs.select("*", inline_outer(array(stats)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: (key(x) == key(get(sorted_items, i - 1)))
            | (key(x) == key(get(sorted_items, i + 1))),
        )

    return bind_once(sort_array(items), keep_adjacent_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is cheap, so only n-grams with a duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW_WORDS)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_hashes = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS), pack_hash_and_start
    )
    candidate_starts = transform(
        _filter_duplicate_keys(
            packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
        ),
        lambda packed: packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )
    duplicates = _filter_duplicate_keys(
        transform(candidate_starts, build_ngram_struct), lambda ngram: ngram["text"]
    )
    offsets = range(REPEAT_WINDOW_WORDS)
    positions = transform(
        duplicates,
        lambda ngram: array(*(ngram["start"] + offset for offset in offsets)),
    )
    return when(
        size(words) > REPEAT_WINDOW_WORDS, size(array_distinct(flatten(positions)))
    ).otherwise(0)

"""Quality filtering with two base checks and a decision list learned from labelled documents.

Statistics and rules are built-in Spark expressions, so filtering a corpus takes a single scan and no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, xxhash64

from vouchline.llm.decision_lists import Rule, first_matching_rule, learn_rules
from vouchline.llm.frames import (
    pack_extra_columns,
    pack_document_extras,
    unpack_extra_columns,
)
from vouchline.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 10_000

# Features available to rules, each defined as a (numerator, denominator) pair of statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

_BASE_FAILED_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def _feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that reject low-quality documents missed by the base checks.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 (low) or 1. Null labels are ignored, and conflicts resolve to
    the lowest label. At most ``max_examples`` documents are sampled by id hash, so the rules do not depend on
    partitioning. Each rule must cover at least ``min_support`` low-quality examples. If there are no such examples,
    the result is empty.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = (
        pack_extra_columns(labels, doc_id="bigint", quality="int")
        .where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .join(pack_document_extras(docs).select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    training_rows = (
        with_text_statistics(
            pack_document_extras(docs).join(broadcast(sampled_labels_df), "doc_id")
        )
        .where(f"NOT ({_BASE_FAILED_CONDITION})")
        .withColumns(_feature_columns())
        .select("doc_id", "is_poor", *FEATURES)
        .orderBy(*sample_order, *FEATURES)
        .limit(max_examples)
        .collect()
    )
    feature_values = {
        name: np.array([row[name] for row in training_rows], float) for name in FEATURES
    }
    return learn_rules(
        feature_values,
        np.array([row.is_poor for row in training_rows], bool),
        min_precision,
        min_support,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching learned rule).

    A text fails the base checks if it has fewer than 50 words, including null and empty texts, or if over half its
    words are in repeated trigrams. A document is kept if it passes both checks and matches no rule. Rows are
    evaluated independently, so null and duplicate ids do not affect the result.
    """
    evaluated_df = with_text_statistics(pack_document_extras(docs)).withColumns(
        {
            "base_failed": expr(_BASE_FAILED_CONDITION),
            "rejected_by": first_matching_rule(rules, _feature_columns()),
        }
    )
    return unpack_extra_columns(
        evaluated_df.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))
    )

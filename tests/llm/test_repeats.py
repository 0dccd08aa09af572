"""Test both substring deduplication methods against a brute-force comparison of all word windows."""

import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_random_words,
    read_rows,
    split_words,
    table,
    with_conflicting_columns,
)
from vouchline.llm import queries
from vouchline.llm.anchors import Anchors, shared_excerpts
from vouchline.llm.sql import SUBSTRING_DEDUP_SQL
from vouchline.llm.substring_dedup import FixedBlockScheme, remove_repeated_substrings
from vouchline.llm.suffix_dedup import MinimiserScheme, remove_repeats_by_suffixes

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeats_by_suffixes]
)


def brute_force_dedup(rows: list[tuple], window_words: int) -> list[tuple]:
    """Return the expected id, word count, removed word count and remaining words for each row."""
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window_words + 1):
            min_id_by_window.setdefault(words[start : start + window_words], doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_words + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_window[words[start : start + window_words]] < doc_id
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_words)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def assert_matches_brute_force(result_df, rows: list[tuple], window_words: int) -> None:
    actual = [
        (*row[:3], split_words(row[3]))
        for row in collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_removed", "text"
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, window_words), key=repr
    )


@parametrize_dedup_methods
@pytest.mark.parametrize(("size", "vocabulary"), [(1, 900), (8, 3), (15, 2)])
def test_matches_brute_force_on_small_vocabularies(
    spark, configure, remove, size, vocabulary
):
    # Use tiny Arrow batches and bundles so that groups of equal anchors span their boundaries.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = random.Random(size)
    rows = [
        (
            rng.randrange(70),
            " ".join(generate_random_words(rng, rng.randrange(70), vocabulary)),
        )
        for _ in range(90)
    ]
    minimiser_args = [3] if remove is remove_repeats_by_suffixes else []
    assert_matches_brute_force(
        remove(table(spark, rows), size, *minimiser_args, bundle_bytes=600), rows, size
    )


@parametrize_dedup_methods
def test_handles_shared_passages_duplicates_long_texts_and_edge_cases(spark, remove):
    rng = random.Random(1)
    shared_passage = generate_random_words(rng, 57)
    original = generate_random_words(rng, 300)
    texts = [
        generate_random_words(rng, rng.randrange(40), 3)
        + shared_passage
        + generate_random_words(rng, rng.randrange(40), 3)
        for _ in range(60)
    ]
    texts += [
        original[start : start + length] + generate_random_words(rng, 5)
        for start in range(0, 28, 3)
        for length in (49, 50, 51)
    ]
    texts += [
        original,
        original,
        [*original[:140], "changed", *original[141:]],
        ["again"] * 400,
        ["again"] * 50,
    ]
    texts += [
        generate_random_words(rng, 60_000) + shared_passage * 3,
        ["é" * 40 + str(number % 60) for number in range(130)],
    ] * 2
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t "]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    rows += [*make_edge_case_rows(), (None, " ".join(original)), rows[-1]]
    rows += [(-9, " ".join(shared_passage)), (-9, " ".join([*shared_passage, "too"]))]
    result_df = remove(
        with_conflicting_columns(table(spark, rows)), bundle_bytes=20_000
    )
    assert_matches_brute_force(result_df, rows, 50)
    assert_columns_preserved(result_df, replaced=["N_WORDS", "spans"])


@parametrize_dedup_methods
def test_spans_are_maximal_and_remaining_text_is_unchanged(spark, remove):
    rows = enumerate(
        [
            "a b c d e",
            " é\tb c  d\n\ny a b c\n",
            "a b c d e x",
            "c d e",
            None,
            "p q r p q r",
        ],
        1,
    )
    deduped_df = remove(table(spark, rows), 3).selectExpr(
        "doc_id", "text", "spans.first_word", "spans.n_words"
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, "a b c d e", (), ()),
        (2, " é\ty\n", (1, 5), (3, 3)),
        (3, "x", (0,), (5,)),
        (4, "", (0,), (3,)),
        (5, None, (), ()),
        (6, "p q r p q r", (), ()),
    ]


@parametrize_dedup_methods
def test_empty_input_returns_empty_output(spark, remove):
    assert remove(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("remove", "scheme"),
    [
        (remove_repeated_substrings, FixedBlockScheme),
        (remove_repeats_by_suffixes, MinimiserScheme),
    ],
)
def test_anchor_hash_collisions_do_not_change_result(
    spark, monkeypatch, remove, scheme
):
    class CollidingScheme(scheme):
        def pick(self, words):
            positions, hashes, is_indexed = super().pick(words)
            return Anchors(
                positions, hashes & np.uint64(0xFFFFFFFF00000000), is_indexed
            )

    def find_excerpts_with_collisions(docs, base_scheme, bundle_bytes):
        return shared_excerpts(
            docs,
            CollidingScheme(base_scheme.anchor_words, base_scheme.window_words),
            bundle_bytes,
        )

    monkeypatch.setattr(
        f"{remove.__module__}.shared_excerpts", find_excerpts_with_collisions
    )
    rng = random.Random(2)
    passage = generate_random_words(rng, 30)
    rows = [
        (doc_id, " ".join(generate_random_words(rng, 40) + passage[: 15 + doc_id]))
        for doc_id in range(15)
    ]
    assert_matches_brute_force(
        remove(table(spark, rows), 20, bundle_bytes=1_000), rows, 20
    )


@pytest.mark.parametrize("scheme", [FixedBlockScheme(25, 50), MinimiserScheme(12, 50)])
def test_emits_few_excerpts_and_only_for_documents_with_shared_text(spark, scheme):
    rng = random.Random(3)
    passage = generate_random_words(rng, 500)
    rows = [
        (
            doc_id,
            " ".join(
                generate_random_words(rng, 300 + doc_id) + passage * (doc_id < 30)
            ),
        )
        for doc_id in range(60)
    ]
    excerpt_doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            shared_excerpts(table(spark, rows), scheme, 30_000), "doc_id"
        )
    ]
    assert (
        set(excerpt_doc_ids) == set(range(30))
        and len(excerpt_doc_ids) < 30 * len(passage) / 8
    )


def test_queries_match_reference_sql_and_brute_force(spark, medium_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, medium_dir), SUBSTRING_DEDUP_SQL, medium_dir
    )
    expected = brute_force_dedup(
        read_rows(medium_dir, "documents", "doc_id", "text"), 50
    )
    actual = collect_sorted_rows(
        queries.suffix_array_dedup(spark, medium_dir),
        "doc_id",
        "n_words",
        "n_removed",
        "has_repeat",
    )
    assert_same_rows(actual, [(*row[:3], row[2] > 0) for row in expected])
    assert any(row[3] for row in actual)

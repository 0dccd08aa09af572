"""Test benchmark contamination detection against reference SQL and hand-computed cases. Test items are synthetic."""

import random

import pytest

from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_random_words,
    table,
    with_conflicting_columns,
)
from vouchline.llm import queries
from vouchline.llm.decontamination import find_contamination
from vouchline.llm.frames import read_table
from vouchline.llm.sql import CONTAMINATION_SQL

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_span_offsets_refer_to_original_text(spark):
    items = [
        (9, "What is the capital of Utopia?", "Amaurot"),
        (10, None, "amaurot, surely"),
    ]
    text = (
        "🎉 É… WHAT is\tthe -- capital of utopia?! Not Amaurots but (Amaurot) surely."
    )
    result_df = find_contamination(
        table(spark, [(1, text), (2, "is the capital; ÄMAUROT")]),
        table(spark, items, "item_id bigint, question string, answer string"),
        ["question", "answer"],
        window_words=4,
    )
    hit, clean = sorted(result_df.collect())
    passages = [text[span.start : span.end] for span in hit.spans]
    assert passages == ["WHAT is\tthe -- capital of utopia", "Amaurot) surely"]
    assert (hit.n_words, hit.n_hit, hit.item_ids, hit.contaminated) == (
        13,
        8,
        ["10", "9"],
        True,
    )
    assert (clean.n_hit, clean.item_ids, clean.spans, clean.contaminated) == (
        0,
        [],
        [],
        False,
    )


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    """Write a dataset with a tiny vocabulary and overlapping, nested benchmark items of varying length."""
    rng = random.Random(9)
    data_dir = tmp_path_factory.mktemp("tangled")
    items = [
        (n, " ".join(generate_random_words(rng, rng.randrange(5, 16), 2)))
        for n in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (22, "two words"),
        (None, "no id"),
        (23, "ΣΑΣ\u00a0no"),
    ]
    items += [items[0], (30, items[1][1])]
    docs = [
        (n, rng.choice([" ", "_", ".\n"]).join(generate_random_words(rng, size, 3)))
        for n, size in enumerate([*range(60), 40_000])
    ]
    table(spark, [*docs, *make_edge_case_rows()[:-6], (2_000, "no id")]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, items, BENCHMARK_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_query_matches_reference_sql(spark, medium_dir, tangled_dir):
    for data_dir in (medium_dir, tangled_dir):
        assert_matches_sql(
            queries.benchmark_contamination(spark, data_dir),
            CONTAMINATION_SQL,
            data_dir,
        )


def test_benchmark_exceeding_automaton_limit_gives_same_result(spark, tangled_dir):
    docs, benchmark_df = (
        read_table(spark, tangled_dir, name) for name in ("documents", "benchmark")
    )
    single_automaton_df = find_contamination(docs, benchmark_df)
    assert "Exchange" not in get_physical_plan(single_automaton_df)
    assert sorted(
        find_contamination(docs, benchmark_df, max_automaton_text_bytes=200).collect()
    ) == sorted(single_automaton_df.collect())


def test_rows_with_null_and_duplicate_ids_are_checked_independently(spark):
    benchmark_df = with_conflicting_columns(
        table(spark, [(1, "two words"), (2, "ID")], BENCHMARK_SCHEMA)
    )
    result_df = find_contamination(
        with_conflicting_columns(table(spark, make_edge_case_rows())), benchmark_df
    )
    assert collect_sorted_rows(result_df.where("contaminated"), "doc_id", "n_hit") == [
        (-5, 1),
        (-5, 1),
        *[(1_004, 2)] * 3,
        (None, 1),
    ]
    assert result_df.count() == len(make_edge_case_rows())
    assert_columns_preserved(result_df, replaced=["N_WORDS", "spans"])


def test_empty_tables_have_no_matches(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, "one")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        table(spark, [(1, "one")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "n_words", "contaminated") == [(1, False)]

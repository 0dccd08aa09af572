"""Test text statistics, decision list learning and rule-based filtering. The low-quality texts are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_random_words,
    table,
    with_conflicting_columns,
)
from vouchline.llm import queries
from vouchline.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from vouchline.llm.frames import read_table
from vouchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from vouchline.llm.sql import TEXT_STATISTICS_SQL

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_statistics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc A b c": (10, 10, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "x\n\n \n \nx\nx \nx\r\nx": (5, 5, 0, 2, 5),
        "é🎉\u00a0#* <$%&|>!": (2, 12, 8, 0, 0),
    }
    result_df = apply_quality_rules(table(spark, enumerate(cases)), [])
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS)
    ] == list(cases.values())


def test_base_checks_reject_texts_under_fifty_words_or_over_half_repeated(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    # The last text has enough windows to cause 32-bit hash collisions.
    rows = enumerate(
        [
            make_text(49, 0),
            make_text(50, 0),
            make_text(30, 30),
            make_text(30, 31),
            make_text(250_000, 0),
        ]
    )
    results = collect_sorted_rows(
        apply_quality_rules(table(spark, rows), []),
        "doc_id",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert [row[1:3] for row in results] == [
        (0, True),
        (0, False),
        (30, False),
        (31, True),
        (0, False),
    ]
    assert all(base_failed != kept for *_, base_failed, kept in results)


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_rules(
        features,
        true_labels ^ (rng.random(6_000) < 0.02),
        min_precision=0.8,
        min_support=20,
    )
    predictions = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predictions == true_labels).mean() > 0.98 and len(rules) <= 4
    assert [condition.feature for condition in rules[0].conditions] == ["a"]


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Condition("id", True, 1.5), Condition("id", False, 2))),
        Rule((Condition("id", True, 0),)),
    ]
    matches_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"id": col("id")})
    )
    assert collect_sorted_rows(matches_df) == [
        (0, None),
        (1, "id > 0"),
        (2, "id > 1.5 AND id <= 2"),
        (3, "id > 0"),
    ]


def test_learns_and_applies_rules_with_edge_case_documents_and_labels(spark):
    rng = random.Random(11)
    rows = [
        (n, ("### " if n % 3 == 0 else " ").join(generate_random_words(rng, 80)))
        for n in range(60)
    ] + make_edge_case_rows()
    labels = [
        *((n, int(n % 3 > 0)) for n in range(40)),
        (0, 1),
        (1, None),
        (None, 0),
        (1_000, 1),
        (555, 0),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    rules = learn_quality_rules(
        docs, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    assert rules == learn_quality_rules(
        docs.repartition(5), table(spark, labels[::-1], LABELS_SCHEMA)
    )
    assert [[condition.feature for condition in rule.conditions] for rule in rules] == [
        ["symbols_per_word"]
    ]
    result_df = apply_quality_rules(docs, rules)
    assert collect_sorted_rows(result_df.where("kept"), "doc_id") == [
        (n,) for n in range(60) if n % 3
    ]
    assert result_df.count() == len(rows)
    assert_columns_preserved(result_df, replaced=["N_WORDS", "kept"])
    assert (
        learn_quality_rules(docs, table(spark, labels, LABELS_SCHEMA), max_examples=2)
        == []
    )


def test_empty_tables_give_no_rules_and_no_rows(spark):
    assert learn_quality_rules(table(spark, []), table(spark, [], LABELS_SCHEMA)) == []
    assert apply_quality_rules(table(spark, []), []).isEmpty()


def test_rules_are_accurate_on_held_out_documents_without_shuffle_or_python_udfs(
    spark, large_dir
):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 4 = 0"))
    plan = get_physical_plan(apply_quality_rules(docs, rules).where("kept"))
    assert not any(name in plan for name in ("Exchange", "Python", "Arrow"))
    held_out_df = apply_quality_rules(
        docs.join(labels.where("doc_id % 4 = 1"), "doc_id"), rules
    ).where("NOT base_failed")
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_query_matches_reference_sql(spark, medium_dir):
    statistics_df = queries.quality_rules(spark, medium_dir).drop("kept", "rejected_by")
    assert_matches_sql(statistics_df, TEXT_STATISTICS_SQL, medium_dir)

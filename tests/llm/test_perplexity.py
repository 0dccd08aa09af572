"""Test the Kneser-Ney model and its sharded scoring against a recursive reference model and held-out labels."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    generate_random_words,
    read_rows,
    split_words,
    table,
    with_conflicting_columns,
)
from vouchline.llm import kneser_ney, queries
from vouchline.llm.frames import read_documents, read_table
from vouchline.llm.kneser_ney import END, START, train_model
from vouchline.llm.perplexity import ScoringJoinConfig, score_perplexity
from vouchline.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from vouchline.sources import scratch

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, text string"


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for ngram_size in range(order - 1, 0, -1):
            self.counts[ngram_size] = Counter(
                ngram[1:] for ngram in self.counts[ngram_size + 1]
            )
        self.tallies = {
            ngram_size: Counter(counts.values())
            for ngram_size, counts in self.counts.items()
        }
        self.following = defaultdict(list)
        for ngram, count in (
            item for counts in self.counts.values() for item in counts.items()
        ):
            self.following[ngram[:-1]].append(count)

    def ngrams(self, text: str | None) -> list[tuple]:
        words = (
            [START] * (self.order - 1)
            + split_words(lower_ascii(text), r"[^\x20\x09-\x0D.,;:]+")
            + [END]
        )
        return [
            tuple(words[start : start + self.order])
            for start in range(len(words) - self.order + 1)
        ]

    def discount(self, ngram_size: int, count: int) -> float:
        k, n = min(count, 3), self.tallies[ngram_size]
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[1] and n[k]
            else 0
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.following.get(ngram[:-1])
        if not successor_counts:
            return lower_order_prob
        count, discount_mass = self.counts[len(ngram)][ngram], sum(
            self.discount(len(ngram), count) for count in successor_counts
        )
        return (
            count - self.discount(len(ngram), count) + discount_mass * lower_order_prob
        ) / sum(successor_counts)

    def perplexity(self, text: str | None) -> float:
        ngrams = self.ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def generate_sentence(rng: random.Random, num_words: int) -> str:
    words = (
        word
        for n in range(num_words)
        for word in generate_random_words(rng, 1, 2 + n % 9 * 7)
    )
    return " ".join(rng.choice([word, word.upper(), word + ","]) for word in words)


@pytest.fixture(scope="module")
def trusted_rows():
    rng = random.Random(4)
    rows = [
        (doc_id, rng.choice(["en", "en", None]), generate_sentence(rng, 40))
        for doc_id in range(60)
    ]
    return rows + [(doc_id, "odd", text) for doc_id, text in make_edge_case_rows()]


@pytest.fixture(scope="module")
def trigrams(spark, trusted_rows):
    return train_model(
        with_conflicting_columns(table(spark, trusted_rows, DOCUMENTS_SCHEMA))
    )


def test_reference_model_probabilities_sum_to_one(trusted_rows):
    model = ReferenceKneserNeyModel(
        [text for _, lang, text in trusted_rows if lang == "en"], 3
    )
    for context in [(START, START), ("an", "en"), ("never", "an"), ("never", "seen")]:
        total = sum(
            model.probability((*context, *word))
            for word in [*model.counts[1], ("unknown",)]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (3, ScoringJoinConfig()),
        (3, ScoringJoinConfig(500, 2_000, 0)),
        (2, ScoringJoinConfig(300, 9_000, 20)),
    ],
)
def test_scores_match_reference_model_for_any_join_config(
    spark, trusted_rows, trigrams, order, sizes
):
    rng = random.Random(5)
    rows = [
        *trusted_rows,
        *(
            (100 + n, rng.choice(["en", None, "xx"]), generate_sentence(rng, n))
            for n in range(30)
        ),
    ]
    rows += [
        (200, "en", generate_sentence(rng, 8_000)),
        *((doc_id, "en", text) for doc_id, text in make_edge_case_rows()),
    ]
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, doc_lang, text in trusted_rows if doc_lang == lang], order
        )
        for lang in ("en", None, "odd")
    }
    model = (
        trigrams
        if order == 3
        else train_model(table(spark, trusted_rows, DOCUMENTS_SCHEMA), order)
    )
    scores_df = score_perplexity(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), model, sizes
    )
    expected = [
        (
            doc_id,
            lang,
            len(reference_models["en"].ngrams(text)) - 1,
            (
                reference_models[lang].perplexity(text)
                if lang in reference_models
                else None
            ),
        )
        for doc_id, lang, text in rows
    ]
    for actual_row, expected_row in zip(
        sorted(collect_sorted_rows(scores_df), key=repr),
        sorted(expected, key=repr),
        strict=True,
    ):
        assert actual_row == (
            *expected_row[:3],
            expected_row[3] and pytest.approx(expected_row[3], rel=1e-6),
        )


def test_quantile_threshold_is_per_language_and_keeps_ties(spark, trigrams):
    rng = random.Random(6)
    rows = [(n, "en", " ".join(["an en"] * 20 + ["unknown"] * n)) for n in range(10)]
    rows += [(10 + n, None, "never seen") for n in range(4)] + [
        (20, "xx", generate_sentence(rng, 9)),
        (21, "en", None),
    ]
    results = collect_sorted_rows(
        classify_by_perplexity(
            table(spark, rows, DOCUMENTS_SCHEMA), trigrams, quantile=0.7
        )
    )
    assert [row[0] for row in results if not row[-1]] == [7, 8, 9, 21]
    assert results[6][3] <= results[6][4] < results[6][3] * 1.001
    assert results[14][3:5] == (None, None)


def test_trusted_documents_require_good_labels_and_are_capped_per_language(spark):
    docs = table(
        spark,
        [(n, "de" if n > 8 else "en", "text") for n in range(10)]
        + [(None, "en", "text")],
        DOCUMENTS_SCHEMA,
    )
    labels = [(0, 0, 0), (1, 1, 1), (2, None, 0), (3, 1, 0), (3, 0, 0), (None, 1, 0)]
    labels += [(doc_id, 1, 0) for doc_id in (5, 5, 6, 7, 9)]
    labels = table(spark, labels, "doc_id bigint, quality int, toxic int")
    assert collect_sorted_rows(
        select_trusted_documents(docs, labels, None), "doc_id"
    ) == [(5,), (6,), (7,), (9,)]
    assert collect_sorted_rows(select_trusted_documents(docs, labels, 2), "lang") == [
        ("de",),
        ("en",),
        ("en",),
    ]


def test_query_trains_on_all_trusted_documents(spark, tmp_path):
    # Each synthetic text has a unique word, so omitting any document from training changes the scores.
    rows = [(n, "en", f"an w{n} en{n % 7}") for n in range(1_200)]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    reference_model = ReferenceKneserNeyModel([text for _, _, text in rows], 3)
    scores = dict(
        collect_sorted_rows(
            queries.perplexity_quality(spark, str(tmp_path)), "doc_id", "perplexity"
        )
    )
    assert scores == pytest.approx(
        {doc_id: reference_model.perplexity(text) for doc_id, _, text in rows}, rel=1e-6
    )


def test_empty_tables_give_empty_model_and_no_scores(spark, trigrams):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert classify_by_perplexity(empty_df, trigrams).isEmpty()
    unscored_df = classify_by_perplexity(
        table(spark, [(1, "en", "a b")], DOCUMENTS_SCHEMA), train_model(empty_df, 2)
    )
    assert collect_sorted_rows(unscored_df) == [(1, "en", 2, None, None, True)]


def test_keeps_high_quality_and_rejects_most_low_quality_held_out_documents(
    spark, medium_dir, tmp_path
):
    read_documents(spark, medium_dir).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, medium_dir, "labels").where("doc_id % 2 = 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    predictions = dict(
        collect_sorted_rows(
            queries.perplexity_quality(spark, str(tmp_path)), "doc_id", "kept"
        )
    )
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in labels if doc_id % 2
    )
    assert (
        confusion_matrix[1, True] > 15 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_partitioned_model_matches_reference_with_bounded_scratch_space(
    spark, monkeypatch
):
    rng = random.Random(7)
    # Synthetic texts in which almost every trigram is unique.
    rows = [
        (n, "en", " ".join(f"word{rng.randrange(900)}" for _ in range(400)))
        for n in range(150)
    ]
    scratch_dirs = []
    disk_usage = []
    original_write = scratch.write_parquet

    def write_and_record_usage(df, path, *args):
        result = original_write(df, path, *args)
        scratch_dirs.append(Path(urlparse(path).path))
        disk_usage.append(
            sum(
                file.stat().st_size
                for scratch_dir in scratch_dirs
                for file in scratch_dir.glob("*.parquet")
            )
        )
        return result

    monkeypatch.setattr(scratch, "write_parquet", write_and_record_usage)
    monkeypatch.setattr(kneser_ney, "_PART_TEXT_BYTES", 300_000)
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    reference_model = ReferenceKneserNeyModel([text for _, _, text in rows], 3)
    scores_df = score_perplexity(
        docs, train_model(docs), ScoringJoinConfig(10_000, part_bytes=1, max_parts=4)
    )
    expected = {doc_id: reference_model.perplexity(text) for doc_id, _, text in rows}
    assert dict(
        collect_sorted_rows(scores_df, "doc_id", "perplexity")
    ) == pytest.approx(expected, rel=1e-6)
    text_size = sum(len(text) for _, _, text in rows)
    assert max(disk_usage) < 4 * text_size and disk_usage[-1] < 2 * text_size


def test_training_materializes_only_words_and_partial_scores_are_aggregated_once(
    spark, trusted_rows, stage_plans
):
    rows = [row for row in trusted_rows if row[1] == "en"]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    reference_model = ReferenceKneserNeyModel([text for _, _, text in rows], 4)
    model = train_model(docs, 4)
    assert len(stage_plans) == 2
    scores_df = score_perplexity(
        docs, model, ScoringJoinConfig(500, part_bytes=1, max_parts=2)
    )
    expected = {doc_id: reference_model.perplexity(text) for doc_id, _, text in rows}
    assert dict(
        collect_sorted_rows(scores_df, "doc_id", "perplexity")
    ) == pytest.approx(expected, rel=1e-6)
    assert sum("sum(weight" in plan for plan in stage_plans) == 1

"""Test the pipeline end to end and each stage on edge cases. Injected duplicates, leaks and noise are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_random_words,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_documents_df(spark, rows: list[tuple]):
    return table(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(15)
    data_dir = tmp_path_factory.mktemp("planted")
    passage = generate_random_words(rng, 60)
    question = generate_random_words(rng, 12)
    long_text = generate_random_words(rng, 9_000)
    words_by_id = {
        n: [word + "###" * (n >= 20) for word in generate_random_words(rng, 90)]
        for n in range(32)
    } | {
        40: ["too", "short"],
        41: long_text,
        42: long_text,
        43: [*long_text[:-1], "changed"],
        44: generate_random_words(rng, 80) + passage,
        45: ["kept"] + generate_random_words(rng, 80) + passage + ["end"],
        46: generate_random_words(rng, 80) + question,
        47: passage,
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    create_documents_df(spark, rows + make_edge_case_rows()).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(n, int(n < 20), 0) for n in range(30)]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark_df = table(
        spark, [(1, " ".join(question))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, planted_dir
):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, planted_dir).collect()
    }
    assert sorted(rows_by_id) == [*range(20), 41, 44, 45]
    assert [rows_by_id[doc_id].decoded.count("</w>") for doc_id in (0, 41, 44, 45)] == [
        90,
        9_000,
        140,
        82,
    ]
    deduped_row = rows_by_id[45]
    assert deduped_row.n_tokens == len(
        deduped_row.token_ids
    ) and deduped_row.decoded.endswith("end</w>")
    assert deduped_row.n_chars == len(
        deduped_row.decoded.replace(" ", "").replace("</w>", " ").strip()
    )


@pytest.mark.parametrize(
    ("stage_no", "kept"), [(0, 0), (1, 10), (2, 15), (3, 15), (4, 15)]
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, planted_dir, stage_no, kept
):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    result_df = corpus_pipeline.STAGES[stage_no][1](spark, docs, planted_dir)
    is_last_stage = stage_no == len(corpus_pipeline.STAGES) - 1
    assert result_df.count() == kept and (
        is_last_stage or result_df.dtypes == docs.dtypes
    )
    if kept:
        assert_columns_preserved(result_df, replaced=["token_ids"] * is_last_stage)


def test_pipeline_handles_empty_corpus(spark, planted_dir, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{planted_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []

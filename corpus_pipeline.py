"""Corpus preprocessing pipeline: quality filtering, near and substring deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vouchline.llm.bpe import encode_documents
from vouchline.llm.decontamination import find_contamination
from vouchline.llm.frames import (
    apply_preserving_columns,
    read_documents,
    read_table,
    stage,
)
from vouchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from vouchline.llm.queries import get_tokenizer_path
from vouchline.llm.simhash import drop_near_duplicates
from vouchline.llm.suffix_dedup import remove_repeats_by_suffixes


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from the labels, including null and empty texts."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, rules).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (3-word shingles, Hamming distance <= 3) and keep each cluster's lowest id, nulls last."""
    return apply_preserving_columns(
        docs, lambda df: drop_near_duplicates(df, shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents whose words are all removed are dropped. Null and empty texts pass through unchanged.
    """

    def remove_repeats(df: DataFrame) -> DataFrame:
        return remove_repeats_by_suffixes(df).where(
            "n_removed = 0 OR n_removed < n_words"
        )

    deduped_df = apply_preserving_columns(docs, remove_repeats)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn("n_chars", length("text").cast(n_chars_type))
        if n_chars_type
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).where("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``n_tokens``, ``token_ids`` and ``decoded``. Null texts yield no tokens."""
    return encode_documents(docs, get_tokenizer_path(), decode=True)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

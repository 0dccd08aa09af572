"""Queries that run each operator with its production settings on the full tables of a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Large outputs are reduced to digests so that runs are easy to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from vouchline.functions.literals import create_literal_df
from vouchline.llm.bpe import encode_documents
from vouchline.llm.decontamination import find_contamination
from vouchline.llm.frames import read_documents, read_table
from vouchline.llm.kneser_ney import train_model
from vouchline.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from vouchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from vouchline.llm.simhash import cluster_near_duplicates
from vouchline.llm.substring_dedup import remove_repeated_substrings
from vouchline.llm.suffix_dedup import remove_repeats_by_suffixes
from vouchline.llm.token_records import read_token_records, write_token_records
from vouchline.llm.url_rules import filter_urls
from vouchline.llm.warc import read_warc, write_warc
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model trained on trusted text and apply per-language perplexity thresholds."""
    docs = read_documents(spark, data_dir)
    return classify_by_perplexity(
        docs,
        train_model(
            select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, and return word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        _read_texts(spark, data_dir), get_tokenizer_path(), packed=True, decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: the matched word count and the matched items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in earlier documents, and return the text and the removed spans."""
    return remove_repeats_by_suffixes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "n_removed > 0 AS has_repeat", "spans", "text"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return the record metadata."""
    path = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base checks and the rules learned from the labels."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and return each offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_records(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    records_df = read_token_records(spark, path, packed=True)
    return records_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. URLs that match no rule are allowed."""
    rules_df = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(urls_df, rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))

"""Perplexity-based quality filtering with per-language thresholds, using a model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from vouchline.llm.frames import pack_extra_columns, stage
from vouchline.llm.kneser_ney import LanguageModel
from vouchline.llm.perplexity import score_perplexity
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join, bloom_prefilter
from vouchline.operators.ranking import top_per_group

DEFAULT_KEEP_QUANTILE = 0.9

# Bin log-perplexity in steps of 0.001 to bound the size of each language's histogram. Thresholds are bin edges.
_PERPLEXITY_BIN_EXPR = "bigint(ceil(1000 * ln(perplexity)))"


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_per_language: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``text`` of documents whose labels all have ``quality`` 1 and ``toxic`` 0.

    Documents with a null id or a null label are excluded. If ``max_per_language`` is set, at most that many ids per
    language are sampled by hash. Otherwise all trusted documents are returned.
    """
    docs = pack_extra_columns(docs, doc_id="bigint", lang="string", text="string").drop(
        "extras"
    )
    labels = pack_extra_columns(labels, doc_id="bigint", quality="int", toxic="int")
    trusted_df = aggregate(
        labels, ["doc_id"], is_trusted="every(quality <=> 1 AND toxic <=> 0)"
    ).where("is_trusted")
    if max_per_language is not None:
        candidates_df = (
            docs.selectExpr("doc_id", "nvl(lang, '') AS lang")
            .join(trusted_df, "doc_id", "left_semi")
            .distinct()
        )
        trusted_df = _sample_per_language(stage(candidates_df), max_per_language)
    trusted_ids_df = stage(trusted_df.select("doc_id"))
    return bloom_prefilter(docs, trusted_ids_df, ["doc_id"]).join(
        trusted_ids_df, "doc_id", "left_semi"
    )


def _sample_per_language(candidates_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ids with the smallest hashes per language, prefiltering to rank only about twice the sample size."""
    with_counts_df = salted_lookup_join(
        candidates_df, aggregate(candidates_df, ["lang"], size="count(*)"), "lang"
    )
    prefiltered_df = with_counts_df.where(
        f"(xxhash64(doc_id) / pow(2, 64) + 0.5) * size <= {2 * sample_size + 100}"
    )
    return top_per_group(
        prefiltered_df, ["lang"], [xxhash64("doc_id"), "doc_id"], sample_size, "rank"
    )


def classify_by_perplexity(
    docs: DataFrame, model: LanguageModel, quantile: float = DEFAULT_KEEP_QUANTILE
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` for each row.

    A language's threshold is the ``quantile`` of the perplexities of its documents with words, rounded up by less
    than 0.1% to a bin edge. Documents at or below it are kept, so ties are never split. Null texts and texts without
    words are never kept. For a language missing from the model, perplexity and threshold are null and documents are
    kept. A null language is treated like any other. All other columns are dropped.
    """
    scores_df = score_perplexity(docs, model).selectExpr(
        "*", "nvl(lang, '') AS language", f"{_PERPLEXITY_BIN_EXPR} AS bin"
    )
    histogram_df = aggregate(
        scores_df.where("n_words > 0 AND bin IS NOT NULL"),
        ["language", "bin"],
        size="count(*)",
    )
    language_window = Window.partitionBy("language")
    cumulative_fraction = F.sum("size").over(language_window.orderBy("bin")) / F.sum(
        "size"
    ).over(language_window)
    upper_bins_df = histogram_df.withColumn("share", cumulative_fraction).where(
        col("share") >= quantile
    )
    thresholds_df = aggregate(upper_bins_df, ["language"], top="min(bin)")
    return salted_lookup_join(scores_df, thresholds_df, "language").selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "exp(top / 1000) AS threshold",
        "n_words > 0 AND nvl(bin <= top, true) AS kept",
    )

"""CLI for the corpus queries: ``python -m vouchline.llm QUERY DATA_DIR [--output OUTPUT_DIR]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vouchline.llm import queries
from vouchline.session import build_session
from vouchline.sources.catalog import parquet_path

QUERIES = {
    query.__name__: query
    for query in (
        queries.perplexity_quality,
        queries.quality_rules,
        queries.url_verdicts,
        queries.simhash_components,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_contamination,
        queries.bpe_tokens,
        queries.token_records,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result as Parquet or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="vouchline.llm",
        description="\n".join(
            f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names above"
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents, labels, benchmark and pages as <table>.parquet",
    )
    parser.add_argument(
        "--output",
        metavar="OUTPUT_DIR",
        help="folder in which to write a new <query>.parquet",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(parquet_path(args.output, args.query))


if __name__ == "__main__":
    main()

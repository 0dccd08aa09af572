"""Helpers for building small test corpora. All texts, including the edge cases and malformed ones, are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vouchline.llm.tasks import arrow_schema

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "  Über İstanbul ΣΑΣ\u00a0no-break\u3000wide  e\u0301 🎉 友 ",
    "nul\x00inside \x1c\x85 vertical\x0btab\x0cfeed",
    "it's <|endoftext|> 12.5%, <|ENDOFTEXT|>!!\n\nwe'll\u00a0 see...",
    "x" * 3_000,
]

# Names that collide with the operators' internal or output columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "extras",
    "carried",
    "_0",
    "text_hash",
    "row_key",
    "digest",
    "bundle",
    "shard",
    "position",
    "repeats",
    "size",
    "N_WORDS",
    "spans",
    "kept",
    "fingerprint",
    "token_ids",
    "host",
    "winner",
    "original",
    "a.b c`",
)


def get_tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    pa_schema = arrow_schema(schema)
    pa_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )
    return spark.createDataFrame(pa_table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with that name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_columns_preserved(result_df: DataFrame, replaced: Sequence[str]) -> None:
    """Assert that the conflicting columns are unchanged, except for those ``replaced`` by output columns."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.toArrow().to_pylist()[0]
    assert [name for name in CONFLICTING_COLUMN_NAMES if row.get(name) != name] == list(
        replaced
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return rows for the edge-case texts, plus rows with null ids, duplicate ids and exact duplicates."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        (None, None),
        (None, "no id"),
        (-5, "same id"),
        (-5, "same id, other text"),
        rows[4],
        rows[4],
    ]


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate lowercase words sampled uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "aeiorstnlm")
    return [
        str(rng.randrange(vocab_size)).translate(digits_to_letters) + "n"
        for _ in range(num_words)
    ]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]

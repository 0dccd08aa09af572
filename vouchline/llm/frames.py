"""DataFrame and column helpers shared by the corpus operators."""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
)

from vouchline.functions.literals import quote_identifier
from vouchline.session import temporary_defaults
from vouchline.sources.catalog import parquet_path
from vouchline.sources.folders import get_size_bytes
from vouchline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_SPLIT_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(parquet_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, parquet_path(data_dir, "documents"))
        < num_cores * _SMALL_SPLIT_BYTES
    )
    return docs.repartition(num_cores, "doc_id") if is_small else docs


def pack_extra_columns(frame: DataFrame, **column_types: str) -> DataFrame:
    """Cast the named columns and pack all others into an ``extras`` struct to avoid name collisions."""
    columns_by_name: dict[str, tuple[Column, str]] = {}
    for index, name in enumerate(frame.columns):
        columns_by_name.setdefault(name.lower(), (col(f"_{index}"), name))
    if missing := [name for name in column_types if name not in columns_by_name]:
        raise ValueError(f"The input lacks the columns {missing}")
    extra_columns = [
        column.alias(name)
        for key, (column, name) in columns_by_name.items()
        if key not in column_types
    ]
    return frame.toDF(*(f"_{index}" for index in range(len(frame.columns)))).select(
        *(
            columns_by_name[name][0].cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ),
        (struct(*extra_columns) if extra_columns else lit(False)).alias("extras"),
    )


def pack_document_extras(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc_id``, ``text`` and an ``extras`` struct of the remaining columns."""
    return pack_extra_columns(docs, doc_id="bigint", text="string")


def unpack_extra_columns(frame: DataFrame) -> DataFrame:
    """Reverse :func:`pack_extra_columns`, dropping extras whose names collide with a top-level column."""
    top_level_names = [name for name in frame.columns if name != "extras"]
    extra_names = getattr(frame.schema["extras"].dataType, "names", [])
    return frame.select(
        *top_level_names,
        *(
            col("extras")[name].alias(name)
            for name in extra_names
            if name.lower() not in top_level_names
        ),
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or edit ``text``. Return the input columns, with none overwritten."""
    result = operator(pack_document_extras(docs).withColumnRenamed("extras", "carried"))
    restored = unpack_extra_columns(
        result.selectExpr("doc_id", "text", "carried AS extras")
    )
    names = {name.lower(): name for name in restored.columns}
    return restored.select(
        *(
            quote_identifier(names[key])
            for key in dict.fromkeys(map(str.lower, docs.columns))
        )
    )


def stage(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize an intermediate result in the shared scratch directory, then clean up its shuffle files."""
    with temporary_defaults(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame, compression)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_parts(total: int, part_size: int) -> int:
    """Return the number of parts of at most ``part_size`` needed to cover ``total``, with a minimum of one."""
    return max(math.ceil(total / part_size), 1)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text, or an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]

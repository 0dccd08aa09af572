"""Lossless CSV reading and writing."""

import csv
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    size,
    when,
)

from vouchline.functions.literals import array_literal
from vouchline.functions.text import null_if_missing, parse_integer
from vouchline.sources.csv_records import read_records, split_cells
from vouchline.sources.folders import exists
from vouchline.sources.schemas import ColumnKind, SourceTable

log = logging.getLogger(__name__)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None
) -> None:
    """Write a folder of CSV part files, each with a header, in partition order. Overwrites by default."""
    df.write.option("zlib.compress.level", "BEST_SPEED").csv(
        path,
        mode=mode,
        compression=compression,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, order_column: str | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of part files with identical headers, as string columns named by the header.

    Empty cells become null, short records are padded with nulls, and a quote inside an unquoted cell is a literal
    character. Malformed input that would lose data raises an error with the file and line: extra cells (even empty
    ones), an unclosed quote, or text after a closing quote. If the header lacks ``order_column``, it is added with
    values that increase in file order, with part files sorted by name.
    """
    column_names = _read_header(spark, path)
    # Use a generator (explode) instead of a projection so that downstream filters don't parse the record again.
    records_df = read_records(spark, path).withColumn(
        "cells", explode(array(split_cells(col("record"))))
    )
    error_reason = (
        when(isnull("cells"), "text after a closing quote")
        .when(
            col("is_header") & (col("cells") != array_literal(column_names, "string")),
            "another header",
        )
        .when(size("cells") > len(column_names), "more cells than its header")
    )
    parse_error = raise_error(
        format_string("%s has %s on line %d", "part", error_reason, "line_no")
    )
    data_df = records_df.where(
        when(error_reason.isNull(), ~col("is_header")).otherwise(parse_error)
    )
    columns = [
        expr(f"nullif(get(cells, {index}), '')").alias(name)
        for index, name in enumerate(column_names)
    ]
    if order_column is not None and order_column not in column_names:
        columns.append(col("position").alias(order_column))
    return data_df.select(*columns)


def cast_integer_columns(df: DataFrame, path: str, table: SourceTable) -> DataFrame:
    """Cast the declared integer columns of the export at ``path``. A non-integer value raises an error when read."""
    dtypes = dict(df.dtypes)
    cast_columns = {}
    for name in (
        name
        for name in table.columns_of(ColumnKind.INTEGER)
        if dtypes.get(name) == "string"
    ):
        error_message = concat(
            lit(f"{path} has a cell in its column {name} that is no whole number: "),
            name,
        )
        cast_columns[name] = coalesce(
            parse_integer(name), null_if_missing(name, raise_error(error_message))
        )
    return df.withColumns(cast_columns)


def conform_to_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Select exactly the table's declared columns, matching by name.

    The key column is required. Other missing columns are filled with null.
    """
    if table.key not in df.columns:
        raise ValueError(f"{table.file_name} lacks its key column {table.key}")
    missing_columns = [name for name in table.columns if name not in df.columns]
    if missing_columns:
        log.warning(
            "%s lacks the columns %s; they are read as null",
            table.file_name,
            ", ".join(missing_columns),
        )
    return df.selectExpr(
        *(
            (
                f"cast(null AS {kind.raw_type}) AS {name}"
                if name in missing_columns
                else name
            )
            for name, kind in table.columns.items()
        )
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        raise FileNotFoundError(f"Source file not found: {path}")
    first_block_df = spark.read.text(path, lineSep="\n").where(
        "_metadata.file_block_start = 0"
    )
    header_row = first_block_df.where(~col("value").isin("", "\r")).first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    try:
        column_names = next(csv.reader([header_row.value], strict=True))
    except csv.Error as error:
        raise ValueError(
            f"{path} has a header that is badly quoted, or not on one line"
        ) from error
    if len({name.lower() for name in column_names}) < len(column_names):
        raise ValueError(f"{path} repeats a column name in its header")
    return column_names

"""Parse follow-up extracts: CSV files stored as text in a table, with varying schemas and possibly malformed lines.

Spark's CSV reader assumes a single schema and silently repairs bad quoting. Here every file has its own header,
a record is exactly one line, and malformed lines are kept with a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    regexp_replace,
    size,
    split,
    when,
)

from vouchline.functions.text import null_if_missing
from vouchline.sources.csv_records import QUOTED_CELL, split_cells
from vouchline.sources.schemas import REFERRALS

REJECTION_REASONS = BAD_QUOTING, BAD_CELL_COUNT, MISSING_ID = (
    "bad_quoting",
    "bad_cell_count",
    "missing_id",
)
LINES_PER_BLOCK = 1_000

# In an extract, a cell must either be fully quoted or contain no quotes.
_STRICT_CELL = f'{QUOTED_CELL}|[^",]*+'
_LINE_BREAK = r"\r?\n"


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` array, which is empty if the first line is missing, empty or badly quoted."""
    first_line = regexp_replace(split("content", _LINE_BREAK, 2)[0], r"\A\ufeff", "")
    line = col("first_line")
    header = coalesce(when(line != "", split_cells(line, _STRICT_CELL)), array())
    return (
        files_df.withColumn("first_line", first_line)
        .withColumn("header", header)
        .drop("first_line")
    )


def get_cell_by_header(name: str) -> Column:
    """Return the raw cell of the first column whose header exactly matches ``name``, or null if there is none."""
    return expr(f"get(cells, int(array_position(header, '{name}')) - 1)")


def split_records(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with its ``cells`` and, if rejected, its ``problem``.

    Lines are repartitioned in blocks before parsing, so a very large file is spread across tasks.
    """
    blocks_expr = f"""transform(
        sequence(2, greatest(size(lines), 2), {LINES_PER_BLOCK}),
        start -> struct(start, slice(lines, start, {LINES_PER_BLOCK}) AS block))"""
    lines_df = (
        with_header(files_df)
        .select("file_id", "header", split("content", _LINE_BREAK).alias("lines"))
        .selectExpr("file_id", "header", f"inline({blocks_expr})")
        .repartition("file_id", "start")
        .selectExpr("file_id", "header", "start", "posexplode(block) AS (offset, line)")
        .where("line <> ''")
    )
    # Use a generator (explode) instead of a projection so that downstream filters don't parse the line again.
    cells = explode(array(split_cells(col("line"), _STRICT_CELL))).alias("cells")
    rejection_reason = (
        when(isnull("cells"), BAD_QUOTING)
        .when(size("cells") != size("header"), BAD_CELL_COUNT)
        .when(null_if_missing(get_cell_by_header(REFERRALS.key)).isNull(), MISSING_ID)
    )
    line_no = expr("bigint(start + offset) AS line_no")
    return lines_df.select("file_id", line_no, "line", "header", cells).withColumn(
        "problem", rejection_reason
    )

"""Split CSV files of any size into records in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside quotes. This module instead reads files as lines, block by block. The few lines that can open or close a
quoted cell are aggregated into one summary row per block, and these summaries determine each block's initial quote
state. Only lines that belong to multiline records are then grouped and merged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    format_string,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from vouchline.operators.collapse import aggregate
from vouchline.operators.filters import raise_on_invalid_rows
from vouchline.sources import scratch

# Spark's default codec barely compresses ids and hashes, which make up most of an export.
materialize = partial(scratch.materialize, compression="zstd")

# A cell is either fully quoted, with inner quotes doubled, or does not start with a quote. Possessive quantifiers
# keep matching linear and avoid stack overflows on lines of any length.
_OPEN_CELL = r'"(?:[^"]++|"")*+'
QUOTED_CELL = f'{_OPEN_CELL}"'
_CELL = rf'{QUOTED_CELL}|(?!")[^,]*+'
_ENDS_INSIDE_QUOTES = rf"\A(?:(?>{_CELL}),)*+{_OPEN_CELL}\z"
_COMPLETE_RECORD = rf"\A(?:(?>{_CELL}),)*+(?>{_CELL})\r?\z"

_BLOCK_KEYS = ["part", "block"]
_BLOCK_WINDOW_SPEC = "PARTITION BY part ORDER BY block"
_LINE_NO_EXPR = "counter + line_shift AS line_no"


def split_cells(record: Column, cell_pattern: str = _CELL) -> Column:
    """Split a record into an array of unquoted cells, or return null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        inner = cell.substr(lit(2), length(cell) - 2)
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    is_well_formed = record.rlike(rf"\A(?>{cell_pattern})(?:,(?>{cell_pattern}))*+\z")
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({cell_pattern}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_formed, transform(cells, unquote)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` of a file or folder with its ``part`` file, starting ``line_no`` and ``is_header`` flag.

    A record ends at LF or CRLF outside quotes, and empty lines are skipped. ``position`` increases by part file name,
    then by line. A part file that ends inside quotes raises immediately, reporting the line of the opening quote.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS counter",
        r"value IN ('', '\r') AS is_empty",
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_INSIDE_QUOTES}' AS opens""",
        f"""contains(value, '"') AND '"' || value RLIKE r'{_COMPLETE_RECORD}' AS closes""",
    )
    lines_df = materialize(lines_df)
    blocks_df = _add_block_offsets(lines_df)
    if not lines_df.where("opens").isEmpty():
        records_df = _merge_multiline_records(
            lines_df, materialize(_with_quote_transitions(blocks_df, lines_df))
        )
    else:
        records_df = (
            lines_df.where("NOT is_empty")
            .join(materialize(blocks_df), _BLOCK_KEYS)
            .selectExpr("*", _LINE_NO_EXPR)
        )
    return records_df.selectExpr(
        "part",
        "line_no",
        "line_no = header_line AS is_header",
        "lines_before_part + line_no AS position",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
    )


def _add_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line offsets. The windows are small, as they hold only one row per block."""
    folder_window = (
        "PARTITION BY regexp_replace(part, '[^/]*$', '') ORDER BY part, block"
    )
    blocks_df = aggregate(
        lines_df,
        _BLOCK_KEYS,
        size="count(*)",
        first="min(counter)",
        filled="min(if(is_empty, NULL, counter))",
    )
    return (
        blocks_df.coalesce(1)
        .selectExpr("*", f"sum(size) OVER ({_BLOCK_WINDOW_SPEC}) AS last_line")
        .selectExpr(
            *_BLOCK_KEYS,
            "last_line - size + 1 - first AS line_shift",
            "min(last_line - size + 1 - first + filled) OVER (PARTITION BY part) AS header_line",
            f"sum(size) OVER ({folder_window}) - last_line AS lines_before_part",
        )
    )


def _with_quote_state(df: DataFrame, window_spec: str) -> DataFrame:
    """Add whether each row (a line or a block) starts inside quotes, for both possible initial states.

    ``inside`` assumes the window's first row starts outside quotes, and ``inside_else`` assumes it starts inside.
    A row ``opens`` if it transitions from outside quotes to inside, and ``closes`` if it does the reverse. A row
    with both flags toggles the state, and a row with only one sets it regardless of the previous state.
    """
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        df.selectExpr(
            "*", f"count_if(opens AND closes) {over_preceding} % 2 = 1 AS reversed"
        )
        .selectExpr(
            "*",
            f"last(if(opens = closes, NULL, opens <> reversed), true) {over_preceding} AS known",
        )
        .selectExpr(
            "*",
            "nvl(known, false) <> reversed AS inside",
            "nvl(known, true) <> reversed AS inside_else",
        )
    )


def _with_quote_transitions(blocks_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each block's ``turns`` (lines that change the quote state) and ``turns_before`` (count in prior blocks)."""
    line_states_df = _with_quote_state(
        lines_df.where("opens OR closes"), "PARTITION BY part, block ORDER BY counter"
    )
    transitions_template = (
        "sort_array(collect_list(if(if({}, closes, opens), counter, NULL)))"
    )
    candidates_df = aggregate(
        line_states_df,
        _BLOCK_KEYS,
        if_outside=transitions_template.format("inside"),
        if_inside=transitions_template.format("inside_else"),
    )
    block_summaries_df = blocks_df.join(candidates_df, _BLOCK_KEYS, "left").selectExpr(
        "*",
        "nvl(size(if_outside) % 2 = 1, false) AS opens",
        "nvl(size(if_inside) % 2 = 1, false) AS closes",
    )
    return (
        _with_quote_state(block_summaries_df, _BLOCK_WINDOW_SPEC)
        .selectExpr(
            *blocks_df.columns,
            "nvl(if(inside, if_inside, if_outside), array()) AS turns",
        )
        .selectExpr(
            "*",
            f"sum(size(turns)) OVER ({_BLOCK_WINDOW_SPEC}) - size(turns) AS turns_before",
            "sum(size(turns)) OVER (PARTITION BY part) % 2 = 1 AS is_unclosed",
            "max(try_element_at(turns, -1) + line_shift) OVER (PARTITION BY part) AS last_turn",
        )
    )


def _get_max_transitions(blocks_df: DataFrame) -> int:
    """Return the maximum quote transitions per block. Raises on an unclosed quote, before any lines are merged."""
    summaries_df = blocks_df.selectExpr(
        "is_unclosed", "size(turns) AS turn_count", "part", "last_turn"
    )
    top_block = summaries_df.orderBy(desc("is_unclosed"), desc("turn_count")).first()
    if top_block.is_unclosed:
        raise ValueError(
            f"{top_block.part} has a quote on line {top_block.last_turn} that is never closed"
        )
    return top_block.turn_count


def _with_transition_count(lines_df: DataFrame, max_transitions: int) -> DataFrame:
    """Add ``turn_no``, the number of quote transitions before each line, by binary search in its block's ``turns``.

    The search is unrolled so that it runs in the join's generated code, which reads the array in place. With a
    higher-order function Spark would copy the array once per line, at a cost quadratic in the block size.
    """
    lines_df = lines_df.selectExpr("*", "0 AS passed")
    for bit in reversed(range(max_transitions.bit_length())):
        stride = f"if(get(turns, passed + {2**bit - 1}) < counter, {2**bit}, 0)"
        lines_df = lines_df.withColumn("passed", expr(f"passed + {stride}"))
    return lines_df.selectExpr("*", "explode(array(turns_before + passed)) AS turn_no")


def _merge_multiline_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return one ``line`` per record, aggregating only the lines of multiline records."""
    numbered_df = _with_transition_count(
        lines_df.join(blocks_df, _BLOCK_KEYS).selectExpr("*", _LINE_NO_EXPR),
        _get_max_transitions(blocks_df),
    )
    is_single_line = expr("turn_no % 2 = 0 AND NOT opens")
    # An unclosed quote can also be mispaired with the opening quote of a later cell.
    has_unclosed_quote = expr(
        f"""turn_no % 2 = 1 AND NOT closes AND '"' || line NOT RLIKE r'{_ENDS_INSIDE_QUOTES}'"""
    )
    error_message = format_string(
        "%s has a quote before line %d that is never closed", "part", "line_no"
    )
    merged_df = aggregate(
        raise_on_invalid_rows(
            numbered_df.where(~is_single_line), has_unclosed_quote, error_message
        ),
        [
            "part",
            "header_line",
            "lines_before_part",
            expr("turn_no DIV 2 AS record_no"),
        ],
        line_no="min(line_no)",
        line=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')",
    ).drop("record_no")
    return (
        numbered_df.where(is_single_line & ~col("is_empty"))
        .select(merged_df.columns)
        .union(materialize(merged_df))
    )

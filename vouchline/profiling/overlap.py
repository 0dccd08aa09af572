"""Join key discovery based on value overlap between columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr, get

from vouchline.functions.literals import array_literal
from vouchline.operators.cells import Cells
from vouchline.operators.collapse import aggregate
from vouchline.profiling.inputs import unpivot_text_columns
from vouchline.sources.catalog import DataFolder

_WORD_BITS = 64


def compute_column_overlaps(cells: Cells) -> DataFrame:
    """Compute the exact number of shared distinct values for each ordered pair of overlapping text columns.

    To avoid pairwise joins, each value gets a bitmask of the columns that contain it, and values are counted
    per bitmask. Column pairs are derived from these few bitmasks, so their number depends on the schema.
    """
    max_column_index = len(cells.columns) - 1
    bitmask_exprs = {
        f"word_{word_index}": f"bit_or(if(column_no DIV {_WORD_BITS} = {word_index}, shiftleft(1L, column_no), 0))"
        for word_index in range(max_column_index // _WORD_BITS + 1)
    }
    bitmasks_df = aggregate(
        cells.rows.where("value IS NOT NULL"), ["value"], **bitmask_exprs
    )
    is_bit_set = f"bit_get(array({', '.join(bitmask_exprs)})[int(n DIV {_WORD_BITS})], n % {_WORD_BITS}) = 1"
    column_sets_df = aggregate(
        bitmasks_df, list(bitmask_exprs), size="count(*)"
    ).selectExpr(
        "size", f"filter(sequence(0, {max_column_index}), n -> {is_bit_set}) AS holders"
    )
    # With a plain explode, Spark would infer a filter on ``holders`` and evaluate it for every value.
    exploded_column_index = explode_outer("holders")
    pairs_df = column_sets_df.withColumn("from_no", exploded_column_index).withColumn(
        "to_no", exploded_column_index
    )
    # A column's overlap with itself is its distinct count, so the window max gives its cardinality.
    overlaps_df = aggregate(
        pairs_df, ["from_no", "to_no"], shared_values="sum(size)"
    ).selectExpr(
        "*",
        "max(shared_values) OVER (PARTITION BY from_no) AS from_values",
        "max(shared_values) OVER (PARTITION BY to_no) AS to_values",
    )
    qualified_names = array_literal(
        (f"{column.table}.{column.name}" for column in cells.columns), "string"
    )
    return overlaps_df.where("from_no <> to_no").select(
        get(qualified_names, "from_no").alias("from_column"),
        get(qualified_names, "to_no").alias("to_column"),
        "from_values",
        "to_values",
        "shared_values",
        expr("shared_values / from_values AS containment"),
    )


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source text columns with overlapping values, to confirm documented join keys and discover new ones."""
    return compute_column_overlaps(unpivot_text_columns(DataFolder(spark, data_dir)))

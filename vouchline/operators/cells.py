"""Unpivot tables into one long-format table of cells, so that a single aggregation covers all their columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from vouchline.functions.literals import create_literal_df, quote_identifier
from vouchline.functions.text import format_decimal
from vouchline.functions.times import to_utc_datetime
from vouchline.operators.joins import union_all

ORDERABLE_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DayTimeIntervalType,
    YearMonthIntervalType,
)


@dataclass(frozen=True)
class CellColumn:
    """Metadata for a cell's source column."""

    table: str
    name: str
    data_type: DataType

    @property
    def slot_type(self) -> DataType:
        """The type used to compare the column's values. Maps and other nested types are compared as strings."""
        return (
            self.data_type
            if isinstance(self.data_type, ORDERABLE_TYPES)
            else StringType()
        )

    @property
    def value(self) -> str:
        """The SQL expression for the column's value as :attr:`slot_type`. NaN is treated as null."""
        name = quote_identifier(self.name)
        if isinstance(self.data_type, (FloatType, DoubleType)):
            return f"if(isnan({name}), NULL, {name})"
        return name if self.data_type == self.slot_type else f"cast({name} AS string)"


@dataclass(frozen=True)
class Cells:
    """One row per cell: ``column_no`` indexes ``columns``, and the value is stored in the slot column for its type.

    Typed slots keep numbers and timestamps comparable and compact to shuffle. A null cell is null in every slot.
    """

    rows: DataFrame
    columns: Sequence[CellColumn]
    slots: Mapping[str, DataType]

    @property
    def is_null(self) -> str:
        """A SQL predicate that is true when the cell is null."""
        return "(" + " AND ".join(f"{slot} IS NULL" for slot in self.slots) + ")"

    def text(self, template: str = "{}") -> Column:
        """Return the cell's value as a string. A SQL template such as ``min({})`` is applied before the cast."""
        return coalesce(
            *(
                _cast_to_string(expr(template.format(slot)), type_)
                for slot, type_ in self.slots.items()
            )
        )

    def names(self) -> DataFrame:
        """Return the index, table, name and type of every source column, including those with no cells."""
        rows = [
            (index, c.table, c.name, c.data_type.simpleString())
            for index, c in enumerate(self.columns)
        ]
        schema = (
            "column_no int, table_name string, column_name string, data_type string"
        )
        return create_literal_df(self.rows.sparkSession, rows, schema)

    def value_counts(self, *extra_aggs: Column) -> DataFrame:
        """Return the ``row_count`` of each distinct value per column, including null."""
        return self.rows.groupBy("column_no", *self.slots).agg(
            count("*").alias("row_count"), *extra_aggs
        )


def unpivot_to_cells(
    tables: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> Cells:
    """Unpivot the named tables with one scan each. The ``keep`` columns are not unpivoted but repeated on every row.

    The slot column for strings is named ``value``.
    """
    columns = [
        CellColumn(table, field.name, field.dataType)
        for table, df in tables.items()
        for field in df.schema
        if field.name not in keep
    ]
    slot_types = dict.fromkeys(column.slot_type for column in columns)
    slots = {
        "value" if t == StringType() else f"value_{index}": t
        for index, t in enumerate(slot_types)
    }

    def build_cell_sql(column_no: int, column: CellColumn) -> str:
        slot_exprs = (
            (
                column.value
                if type_ == column.slot_type
                else f"cast(NULL AS {type_.simpleString()})"
            )
            for type_ in slots.values()
        )
        return ", ".join([str(column_no), *slot_exprs])

    def unpivot(table: str) -> DataFrame:
        cell_exprs = [
            build_cell_sql(column_no, column)
            for column_no, column in enumerate(columns)
            if column.table == table
        ]
        stack_expr = f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (column_no, {', '.join(slots)})"
        return tables[table].selectExpr(stack_expr, *keep)

    return Cells(
        union_all(map(unpivot, dict.fromkeys(column.table for column in columns))),
        columns,
        slots,
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return to_utc_datetime(value).cast("string")
    if isinstance(data_type, DoubleType):
        return format_decimal(value)
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    return F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")

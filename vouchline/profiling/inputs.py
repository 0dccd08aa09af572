"""Profiler inputs: source tables with missing-value tokens converted to null and no other cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vouchline.operators.cells import Cells, unpivot_to_cells
from vouchline.sources.catalog import Tables, normalise_nulls
from vouchline.sources.schemas import (
    GROWING_TABLES,
    ROW_POSITION,
    ColumnKind,
    SourceTable,
)


def select_source_data(
    tables: Tables, sources: Sequence[SourceTable] = GROWING_TABLES
) -> dict[str, DataFrame]:
    """Return the source DataFrames keyed by table name, dropping ``row_pos`` because it is export metadata."""
    return {
        table.name: normalise_nulls(tables[table]).drop(ROW_POSITION)
        for table in sources
    }


def unpivot_text_columns(tables: Tables) -> Cells:
    """Unpivot the text columns of ``GROWING_TABLES`` to one row per cell."""
    return unpivot_to_cells(
        {
            table.name: normalise_nulls(tables[table]).drop(
                *table.columns_of(ColumnKind.INTEGER)
            )
            for table in GROWING_TABLES
        }
    )

"""Column expressions for the variable-length ``cells`` array of a spreadsheet row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    get,
    lit,
    size,
    transform,
    when,
)

from loanloom.functions.reuse import cache_column_builder
from loanloom.functions.text import null_to_empty, strip


@cache_column_builder
def raw_cell(index: int) -> Column:
    """Return the raw cell value at zero-based ``index``, or '' if it is out of range."""
    return null_to_empty(get("cells", index))


@cache_column_builder
def trimmed_cell(index: int) -> Column:
    """Return the cell at ``index`` without leading or trailing whitespace."""
    return strip(raw_cell(index))


def resize_row(width: int, overrides: Mapping[int, str] | None = None) -> Column:
    """Pad the row with '' or truncate it to ``width`` cells, applying ``overrides`` by index."""
    overrides = overrides or {}
    return array(
        *(lit(overrides[i]) if i in overrides else raw_cell(i) for i in range(width))
    )


def overwrite_cells(overrides: Mapping[int, str]) -> Column:
    """Overwrite the cells at the given indices, padding the row if needed but never truncating."""
    width = max(overrides) + 1
    return concat(
        resize_row(width, overrides), F.slice("cells", width + 1, size("cells"))
    )


def drop_trailing_blanks() -> Column:
    """Truncate the row after its last non-empty cell."""
    non_empty_positions = transform(
        "cells", lambda text, index: when(text != "", index + 1)
    )
    return F.slice("cells", 1, coalesce(array_max(non_empty_positions), lit(0)))

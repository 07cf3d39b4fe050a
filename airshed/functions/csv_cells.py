"""Parse CSV lines into arrays of cells, for inputs whose schema varies between files.

``from_csv`` requires one schema for all rows and pads short lines, so it can neither handle
per-file headers nor report how many cells a line has.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from airshed.functions.text import PADDING

_PADDING_PATTERN = f"[{PADDING}]*+"
_QUOTED_CELL_PATTERN = rf'{_PADDING_PATTERN}"((?:[^"]++|"")*+)"{_PADDING_PATTERN}'
_BYTE_ORDER_MARK = "\ufeff"


def split_cells(line: Column) -> Column:
    """Split a line into cells, keeping quotes to avoid the cost of unquoting unused cells."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def cell_at(cells: Column, index: Column | int) -> Column:
    """Return the unquoted :func:`split_cells` cell at a 0-based index, or null if out of range."""
    return _unquote(get(cells, index))


def header_cells(line: Column) -> Column:
    """Parse column names from a header line. An empty line yields an empty array."""
    header = regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")
    column_names = transform(split_cells(header), _unquote)
    return when(header != "", column_names).otherwise(array().cast("array<string>"))


def all_cells_blank(line: Column) -> Column:
    """Check whether a line contains only commas, whitespace and quoted whitespace."""
    blank_cell_pattern = (
        f'{_PADDING_PATTERN}(?:"{_PADDING_PATTERN}"{_PADDING_PATTERN})?+'
    )
    return line.rlike(rf"\A{blank_cell_pattern}(?:,{blank_cell_pattern})*+\z")


def _unquote(cell: Column) -> Column:
    anchored_pattern = rf"\A{_QUOTED_CELL_PATTERN}\z"
    unquoted = replace(regexp_extract(cell, anchored_pattern, 1), lit('""'), lit('"'))
    return when(cell.contains('"') & cell.rlike(anchored_pattern), unquoted).otherwise(
        cell
    )

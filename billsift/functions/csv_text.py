"""Line-level CSV parsing for files whose schema is known only from their own header row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a quoted value up to, but excluding, the closing quote. Backslash-escaped and doubled
# quotes do not close the value. Possessive quantifiers prevent a stack overflow on long values.
_OPEN_QUOTE_PATTERN = r'"(?:[^"\\]++|\\"?|"")*+'
_CELL_PATTERN = rf",({_OPEN_QUOTE_PATTERN}|[^,]*+)[^,]*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of raw cells, to be decoded with ``cell_value``.

    An unclosed quote extends to the end of the line. Lines without quotes use a faster plain split.
    """
    quote_aware_cells = regexp_extract_all(
        concat(lit(","), line), lit(_CELL_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def cell_value(cell: Column) -> Column:
    """Unquote a cell from ``split_cells``, returning null if it is empty."""
    unquoted = replace(substr(cell, lit(2)), lit('\\"'), lit('"'))
    return (
        when(cell.isin("", '"'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted value."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM) from the line."""
    return regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")

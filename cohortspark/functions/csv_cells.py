"""Expressions for splitting raw CSV records into cells and resolving them against a log header.

Logs have ragged rows and per-file headers, so each record is parsed into a variable-length array.
A fixed schema would drop the cells beyond the last header column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.columns import as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Lowercase event column names used by the source platforms.
EVENT_COLUMN_NAMES = ("#event_name", "$part_event", "event_name", "a_typ")
# Zero-based fallback position of the event column when the header has none of those names.
DEFAULT_EVENT_POSITION = 1
UNKNOWN_EVENT = "Unknown"
EXTRA_COLUMN_PREFIX = "Column_"

# An escaped quote ("") matches as two adjacent quoted segments. The quantifier is possessive, so
# matching runs in linear time and does not grow the stack on very long cells.
_CELL_PATTERN = r',((?:"[^"]*"?)*+[^,]*)'
# With the same cell syntax: a record up to an unquoted newline, and one with an unclosed quote.
_RECORD_PATTERN = r'\G(?!\z)((?:"[^"]*+"?)*+[^,\n]*+(?:,(?:"[^"]*+"?)*+[^,\n]*+)*+)\n?'
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'


def _unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner_text = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return (
        F.when(~cell.startswith('"'), cell).when(
            cell.endswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
        )
        # Malformed cells may have text after the closing quote, or no closing quote at all.
        .otherwise(F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1"))
    )


def _extract_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL_PATTERN), 1)


def _strip_bom_and_trailing_newline(text: Column | str) -> Column:
    return F.regexp_replace(as_column(text), rf"\A{BYTE_ORDER_MARK}|\n\z", "")


def split_file(text: Column | str) -> Column:
    """Split the contents of a CSV file into raw records, starting with the header."""
    return F.regexp_extract_all(
        _strip_bom_and_trailing_newline(text), F.lit(_RECORD_PATTERN), 1
    )


def extract_header(text: Column | str) -> Column:
    """Extract the raw header from a CSV file's contents without parsing the remaining records."""
    return F.regexp_extract(_strip_bom_and_trailing_newline(text), _RECORD_PATTERN, 1)


def ends_in_quotes(record: Column | str) -> Column:
    """Check whether a record ends inside a quoted cell."""
    return as_column(record).rlike(_UNCLOSED_QUOTE_PATTERN)


def split_record(record: Column | str) -> Column:
    """Split a CSV record into unquoted, untrimmed cells. Backslashes are treated as literals."""
    record = as_column(record)
    unquoted_cells = F.transform(_extract_raw_cells(record), _unquote)
    return F.when(record.contains('"'), unquoted_cells).otherwise(F.split(record, ","))


def split_with_nulls(record: Column | str) -> Column:
    """Like ``split_record``, but an empty cell is null unless it is quoted."""
    record = as_column(record)
    cells = F.when(record.contains('"'), _extract_raw_cells(record)).otherwise(
        F.split(record, ",")
    )
    return F.transform(cells, lambda cell: F.when(cell != "", _unquote(cell)))


def count_cells(record: Column | str) -> Column:
    """Count the cells in a CSV record; an empty line has none."""
    record = as_column(record)
    return F.when(record == "", 0).otherwise(F.size(_extract_raw_cells(record)))


def strip_bom(line: Column | str) -> Column:
    """Strip the byte order mark from a file's first record."""
    return F.regexp_replace(as_column(line), rf"\A{BYTE_ORDER_MARK}", "")


def find_event_positions(header: Column | str) -> Column:
    """Return the positions of the candidate event name columns, in header order."""
    matches = F.array_compact(
        F.transform(
            as_column(header),
            lambda name, i: F.when(F.lower(name).isin(*EVENT_COLUMN_NAMES), i),
        )
    )
    return F.when(F.size(matches) > 0, matches).otherwise(
        F.array(F.lit(DEFAULT_EVENT_POSITION))
    )


def event_name(cells: Column | str, positions: Column | str) -> Column:
    """Return a record's first non-blank event cell, untrimmed, or ``UNKNOWN_EVENT``."""

    def get_non_blank_cell(position: Column) -> Column:
        cell = F.get(as_column(cells), position)
        return F.when(cell.rlike(r"(?U)\S"), cell)

    # Fast path: the first event cell is almost always set, and checking it alone is much cheaper.
    non_blank_cells = F.array_compact(
        F.transform(as_column(positions), get_non_blank_cell)
    )
    first_cell = get_non_blank_cell(F.get(as_column(positions), 0))
    return F.coalesce(first_cell, F.get(non_blank_cells, 0), F.lit(UNKNOWN_EVENT))


def column_name(header: Column | str, position: Column | str) -> Column:
    """Return the header name at ``position``, or a numbered fallback if it is out of range."""
    position = as_column(position)
    fallback_name = F.concat(F.lit(EXTRA_COLUMN_PREFIX), position.cast("string"))
    return F.coalesce(F.get(as_column(header), position), fallback_name)

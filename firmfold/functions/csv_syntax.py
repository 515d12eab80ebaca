"""Column expressions for strict CSV parsing and validation.

Spark's CSV reader silently repairs malformed quoting, which shifts cells. These expressions detect
malformed records so they can be quarantined. All quantifiers are possessive, so the patterns
never backtrack and can handle cells of any length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

from firmfold.functions.text import Text, as_column, filled

# Patterns for a (literal, escaped) character inside a quoted cell, keyed by escape character.
# Extracts escape with a backslash; RFC 4180 escapes quotes by doubling them.
_QUOTED_PARTS = {"\\": (r'[^"\\]', r"\\."), '"': ('[^"]', '""')}


def strip_carriage_return(line: Text) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(line: Text) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def has_malformed_quotes(line: Text, delimiter: str, escape: str = "\\") -> Column:
    """Check whether a record has a quoted cell that is unclosed or followed by extra text."""
    line = as_column(line)
    cell = _cell_pattern(delimiter, escape)
    return line.contains('"') & ~line.rlike(
        rf"(?s)\A{cell}(?:{re.escape(delimiter)}{cell})*+\z"
    )


def split_cells(line: Text, delimiter: str, escape: str = "\\") -> Column:
    """Split a record into raw cells, stopping at the first malformed one; see `unquote_cell`."""
    line = as_column(line)
    separator = re.escape(delimiter)
    pattern = lit(rf"(?s)\G({_cell_pattern(delimiter, escape)}){separator}")
    quote_aware_split = regexp_extract_all(concat(line, lit(delimiter)), pattern, 1)
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, separator))


def is_partially_parsed(cells: Column | str, line: Text, delimiter: str) -> Column:
    """Like `has_malformed_quotes`, but reuse `split_cells` output to avoid a second regex match."""
    line = as_column(line)
    return line.contains('"') & (concat_ws(delimiter, cells) != line)


def unquote_cell(cell: Column, escape: str = "\\") -> Column:
    """Unquote and unescape a cell. Return null for an empty cell, quoted or not."""
    content = substring(cell, 2, length(cell) - 2)
    if escape == '"':
        unescaped = replace(content, lit('""'), lit('"'))
    else:
        unescaped = regexp_replace(content, r'\\(["\\])', "$1")
    return when(~cell.startswith('"'), filled(cell)).when(cell != '""', unescaped)


def parse_line(line: Text, delimiter: str) -> Column:
    """Parse a well-formed extract line into an array of unquoted values."""
    return transform(split_cells(line, delimiter), lambda cell: unquote_cell(cell))


def count_cells(line: Text, delimiter: str) -> Column:
    """Count the cells in a well-formed extract line."""
    return size(split_cells(line, delimiter))


def is_valid_rfc4180(text: Text, delimiter: str) -> Column:
    """Check whether an entire file follows the RFC 4180 quoting rules."""
    record_pattern = _rfc4180_record_pattern(delimiter)
    return as_column(text).rlike(rf"\A{record_pattern}(?:\r?\n{record_pattern})*+\z")


def split_rfc4180_records(text: Text, delimiter: str) -> Column:
    """Split a well-formed RFC 4180 file into records, skipping empty lines."""
    pattern = lit(rf"({_rfc4180_record_pattern(delimiter)})(?:\r?\n|\z)")
    return array_remove(regexp_extract_all(text, pattern, 1), "")


def multiline_record_patterns(delimiter: str, escape: str) -> tuple[str, str, str]:
    """Build byte-level RE2 patterns for the first, middle and last lines of a multiline record."""
    if not delimiter.isascii():
        raise ValueError("Cells with line breaks need an ASCII delimiter.")
    content = "(?:{}|{})*".format(*_quoted_parts(escape))
    separator = rf"\x{ord(delimiter):02x}"
    cell = f'(?:"{content}"|[^"{separator}][^{separator}]*|)'
    unclosed = rf"{content}\\?"
    closing = f'{content}"(?:{separator}{cell})*'
    return (
        rf'(?s)\A(?:{cell}{separator})*"{unclosed}\z',
        rf'(?s)\A(?:{closing}{separator}")?{unclosed}\z',
        rf"(?s)\A{closing}\r?\z",
    )


def _quoted_parts(escape: str) -> tuple[str, str]:
    if escape not in _QUOTED_PARTS:
        raise ValueError(
            f"The escape character must be a quote or a backslash, not {escape!r}."
        )
    return _QUOTED_PARTS[escape]


def _quoted_cell_pattern(escape: str) -> str:
    return '"(?:{}++|{})*+"'.format(*_quoted_parts(escape))


def _cell_pattern(delimiter: str, escape: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\\':
        raise ValueError(f"Not a usable delimiter: {delimiter!r}")
    return f'(?>{_quoted_cell_pattern(escape)}|(?!")[^{re.escape(delimiter)}]*+)'


def _rfc4180_record_pattern(delimiter: str) -> str:
    separator = re.escape(delimiter)
    quoted = _quoted_cell_pattern('"')
    cell = rf'(?>{quoted}|(?!")(?:[^{separator}\r\n]++|\r(?!\n))*+)'
    return f"{cell}(?:{separator}{cell})*+"

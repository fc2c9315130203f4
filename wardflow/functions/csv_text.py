"""Column expressions for parsing raw CSV text.

Spark's CSV reader aligns all files to one header by position, provides no line numbers and silently
repairs malformed quoting. Use these functions instead when a load must report errors by file and line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_BYTE_ORDER_MARK = "\\A\ufeff"
# Matches a comma followed by a fully quoted or quote-free field. Possessive quantifiers prevent backtracking.
_NEXT_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def get_line(text: Column, line_number: int) -> Column:
    """Return the line at the 1-based ``line_number``, or null if it is out of range."""
    return F.get(lines(F.substring_index(text, "\n", line_number + 1)), line_number - 1)


def fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if the quoting is malformed."""
    prefixed = F.concat(F.lit(","), line)
    # A line never contains a line feed, so it is a safe temporary field delimiter.
    delimited = F.regexp_replace(prefixed, _NEXT_FIELD_PATTERN, "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    is_well_formed = prefixed.rlike(rf"\A(?:{_NEXT_FIELD_PATTERN})++\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.split(unquoted, "\n")
    )


def header_line(text: Column) -> Column:
    """Return a file's first line, without a byte order mark."""
    return F.regexp_replace(get_line(text, 1), _BYTE_ORDER_MARK, "")


def normalize_text(text: Column) -> Column:
    """Strip the byte order mark and trailing newlines and convert CRLF to LF, as re-saving a file can change these."""
    without_bom = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return F.rtrim(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), F.lit("\n"))

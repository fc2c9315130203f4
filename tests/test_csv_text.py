"""Test CSV parsing against Python's ``csv.reader``."""

import csv
import re
from itertools import product

from tests.support import evaluate_column_function
from wardflow.functions import csv_text
from wardflow.functions.text import ascii_lower


def _parse_csv_line(line: str) -> list[str] | None:
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    if not re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
        return None
    return next(csv.reader([line])) or [""]


def test_fields_match_python_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"', repeat=length)
    ]
    assert evaluate_column_function(spark, csv_text.fields, lines) == list(
        map(_parse_csv_line, lines)
    )


def test_long_line_is_parsed_without_truncation(spark):
    line = ",".join(['"a ""b"", c"'] * 50_000)
    assert evaluate_column_function(spark, csv_text.fields, [line]) == [
        ['a "b", c'] * 50_000
    ]


def test_only_lf_and_crlf_are_line_terminators(spark):
    text = "a\r\nb\n\nc\rd\u2028e\r\r\nf\r"
    assert evaluate_column_function(spark, csv_text.lines, [text]) == [
        ["a", "b", "", "c\rd\u2028e\r", "f\r"]
    ]


def test_get_line_returns_line_by_number(spark):
    texts = ["a\r\nb\r\nc\r\nd", "a\nb", "a\n", "a", ""]
    assert evaluate_column_function(
        spark, lambda text: csv_text.get_line(text, 2), texts
    ) == ["b", "b", "", None, None]


def test_only_leading_byte_order_mark_is_stripped(spark):
    texts = ["\ufeffa\r\nb", "\ufeff\ufeffa", "a\ufeff"]
    assert evaluate_column_function(spark, csv_text.header_line, texts) == [
        "a",
        "\ufeffa",
        "a\ufeff",
    ]


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate_column_function(
        spark, ascii_lower, ["A&E", "ÉCOLE", "\u212aM", None]
    ) == ["a&e", "École", "\u212am", None]

"""Parse landed files into records using each file's own header.

Each file is one row of ``landed_files``, which holds both its header and its lines. Files with different
layouts can therefore be parsed in one pass, with no shuffle and no predefined list of layouts.

Fields are aligned, validated and cast as arrays rather than column by column. This keeps Spark's generated
code small enough for the JVM to compile, which makes it several times faster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import csv_text
from wardflow.functions.expressions import with_pushdown_barrier
from wardflow.functions.text import ascii_lower
from wardflow.schema import RAW_HEADERS, RAW_MEASURES, TEXT_HEADERS

REJECT_REASONS = ("bad_header", "bad_fields", "bad_number")

_REQUIRED_COLUMNS = ("period_label", "org_code")
_WHOLE_NUMBERS_PATTERN = rf"\A(?:{csv_text.INTEGER_PATTERN}(?:\n|\z))*+\z"


def is_csv_file() -> Column:
    """Match file names ending in lowercase ``.csv``, to exclude backups and notes in the same folder."""
    return F.col("file_name").endswith(".csv")


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``: the lowercase column names from each file's first line, or null if its quoting is malformed."""
    return (
        files.withColumn(
            "header", with_pushdown_barrier(csv_text.header_line(F.col("csv_text")))
        )
        .withColumn("header", with_pushdown_barrier(ascii_lower("header")))
        .withColumn("header", with_pushdown_barrier(csv_text.fields(F.col("header"))))
    )


def header_positions(column_names: Sequence[str]) -> Column:
    """Return the first zero-based index in ``header`` of each lowercase column name, or -1 if it is missing."""
    names_array = F.split(F.lit("\n".join(column_names)), "\n")
    return F.transform(
        names_array, lambda name: F.array_position("header", name).cast("int") - 1
    )


def fields_at(positions_column: str) -> Column:
    """Select ``fields`` at the indices in ``positions_column``, with null for missing columns and empty fields."""
    return F.expr(
        f"transform({positions_column}, position -> nullif(get(fields, position), ''))"
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode files into rows of ``line_no``, ``line`` and ``fields``, including header and empty lines."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    lines = files.select(
        *passthrough_columns,
        F.posexplode(csv_text.lines(F.col("csv_text"))).alias("index", "line"),
    )
    fields = with_pushdown_barrier(csv_text.fields(F.col("line")))
    return lines.select(
        *passthrough_columns,
        F.expr("bigint(index + 1) AS line_no"),
        "line",
        fields.alias("fields"),
    )


def is_record() -> Column:
    return F.expr("line_no > 1 AND line != ''")


def validate_lines(files: DataFrame) -> DataFrame:
    """Apply ``split_lines`` and add each line's rejection ``reason``, which is null if it passes validation.

    ``texts`` and ``counts`` hold the line's fields in the raw table's column order.
    """
    headers = {name: header.lower() for name, header in RAW_HEADERS.items()}
    required_positions = header_positions([headers[name] for name in _REQUIRED_COLUMNS])
    layouts = with_header(files).select(
        *files.columns,
        F.when(F.array_min(required_positions) >= 0, F.array_size("header")).alias(
            "width"
        ),
        header_positions([headers[name] for name in TEXT_HEADERS]).alias(
            "text_positions"
        ),
        header_positions([headers[name] for name in RAW_MEASURES]).alias(
            "count_positions"
        ),
    )
    aligned_lines = split_lines(layouts).withColumns(
        {
            "field_count": F.array_size("fields"),
            "texts": fields_at("text_positions"),
            "counts": fields_at("count_positions"),
        }
    )
    reason = (
        F.when(F.expr("width IS NULL"), "bad_header")
        .when(F.expr("field_count IS DISTINCT FROM width"), "bad_fields")
        .when(~F.array_join("counts", "\n").rlike(_WHOLE_NUMBERS_PATTERN), "bad_number")
    )
    return aligned_lines.withColumn("reason", with_pushdown_barrier(reason))


def parse_records(files: DataFrame) -> DataFrame:
    """Parse the CSV files into one row per record.

    Accepted records have the raw columns and a null ``reason``. Rejected records have a ``reason``
    and the original ``line`` instead, so one pass produces both the raw and quarantine tables.
    """
    lineage_columns = ["file_id", "line_no", "feed_id", "file_name", "landed_at"]
    return (
        validate_lines(files.where(is_csv_file()))
        .where(is_record())
        .selectExpr(
            *lineage_columns,
            "if(reason IS NULL, texts, NULL) AS texts",
            "if(reason IS NULL, CAST(counts AS array<bigint>), NULL) AS counts",
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
        )
        .selectExpr(
            *lineage_columns,
            *(
                f"get(texts, {index}) AS {name}"
                for index, name in enumerate(TEXT_HEADERS)
            ),
            *(
                f"get(counts, {index}) AS {name}"
                for index, name in enumerate(RAW_MEASURES)
            ),
            "reason",
            "line",
        )
    )

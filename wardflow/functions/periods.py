"""Column expressions for months and fiscal years, all independent of the session time zone.

A period label looks like ``EDRet-APRIL-2024``: any prefix, a case-insensitive full English month name and a
four-digit year, joined by hyphens. A fiscal year starts in April and is identified by its starting year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "january february march april may june july august september october november december".split()
_PERIOD_LABEL_PATTERN = rf"(?i)\A[^-]*+-(?:{'|'.join(_MONTHS)})-[1-9][0-9]{{3}}"


def is_period_label(label: Column, *, allow_suffix: bool = True) -> Column:
    """Check whether ``label`` is a valid period label. A suffix is anything after a third hyphen, such as ``-R``."""
    return label.rlike(_PERIOD_LABEL_PATTERN + (r"(?:-|\z)" if allow_suffix else r"\z"))


def parse_period_label(label: Column) -> Column:
    """Parse ``label`` into the first day of its month. The label must be null or pass ``is_period_label``."""
    month_and_year = F.substring_index(F.substring_index(label, "-", 3), "-", -2)
    abbreviations = F.lit(",".join(month[:3] for month in _MONTHS))
    month = F.find_in_set(F.lower(F.substring(month_and_year, 1, 3)), abbreviations)
    year = F.substring(month_and_year, -4, 4).try_cast("int")
    # Spark may evaluate this before the filter that validates the label, so it must not raise on invalid input.
    return F.make_date(year, F.greatest(month, F.lit(1)), F.lit(1))


def fiscal_year(date_col: str = "period_date") -> Column:
    return F.expr(f"year({date_col}) - int(month({date_col}) < 4)")


def fiscal_year_label(year_col: str = "fiscal_year") -> Column:
    """Format a fiscal year as a label such as ``2026-27``."""
    return F.expr(f"format_string('%d-%02d', {year_col}, ({year_col} + 1) % 100)")


def month_number(date_col: str = "period_date") -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_start(month_expr: str) -> Column:
    """Return the first day of the month whose ``month_number`` is given by the SQL expression ``month_expr``."""
    return F.expr(
        f"make_date(int(({month_expr}) div 12), int(({month_expr}) % 12) + 1, 1)"
    )


def utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )

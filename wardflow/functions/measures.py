"""Arithmetic on patient counts. Arguments are column names or SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(measures: Iterable[str]) -> Column:
    """Return the row-wise sum of ``measures``, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({measure}, 0)" for measure in measures))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({measure}) AS {measure}") for measure in measures]


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` without rounding or clamping, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide(100d * ({numerator}), {denominator})")


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        f"double(get({values}, int((size({values}) - {offset}) div 2)))"
        for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")

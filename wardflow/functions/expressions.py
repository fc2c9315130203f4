"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that it blocks predicate pushdown.

    A pushed-down filter duplicates every expression it references, but generator output is never inlined.
    """
    return F.explode(F.array(value))

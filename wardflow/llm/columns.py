"""Built-in expressions that several operators share."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that looks random but follows from ``keys``, so a task that is run again draws the same."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """An array literal. As JSON it reaches the JVM in one call, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def find_range_index(
    value: Column, splitters: Sequence[Any], element_type: str
) -> Column:
    """How many of the ascending ``splitters`` are at most ``value``, by binary search; 0 for null."""
    table = array_literal(splitters, element_type)
    steps = array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: found
        + F.when(F.get(table, found + step - 1) <= value, step).otherwise(0),
    )


def pack_rows(rows: DataFrame, **working: Column) -> DataFrame:
    """Each row as the struct ``row``, beside ``working`` columns, whose names then can't clash with the caller's."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working.items()),
    )


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """The columns that ``pack`` was given, followed by ``results``, which replace columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    carried = (F.col("row")[name].alias(name) for name in names)
    return packed.select(
        *carried, *(column.alias(name) for name, column in results.items())
    )

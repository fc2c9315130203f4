"""Helpers for building small inputs and comparing results. All providers, values and URLs in the tests are synthetic."""

import calendar
import csv
import io
import math
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardflow import Warehouse
from wardflow.operators.joins import BROADCAST_LIMIT_KEY
from wardflow.plans.model.marts import MARTS
from wardflow.schema import MEASURES, RAW_HEADERS, TEXT_HEADERS
from wardflow.sources.tables import SCHEMAS
from wardflow.sql_specs import build_spec_query

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(1)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after April 2020."""
    return date(2020 + (offset + 3) // 12, (offset + 3) % 12 + 1, 1)


def label(period_date: date) -> str:
    return f"EDRet-{calendar.month_name[period_date.month].upper()}-{period_date.year}"


def make_return(
    org_code, period, attendances=100, admissions=10, landed="2025-06-15", **overrides
) -> dict:
    """Build a raw row. ``period`` is a month offset, a period label or ``None``; other measures default to 0."""
    return {
        "row_id": next(_id_counter),
        "feed_id": 1,
        "release_id": 1,
        "landed_at": parse_utc_timestamp(landed),
        "period_label": label(month(period)) if isinstance(period, int) else period,
        "org_code": org_code,
        "parent_org": "NORTH ",
        "org_name": f"{org_code} TRUST",
        **dict.fromkeys(MEASURES, 0),
        "ae_attendances_type_1": attendances,
        "emergency_admissions_type_1": admissions,
        **overrides,
    }


def make_csv(columns: list[str], *returns: dict) -> str:
    """Serialize ``returns`` to CSV text with the given raw columns."""
    buffer = io.StringIO()
    lines = [
        [RAW_HEADERS[name] for name in columns],
        *([row.get(name) for name in columns] for row in returns),
    ]
    csv.writer(buffer, lineterminator="\n").writerows(lines)
    return buffer.getvalue()


def make_monthly_csv(*returns: dict) -> str:
    """Serialize ``returns`` to CSV text using the current schema."""
    return make_csv([*TEXT_HEADERS, *MEASURES], *returns)


def make_file(
    csv_text: str, file_name: str | None = None, landed="2025-06-15", feed_id=1
) -> dict:
    file_id = next(_id_counter)
    return {
        "file_id": file_id,
        "feed_id": feed_id,
        "file_name": file_name or f"file-{file_id}.csv",
        "landed_at": parse_utc_timestamp(landed),
        "csv_text": csv_text,
    }


def make_feed(feed_id: int, **overrides) -> dict:
    feed = {
        "feed_id": feed_id,
        "folder": f"feed_{feed_id}",
        "index_url": "https://stats.example/ae/",
    }
    return feed | {"all_years": False} | overrides


def make_year_link(year: int) -> str:
    return f"ae-attendances-and-emergency-admissions-{year}-{(year + 1) % 100:02}/"


def make_capture(url: str, body: str | None, fetched="2026-01-01", **overrides) -> dict:
    """Build a row for ``site_pages`` or ``site_files``."""
    capture = {
        "capture_id": next(_id_counter),
        "feed_id": 1,
        "url": url,
        "fetched_at": parse_utc_timestamp(fetched),
        "http_status": 200,
    }
    return capture | {"html": body, "csv_text": body} | overrides


def add_rows(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Append one Parquet file to each of the named input tables."""
    for name, rows in tables.items():
        fields = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema)
        )
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_spec(data_dir: str, spec: str) -> pa.Table:
    return run_sql(data_dir, build_spec_query(spec))


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and floating-point columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    if _sort_table(actual).equals(_sort_table(expected).cast(actual.schema)):
        return
    for left, right in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def assert_marts_match(warehouse: Warehouse, data_dir: str) -> None:
    """Assert that the stored marts match a full build from ``data_dir``."""
    for mart, spec in zip(
        MARTS,
        ["provider_dimension", "admissions_fact", "attendances_fact"],
        strict=True,
    ):
        assert_same_rows(warehouse.read(mart), run_spec(data_dir, spec))


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: list[str | None]
) -> list:
    """Apply a column function to each of ``texts`` and return the results in input order."""
    df = spark.createDataFrame(
        pa.table({"number": range(len(texts)), "text": texts})
    ).repartition(2)
    return (
        df.withColumn("value", column_fn(df.text))
        .toArrow()
        .sort_by("number")["value"]
        .to_pylist()
    )


def _sort_table(table: pa.Table) -> pa.Table:
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_nested(field.type)
        ]
    )


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        if both_floats
        else left == right
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

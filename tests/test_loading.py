"""Tests for loading folders of CSV files. The files are synthetic, and some lines are deliberately malformed."""

import pytest

from tests.support import (
    make_feed,
    make_file,
    make_return,
    add_rows,
    make_csv,
    month,
    make_monthly_csv,
    to_sorted_rows,
)
from wardflow.errors import MissingInputError
from wardflow.plans.ingest.domains import (
    DOMAIN_LOADS,
    DOMAIN_QUARANTINE,
    load_domain,
    load_domain_tables,
    read_domain,
)
from wardflow.plans.ingest.load import RAW, REJECTED_RECORDS, load_files, load_raw_table
from wardflow.plans.model.staging import QUARANTINED_PERIODS, clean, stage_returns
from wardflow.schema import LEGACY_HEADERS, TEXT_HEADERS
from wardflow.sources.landing import read_csv_folder


@pytest.fixture
def csv_folder(tmp_path) -> str:
    folder = tmp_path / "raw data" / "ae-data"
    folder.mkdir(parents=True)
    csv_by_name = {
        "_legacy.csv": make_csv(
            [*TEXT_HEADERS, *LEGACY_HEADERS],
            make_return("A", 0, legacy_ae_attendances_type_1=7),
        ),
        "current.csv": "\ufeff"
        + make_monthly_csv(
            make_return("A", 1, 8, org_name='X, "Y"'), make_return("Total ", "TOTAL")
        ),
        "moved.csv": "ORG CODE,Extra,period,A&E attendances Type 1\r\n\r\nA,x,soon,9\r\nA,x,X-JUNE-2020,n/a\r\nnote",
        "current.csv.bak": make_monthly_csv(make_return("A", 1)),
    }
    for name, text in csv_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_header_variants_map_to_same_staged_columns(spark, warehouse, csv_folder):
    load_raw_table(spark, None, warehouse, csv_folder=csv_folder)
    staged_df = stage_returns(spark, None, warehouse)
    columns = (
        "period_date",
        "org_name",
        "ae_attendances_type_1",
        "ae_attendances_booked_type_1",
    )
    assert to_sorted_rows(staged_df, *columns) == [
        (month(0), "A TRUST", 7, None),
        (month(1), 'X, "Y"', 8, 0),
    ]
    assert to_sorted_rows(
        warehouse.read(QUARANTINED_PERIODS), "period", "ae_attendances_type_1"
    ) == [("soon", 9)]


def test_rejected_records_are_quarantined_with_file_and_line_number(
    spark, warehouse, csv_folder
):
    assert load_files(read_csv_folder(spark, csv_folder), warehouse) == 4
    assert to_sorted_rows(
        warehouse.read(REJECTED_RECORDS), "file_name", "line_no", "reason", "line"
    ) == [
        ("moved.csv", 4, "bad_number", "A,x,X-JUNE-2020,n/a"),
        ("moved.csv", 5, "bad_fields", "note"),
    ]


def test_folder_without_csv_files_raises_and_preserves_raw_table(
    spark, warehouse, csv_folder, tmp_path
):
    load_raw_table(spark, None, warehouse, csv_folder=csv_folder)
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "notes.txt").write_text(make_monthly_csv(make_return("A", 0)))
    with pytest.raises(MissingInputError):
        load_raw_table(spark, None, warehouse, csv_folder=str(tmp_path / "other"))
    assert warehouse.read(RAW).count() == 4


def test_clean_allows_missing_legacy_and_booked_columns(spark):
    raw_df = spark.sql(
        "SELECT 'X-MAY-2020' AS period_label, 'A' AS org_code, 5 AS ae_attendances_type_1"
    )
    assert to_sorted_rows(
        clean(raw_df), "ae_attendances_type_1", "ae_attendances_booked_other"
    ) == [(5, None)]


def test_undeclared_domain_loads_with_inferred_schema(spark, warehouse, tmp_path):
    folder = tmp_path / "bed stock"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "Ward,Beds,Occupied.%\nEast,10,80\nSource: a footnote\n"
    )
    (folder / "b.csv").write_text("occupied.%,WARD,`Note`\n92.5,7,\n")
    load_domain(spark, None, warehouse, csv_folder=str(folder))
    domain_df = read_domain(warehouse, "bed stock")
    assert domain_df.dtypes == [
        ("`note`", "string"),
        ("beds", "bigint"),
        ("occupied.%", "double"),
        ("ward", "string"),
    ]
    assert to_sorted_rows(domain_df) == [
        (None, None, 92.5, "7"),
        (None, 10, 80.0, "East"),
    ]
    assert to_sorted_rows(warehouse.read(DOMAIN_QUARANTINE)) == [
        ("bed stock", "a.csv", 3, "Source: a footnote")
    ]


def test_loading_feed_folder_excludes_other_feeds(spark, warehouse, odd_data):
    assert to_sorted_rows(
        load_domain(spark, odd_data, warehouse, folder="feed_2"), "org code", "rate"
    ) == [
        (None, None),
        ("FIRST", 1.5),
        ("P6", None),
    ]


def test_folder_names_do_not_collide_with_staging_or_other_domains(
    spark, warehouse, csv_folder, tmp_path
):
    load_raw_table(spark, None, warehouse, csv_folder=csv_folder)
    csv_by_folder = {
        "ae_data": "x\n1",
        "dim_org": "x,b,a\n0.1,,2",
        "a-b": "x\nn/a",
        "a_b": "x\n4\n5,6",
        "empty": "",
    }
    feeds = [
        make_feed(feed_id, folder=folder)
        for feed_id, folder in enumerate(csv_by_folder)
    ]
    files = [
        make_file(text, feed_id=feed_id)
        for feed_id, text in enumerate([*csv_by_folder.values(), "x\nunregistered"])
    ]
    loaded_df = load_domain_tables(
        spark, add_rows(tmp_path / "data", feeds=feeds, landed_files=files), warehouse
    )
    assert to_sorted_rows(
        loaded_df,
        "folder",
        "line_no",
        "bigint_values",
        "double_values",
        "string_values",
    ) == [
        ("a-b", 2, [], [], ["n/a"]),
        ("a_b", 2, [4], [], []),
        ("ae_data", 2, [1], [], []),
        ("dim_org", 2, [2], [0.1], [None]),
    ]
    assert {("a_b", 1, 1), ("empty", 0, 0)} < set(
        to_sorted_rows(warehouse.read(DOMAIN_LOADS))
    )

    assert (
        load_domain(spark, None, warehouse, folder="a-b", csv_folder=csv_folder).count()
        == 5
    )
    assert to_sorted_rows(load_domain(spark, None, warehouse, folder="a_b")) == [(4,)]
    assert stage_returns(spark, None, warehouse).count() == 2 and not warehouse.exists(
        "dim_org"
    )

"""Tests for the read and write guarantees of warehouse tables."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_sorted_rows
from wardflow import Warehouse
from wardflow.plans.model.maintenance import maintain_warehouse
from wardflow.session import run_concurrently
from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize, scratch_scope

APRIL, MAY = date(2020, 4, 1), date(2020, 5, 1)


@pytest.fixture
def monthly(spark):
    return spark.sql(f"VALUES (DATE '{APRIL}', 1), (DATE '{MAY}', 2), (NULL, 3)").toDF(
        "period_date", "value"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="broken"):
        warehouse.replace(
            "numbers", spark.range(100).where("assert_true(id < 99, 'broken') IS NULL")
        )
    assert to_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_reads_are_snapshot_isolated(spark, warehouse):
    snapshot_df = warehouse.store("numbers", spark.range(1))
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 5 AS id"))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(warehouse.read("numbers"))) == (
        [(0,)],
        [(5,)],
    )
    assert len(warehouse.unused_folders("numbers")) == 1


def test_writes_from_another_instance_are_visible(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    Warehouse(spark, warehouse.root, name=None).append("numbers", spark.range(1, 2))
    assert to_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_append_is_idempotent_per_batch(spark, warehouse):
    for source, batch_id in [("a", -1), ("a", -1), ("a", 0), ("b", -1), ("a", -1)]:
        warehouse.append("numbers", spark.range(1), batch=Batch(source, batch_id))
    assert warehouse.read("numbers").count() == 3


@pytest.mark.parametrize("by_month", [False, True])
def test_compaction_preserves_rows_and_batch_ids(warehouse, monthly, by_month):
    for batch_id in range(2):
        warehouse.append(
            "facts", monthly, by_month=by_month, batch=Batch("stream", batch_id)
        )
    rows_before = to_sorted_rows(warehouse.read("facts"))
    warehouse.compact("facts")
    assert to_sorted_rows(warehouse.read("facts")) == rows_before
    assert len(warehouse.read("facts").inputFiles()) == (3 if by_month else 1)
    assert warehouse.last_batch("facts", "stream") == 1


def test_replace_months_does_not_rewrite_other_partitions(warehouse, monthly):
    warehouse.replace("facts", monthly, by_month=True)
    april_files = {
        path for path in warehouse.read("facts").inputFiles() if str(APRIL) in path
    }
    warehouse.replace_months(
        "facts", monthly.where("value = 2").withColumn("value", F.lit(20)), [MAY, None]
    )
    assert to_sorted_rows(warehouse.read("facts")) == [(APRIL, 1), (MAY, 20)]
    assert april_files < set(warehouse.read("facts").inputFiles())


def test_append_rejects_schema_mismatch(spark, warehouse, monthly):
    warehouse.replace("facts", monthly)
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("facts", spark.range(1))


def test_targets_are_isolated(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.for_target("prod").read("numbers")
    with pytest.raises(ValueError, match="target"):
        warehouse.for_target("live")


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="name"):
        warehouse.replace("../prod/numbers", spark.range(1))


def test_catalog_stays_in_sync_with_tables(spark, tmp_path, monthly):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), "prod", name="followed")
    warehouse.replace("facts", monthly.limit(0), by_month=True)
    warehouse.define_view(
        "dated", "SELECT * FROM {facts} WHERE period_date IS NOT NULL"
    )
    assert spark.table("followed_prod.dated").isEmpty()
    warehouse.append("facts", monthly, by_month=True)
    warehouse.replace_months("facts", monthly.where("value = 1"), [MAY])
    assert (
        to_sorted_rows(spark.table("followed_prod.dated"))
        == to_sorted_rows(warehouse.read("dated"))
        == [(APRIL, 1)] * 2
    )
    assert to_sorted_rows(spark.table("followed_prod.facts")) == [
        (None, 3),
        (APRIL, 1),
        (APRIL, 1),
    ]
    warehouse.replace("facts", monthly.selectExpr("string(value) AS `other {column}`"))
    assert to_sorted_rows(spark.table("followed_prod.facts")) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_releases_only_own_superseded_folders(spark, warehouse):
    warehouse.for_target("dev").replace("numbers", spark.range(1))
    for row_count in (2, 3):
        warehouse.replace("numbers", spark.range(row_count))
    [released_folder] = warehouse.release_superseded()
    assert spark.read.parquet(released_folder.uri).count() == 2
    assert warehouse.release_superseded() == []


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with scratch_scope():
        [df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.parent == Path(checkpoint_dir)
    assert not folder.exists()


def test_maintenance_compacts_and_lists_expired_folders(spark, warehouse):
    for row_count in (1, 2):
        warehouse.replace("numbers", spark.range(row_count))
    warehouse.append("numbers", spark.range(3))
    [(table, expired_folder)] = to_sorted_rows(
        maintain_warehouse(spark, None, warehouse, retained_versions=2)
    )
    assert (table, spark.read.parquet(expired_folder).count()) == ("numbers", 1)
    assert (
        not warehouse.is_fragmented("numbers")
        and warehouse.read("numbers").count() == 5
    )

"""Incremental index of landed files and their months. A file's content is read only when it is first indexed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.partitioning import spread
from wardflow.plans.acquire.coverage import with_file_month
from wardflow.plans.ingest.records import is_csv_file
from wardflow.sources.landing import list_landed, read_listed_files
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

FILE_INDEX = "landed_file_index"

# The key includes landed_at so that an overwritten file counts as a new version.
_FILE_VERSION_KEY = ["feed_id", "file_name", "landed_at"]
# fetched_at is only set for files written by the download job.
INDEX_COLUMNS = [*_FILE_VERSION_KEY, "period_date", "fetched_at"]


def index_files(
    directories: DataFrame,
    landing_root: str,
    listed_files: DataFrame | None,
    warehouse: Warehouse,
) -> DataFrame:
    """Return the stored index reconciled with the feeds' landing ``directories`` and ``listed_files``."""
    disk_files = list_landed(spread(directories), landing_root)
    index_parts = []
    if warehouse.exists(FILE_INDEX):
        stored_index = warehouse.read(FILE_INDEX)
        disk_files = materialize(disk_files)
        stale_entries = lookup_join(
            stored_index, directories, ["feed_id"], "left_semi"
        ).join(disk_files, _FILE_VERSION_KEY, "left_anti")
        if listed_files is not None:
            listed_versions = listed_files.where(is_csv_file()).select(
                _FILE_VERSION_KEY
            )
            stale_entries = stale_entries.join(
                listed_versions, _FILE_VERSION_KEY, "left_anti"
            )
            new_versions = LookupTable(
                listed_versions.join(stored_index, _FILE_VERSION_KEY, "left_anti")
            )
            listed_files = (
                None
                if new_versions.is_empty
                else new_versions.join(listed_files, "left_semi")
            )
        index_parts.append(
            stored_index.join(stale_entries, _FILE_VERSION_KEY, "left_anti")
        )
        disk_files = disk_files.join(stored_index, _FILE_VERSION_KEY, "left_anti")
    for unindexed_files in (
        read_listed_files(disk_files, landing_root)[0],
        listed_files,
    ):
        if unindexed_files is not None:
            index_parts.append(
                with_file_month(unindexed_files).selectExpr(
                    *_FILE_VERSION_KEY, "period_date", "timestamp(NULL) AS fetched_at"
                )
            )
    return materialize(reduce(DataFrame.unionByName, index_parts))


def file_months(file_index: DataFrame) -> DataFrame:
    """Return one month per feed and file name, deduplicating files that are both on disk and listed."""
    return file_index.groupBy("feed_id", "file_name").agg(
        F.max("period_date").alias("period_date")
    )

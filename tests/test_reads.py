"""Tests for how many times the jobs that update stored tables scan their large inputs."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import make_file, make_return, add_rows, make_monthly_csv
from wardflow.plans.model.incremental import refresh_marts_incrementally
from wardflow.plans.model.revisions import (
    MERGE_RECORDS,
    MERGED_RETURNS,
    upsert_landed_files,
)

_RETURNS_PATH = "ae_returns.parquet"


@pytest.fixture
def passes(spark, warehouse):
    """Return a function that runs a job and counts, per folder name, the Spark actions that read files under it."""
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    original_parquet = DataFrameWriter.parquet

    def count_scans(job, data_dir: str) -> Counter:
        files_per_action = []

        def spy_collect(df):
            files_per_action.append(df.inputFiles())
            return original_collect(df)

        def spy_parquet(writer, *args, **kwargs):
            files_per_action.append(writer._df.inputFiles())
            original_parquet(writer, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(dataframe_cls, "collect", spy_collect)
            patch.setattr(DataFrameWriter, "parquet", spy_parquet)
            job(spark, data_dir, warehouse)
        return Counter(
            name
            for files in files_per_action
            for name in {name for file in files for name in file.split("/")}
        )

    return count_scans


def test_upsert_reuses_row_counts_to_avoid_extra_scans(tmp_path, passes):
    landed_file = make_file(
        make_monthly_csv(make_return("A", 0), make_return("B", 1)), landed="2026-02-01"
    )
    scan_counts = passes(
        upsert_landed_files,
        add_rows(
            tmp_path, ae_returns=[make_return("A", 0)], landed_files=[landed_file]
        ),
    )
    assert (
        scan_counts[_RETURNS_PATH],
        scan_counts[MERGE_RECORDS],
        scan_counts[MERGED_RETURNS],
    ) == (2, 2, 1)

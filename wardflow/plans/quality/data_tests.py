"""Data tests for staged rows: not-null checks on period, provider and date, and a uniqueness check."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import DataTestError
from wardflow.plans.model.staging import read_cleaned
from wardflow.reporting import log
from wardflow.sources.warehouse import Warehouse

TEST_RESULTS = "test_results"

# The period is compared as a string, so two spellings of the same month are different keys.
UNIQUE_KEY = ("period", "org_code")
_NOT_NULL_COLUMNS = ("period", "org_code", "period_date")


def find_duplicate_keys(
    staged: DataFrame, key: Sequence[str] = UNIQUE_KEY
) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row, with their ``row_count``."""
    return (
        staged.groupBy(*key).agg(F.count("*").alias("row_count")).where("row_count > 1")
    )


def staging_test_results(staged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count ``failures`` for all four tests in a single pass, grouped by ``scope`` if given."""
    # period_date is derived from period, so grouping by it as well doesn't change the groups.
    key_counts = staged.groupBy(*scope, *UNIQUE_KEY, "period_date").agg(
        F.count("*").alias("row_count")
    )
    tests = {
        f"not_null_{name}": f"coalesce(sum(row_count) FILTER (WHERE {name} IS NULL), 0)"
        for name in _NOT_NULL_COLUMNS
    }
    tests["unique_period_org"] = "count_if(row_count > 1)"
    return (
        key_counts.groupBy(*scope)
        .agg(
            *(
                F.expr(failures_expr).alias(name)
                for name, failures_expr in tests.items()
            )
        )
        .unpivot(list(scope), list(tests), "test_name", "failures")
        .withColumn("passed", F.col("failures") == 0)
    )


def record_test_results(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the four tests, and store and log their results."""
    results = warehouse.store(TEST_RESULTS, staging_test_results(staged))
    for test in results.collect():
        level, status = (
            (logging.INFO, "passed") if test.passed else (logging.WARNING, "failed")
        )
        log.log(
            level, "Test %s %s: %d failures.", test.test_name, status, test.failures
        )
    return results


def require_passing(results: DataFrame) -> None:
    """Raise ``DataTestError`` unless all four tests passed."""
    if failed := [test.test_name for test in results.where("NOT passed").collect()]:
        raise DataTestError(f"These tests failed: {', '.join(failed)}.")


def run_staging_tests(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the four data tests on the staged rows.

    Failures are returned as results. ``require_passing`` raises on them, and the CLI exits with status 1.
    """
    return record_test_results(
        read_cleaned(spark, data_dir, warehouse), warehouse or Warehouse.scratch(spark)
    )


def find_duplicate_returns(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the keys that fail the uniqueness test.

    Returns one row per period label and provider with more than one staged row. The charts would count every
    duplicate.
    """
    return find_duplicate_keys(read_cleaned(spark, data_dir, warehouse))

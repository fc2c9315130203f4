"""Approximate aggregations using mergeable sketches, for when an exact result isn't worth a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import percent, sum_measures
from wardflow.functions.periods import fiscal_year
from wardflow.plans.model.monthly import read_provider_months
from wardflow.plans.model.staging import read_cleaned, filter_dated_rows
from wardflow.sources.warehouse import Warehouse

PROVIDER_SKETCHES = "provider_sketches"
WAIT_PERCENTILES = (50, 90, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_provider_sketches(cleaned_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of provider codes per reported region and fiscal year."""
    sketch = F.hll_sketch_agg(F.xxhash64("org_code"), _HLL_LG_CONFIG_K)
    grouped = filter_dated_rows(cleaned_df).groupBy(
        "parent_org", fiscal_year().alias("fiscal_year")
    )
    return grouped.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_distinct_providers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct provider counts by region and year (level 0), region (1), year (2) and overall (3)."""
    return (
        sketches_df.cube("parent_org", "fiscal_year")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_measures("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("providers"),
        )
        .select("level", "parent_org", "fiscal_year", "row_count", "providers")
    )


def estimate_wait_percentiles(monthly_df: DataFrame) -> DataFrame:
    """Estimate percentiles of providers' monthly share of admissions that waited over 12 hours, per fiscal year."""
    probabilities = [p / 100 for p in WAIT_PERCENTILES]
    estimates = F.percentile_approx(
        percent("waited_12plus_hrs", "admissions"), probabilities, _PERCENTILE_ACCURACY
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(WAIT_PERCENTILES)), "estimates")
    )
    return (
        monthly_df.where("admissions > 0")
        .groupBy("fiscal_year")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .select("*", by_percentile.alias("percentile", "pct_12plus_hrs"))
        .select("fiscal_year", "percentile", "observations", "pct_12plus_hrs")
    )


def approx_provider_counts(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct provider counts by region and fiscal year, including rollups, with about 1% error.

    Distinct counts aren't additive but sketches can be merged, so every level is derived from the stored
    ``provider_sketches`` table.
    """
    sketches_df = build_provider_sketches(read_cleaned(spark, data_dir, warehouse))
    return estimate_distinct_providers(
        (warehouse or Warehouse.scratch(spark)).store(PROVIDER_SKETCHES, sketches_df)
    )


def approx_wait_quantiles(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the median and tail rates of waits over 12 hours across provider-months.

    Returns the approximate 50th, 90th and 99th percentiles per fiscal year, as percentages of admissions.
    """
    return estimate_wait_percentiles(
        read_provider_months(
            spark, data_dir, warehouse, "admissions", "waited_12plus_hrs"
        )
    )

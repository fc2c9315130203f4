"""Provider rankings, percentiles and concentration metrics.

Each month or year contains every provider, so sorting one in a single task would not scale. Providers are
first counted per distinct value, and ``with_running_sums`` then computes the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import percent, sum_measures
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import with_running_sums
from wardflow.plans.model.monthly import read_provider_months
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

TOP_PROVIDERS = 5
PERCENTILES = (10, 25, 50, 75, 90)


def _pct_within_4hrs() -> Column:
    return percent("attendances - over_4hrs", "attendances").alias("pct_within_4hrs")


def _count_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str | Column
) -> DataFrame:
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("providers"))


def league_table(provider_months: DataFrame) -> DataFrame:
    """Rank providers by four-hour performance per fiscal year, overall and by region. Ties share a rank."""
    provider_years = materialize(
        provider_months.groupBy("org_code", "fiscal_year")
        .agg(
            F.max_by("parent_org", "period_date").alias("parent_org"),
            *sum_measures("attendances", "over_4hrs"),
        )
        .where("attendances > 0")
        .select(
            "org_code", "fiscal_year", "parent_org", "attendances", _pct_within_4hrs()
        )
    )

    def compute_ranks(rank_col: str, *group_cols: str) -> DataFrame:
        value_counts = _count_ties(provider_years, group_cols, "pct_within_4hrs")
        running_sums = with_running_sums(
            value_counts, group_cols, [F.desc("pct_within_4hrs")], "providers"
        )
        return running_sums.selectExpr(
            *group_cols, "pct_within_4hrs", f"providers_before + 1 AS {rank_col}"
        )

    overall_ranks, regional_ranks = run_concurrently(
        provider_months.sparkSession,
        lambda: compute_ranks("overall_rank", "fiscal_year"),
        lambda: compute_ranks("region_rank", "fiscal_year", "parent_org"),
    )
    ranked = lookup_join(
        provider_years, overall_ranks, ["fiscal_year", "pct_within_4hrs"]
    )
    ranked = lookup_join(
        ranked, regional_ranks, ["fiscal_year", "parent_org", "pct_within_4hrs"]
    )
    prior_year_window = (
        Window.partitionBy("org_code").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "places_gained",
        F.max("overall_rank").over(prior_year_window) - F.col("overall_rank"),
    )


def top_long_waits(provider_months: DataFrame, top_n: int = TOP_PROVIDERS) -> DataFrame:
    """Return the top providers by waits over 12 hours per region and month, with their share of the regional total."""
    group_cols = ["parent_org", "period_date"]
    long_waits = materialize(
        provider_months.where("waited_12plus_hrs > 0").select(
            *group_cols, "org_code", "waited_12plus_hrs"
        )
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its local top rows.
    position = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("waited_12plus_hrs"), "org_code")
    )
    top_providers = long_waits.withColumn("position", position).where(
        F.col("position") <= top_n
    )
    region_totals = long_waits.groupBy(*group_cols).agg(
        F.sum("waited_12plus_hrs").alias("region_waits")
    )
    share = percent("waited_12plus_hrs", "region_waits").alias("pct_of_region")
    return lookup_join(top_providers, region_totals, group_cols).select(
        *group_cols, "position", "org_code", "waited_12plus_hrs", share
    )


def performance_bands(provider_months: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of provider four-hour performance for each month."""
    value_counts = _count_ties(
        provider_months.where("attendances > 0"), ["period_date"], _pct_within_4hrs()
    )
    running_sums = with_running_sums(
        value_counts, ["period_date"], ["pct_within_4hrs"], "providers"
    )

    def percentile(p: int) -> Column:
        scaled_index = f"{p} * (providers_total - 1)"
        lower, upper = (
            f"max(pct_within_4hrs) FILTER (WHERE providers_before <= ({scaled_index} + {offset}) div 100)"
            for offset in (0, 99)
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({scaled_index} % 100) / 100 AS p{p}"
        )

    percentiles = running_sums.groupBy("period_date", "providers_total").agg(
        *map(percentile, PERCENTILES)
    )
    return percentiles.withColumnRenamed("providers_total", "providers")


def wait_concentration(provider_months: DataFrame) -> DataFrame:
    """Compute the monthly Gini coefficient of waits over 12 hours and the fewest providers covering 50% and 80%."""
    value_counts = _count_ties(
        provider_months.where("admissions > 0 AND waited_12plus_hrs >= 0"),
        ["period_date"],
        "waited_12plus_hrs",
    )
    value_counts = value_counts.withColumn(
        "waits", F.expr("providers * waited_12plus_hrs")
    )
    running_sums = with_running_sums(
        value_counts,
        ["period_date"],
        [F.desc("waited_12plus_hrs")],
        "providers",
        "waits",
    )

    def min_providers_for_share(share_tenths: int) -> Column:
        scaled_shortfall = f"{share_tenths} * waits_total - 10 * waits_before"
        providers_needed = f"providers_before + ({scaled_shortfall} - 1) div (10 * waited_12plus_hrs) + 1"
        return F.expr(
            f"min(if({scaled_shortfall} BETWEEN 1 AND 10 * waits, {providers_needed}, NULL))"
        )

    # Over all pairs, a provider's waits are added once per provider with fewer and subtracted once per provider with more.
    pairwise_diff_sum = (
        "sum(double(waits) * (providers_total - providers - 2 * providers_before))"
    )
    return (
        running_sums.where("waits_total > 0")
        .groupBy("period_date", "providers_total", "waits_total")
        .agg(
            min_providers_for_share(5).alias("providers_for_half"),
            min_providers_for_share(8).alias("providers_for_80pct"),
            F.expr(f"{pairwise_diff_sum} / providers_total / waits_total AS gini"),
        )
        .withColumnsRenamed(
            {"providers_total": "providers", "waits_total": "long_waits"}
        )
    )


def provider_league_table(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank providers by four-hour performance for each fiscal year.

    Returns one row per provider and year, with its overall rank, its rank within its year-end region and the
    places gained since the prior year.
    """
    return league_table(
        read_provider_months(
            spark, data_dir, warehouse, "parent_org", "attendances", "over_4hrs"
        )
    )


def top_long_wait_providers(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the providers with the most waits over 12 hours in each region.

    Returns the top five providers per reported region and month, breaking ties by ``org_code``.
    """
    return top_long_waits(
        read_provider_months(
            spark, data_dir, warehouse, "parent_org", "waited_12plus_hrs"
        )
    )


def performance_percentiles(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report percentiles for benchmarking a provider's four-hour performance.

    Returns one row per month with five exact percentiles. Providers are weighted equally, regardless of size.
    """
    return performance_bands(
        read_provider_months(spark, data_dir, warehouse, "attendances", "over_4hrs")
    )


def long_wait_concentration(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Measure whether waits over 12 hours are concentrated in a few providers or are system-wide.

    Returns one row per month with such waits. ``gini`` is 0 if waits are evenly distributed across providers,
    and approaches 1 if a single provider accounts for all of them.
    """
    return wait_concentration(
        read_provider_months(
            spark, data_dir, warehouse, "admissions", "waited_12plus_hrs"
        )
    )

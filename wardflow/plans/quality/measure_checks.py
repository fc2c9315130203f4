"""Validation rules and profiling for the measure columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import total
from wardflow.functions.periods import fiscal_year, parse_period_label
from wardflow.plans.model.staging import read_cleaned, is_staged, read_raw
from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCE_KINDS,
    ATTENDANCES,
    MEASURES,
    RAW_MEASURES,
    WAITS,
)
from wardflow.sources.warehouse import Warehouse


def broken_rules(cleaned: DataFrame) -> DataFrame:
    """Validate the measures, producing one row per return and violated rule."""
    over_4hrs_conditions = [
        f"{kind.over_4hrs} > {kind.attendances}" for kind in ATTENDANCE_KINDS
    ]
    rules = {
        "negative_count": F.least(*MEASURES) < 0,
        "over_4hrs_exceeds_attendances": F.expr(" OR ".join(over_4hrs_conditions)),
        "waits_exceed_admissions": total(WAITS) > total(ADMISSIONS),
        "admissions_exceed_attendances": total(ADMISSIONS) > total(ATTENDANCES),
    }
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    rule_results = cleaned.select(
        "row_id", F.explode(violated_rules).alias("rule"), "org_code", "period_date"
    )
    # Deduplicate after filtering, so that only the violations are shuffled.
    return rule_results.where("rule IS NOT NULL").distinct()


def measure_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw measure by fiscal year over the staged rows: null, zero and negative counts, range and mean."""
    filtered = raw.where(is_staged()).withColumn(
        "period_date", parse_period_label(F.col("period_label"))
    )
    unpivoted = filtered.withColumn("fiscal_year", fiscal_year()).selectExpr(
        "fiscal_year",
        f"posexplode(array({', '.join(RAW_MEASURES)})) AS (position, value)",
    )
    quoted_names = ", ".join(f"'{name}'" for name in RAW_MEASURES)
    statistics = (
        f"elt(position + 1, {quoted_names}) AS column_name",
        "count(*) AS row_count",
        "count_if(value IS NULL) AS null_count",
        "count_if(value = 0) AS zero_count",
        "count_if(value < 0) AS negative_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
    )
    return (
        unpivoted.groupBy("fiscal_year", "position")
        .agg(*map(F.expr, statistics))
        .drop("position")
    )


def check_measure_rules(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag returns with invalid measures, such as more admissions than attendances.

    These cause negative flow edges and percentages above 100. Returns one row per source row and violated
    rule.
    """
    return broken_rules(read_cleaned(spark, data_dir, warehouse))


def profile_raw_measures(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each raw measure column to show when it was first populated and whether its values are plausible.

    Returns one row per fiscal year and column, over the rows that staging keeps. Legacy columns are profiled separately.
    """
    return measure_profile(read_raw(spark, data_dir, warehouse))

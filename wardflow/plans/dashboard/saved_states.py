"""Detect stale filter values in saved dashboard states.

A Trust filter stores provider labels, which change when a provider is renamed. The saved value then
no longer matches, and the charts silently drop that provider.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import ascii_lower
from wardflow.operators.joins import lookup_join
from wardflow.operators.versions import get_latest_records
from wardflow.plans.dashboard.datasets import read_provider_labels
from wardflow.plans.dashboard.filters import extract_filter_values
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

_CHOICE_KEY = ["filter_name", "value"]


def _normalized_filter_value() -> Column:
    """Return a join key that is stable across label changes: a trust's code, or a trimmed, lowercase region name."""
    trust_code = F.regexp_extract("value", r"\[[^\[]*\]\z", 0)
    return F.when(F.col("filter_name") == "Trust", trust_code).otherwise(
        ascii_lower(F.trim("value"))
    )


def stale_filter_values(labels: DataFrame, states: DataFrame) -> DataFrame:
    """Return stale saved values, each with the most frequent filter option sharing its normalized value, if any."""
    option_counts = extract_filter_values(labels).groupBy(*_CHOICE_KEY).count()
    top_options = get_latest_records(
        option_counts.withColumn("meaning", _normalized_filter_value()),
        ["filter_name", "meaning"],
        ["count", "value"],
    )
    saved_values = (
        states.selectExpr(
            "state_id",
            "stack(2, 'Region', regions, 'Trust', trusts) AS (filter_name, chosen)",
        )
        .selectExpr(
            "state_id", "filter_name", "explode(array_distinct(chosen)) AS value"
        )
        .where("value IS NOT NULL")
    )
    stale_values = lookup_join(
        saved_values, option_counts, _CHOICE_KEY, "left_anti"
    ).withColumn("meaning", _normalized_filter_value())
    replacements = top_options.selectExpr(
        "filter_name", "meaning", "value AS replacement"
    )
    return lookup_join(
        stale_values, replacements, ["filter_name", "meaning"], "left"
    ).drop("meaning")


def find_stale_filter_values(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    states_dir: str | None = None
) -> DataFrame:
    """Find regions and trusts in saved dashboard states that no longer match a filter option.

    Returns one row per state and stale value, with a suggested ``replacement`` where one exists.
    """
    states = read_table(spark, states_dir or data_dir, "dashboard_states")
    return stale_filter_values(read_provider_labels(spark, data_dir, warehouse), states)

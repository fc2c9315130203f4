"""Restate history under the current providers, so that a merger doesn't look like growth."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.plans.learning.mergers import PROVIDER_MERGERS, infer_provider_mergers
from wardflow.plans.model.monthly import read_provider_months
from wardflow.schema import RETURN_KEY
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize, materialize_and_count
from wardflow.sources.warehouse import Warehouse

RESTATED_MONTHS = "restated_provider_months"

_METRICS = ("attendances", "admissions")


def restate_history(monthly_df: DataFrame, mergers_df: DataFrame) -> DataFrame:
    """Return monthly metrics per remaining provider, including the ``inherited_*`` amounts from its predecessors.

    Metrics are propagated one hop at a time, weighted by ``share`` and summed at each successor. This preserves
    monthly totals and avoids computing the transitive closure. A successor always outlasts its predecessor,
    so the links are acyclic and the loop terminates. Only ``confirmed`` links are applied.
    """
    links_df = mergers_df.where("confirmed").select(
        "org_code", "successor_code", "share"
    )

    def propagate_to_successors(metrics_df: DataFrame) -> DataFrame:
        return (
            lookup_join(links_df, metrics_df, ["org_code"])
            .groupBy(F.col("successor_code").alias("org_code"), "period_date")
            .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in _METRICS))
        )

    frontier_df = monthly_df.select(*RETURN_KEY, *_METRICS)
    contribution_dfs = [frontier_df.withColumn("inherited", F.lit(False))]
    rows_propagated = True
    while rows_propagated:
        frontier_df, rows_propagated = materialize_and_count(
            propagate_to_successors(frontier_df)
        )
        contribution_dfs.append(frontier_df.withColumn("inherited", F.lit(True)))
    return (
        lookup_join(
            reduce(DataFrame.unionByName, contribution_dfs),
            links_df.select("org_code").distinct(),
            ["org_code"],
            "left_anti",
        )
        .groupBy(*RETURN_KEY)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _METRICS),
            *(
                F.expr(f"sum(if(inherited, {name}, 0)) AS inherited_{name}")
                for name in _METRICS
            ),
        )
    )


def restate_merged_history(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reassign the history of providers that merged, split or changed code to their successors.

    If ``data_dir`` is given, mergers are recomputed; otherwise they are read from the warehouse.
    """
    monthly_df = read_provider_months(spark, data_dir, warehouse, *_METRICS)
    warehouse = warehouse or Warehouse.scratch(spark)
    if data_dir is None:
        inputs = monthly_df, warehouse.read(PROVIDER_MERGERS)
    else:
        inputs = run_concurrently(
            spark,
            lambda: materialize(monthly_df),
            lambda: infer_provider_mergers(spark, data_dir, warehouse),
        )
    return warehouse.store(RESTATED_MONTHS, restate_history(*inputs))

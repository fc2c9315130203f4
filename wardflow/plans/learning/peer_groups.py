"""Cluster providers by size and case mix with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.model.monthly import read_provider_months
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

PEER_MODEL = "peer_group_model"

FEATURES = ("log_size", "admit_rate", "booked_rate")
NUM_GROUPS = 8
MIN_MONTHS = 12

# A single k-means run can converge to a poor local optimum, so keep the best of several.
_NUM_RESTARTS = 4
_STANDARDISED_FEATURES_SQL = f"array({', '.join(f'({name} - means[{i}]) * weights[{i}]' for i, name in enumerate(FEATURES))})"


def build_provider_features(monthly_df: DataFrame) -> DataFrame:
    """Compute size and case mix features for each provider with attendances in at least twelve months."""
    return (
        monthly_df.where("attendances > 0")
        .groupBy("org_code")
        .agg(
            F.count("*").alias("months"),
            F.expr("ln(sum(attendances) / count(*)) AS log_size"),
            F.expr("sum(admissions) / sum(attendances) AS admit_rate"),
            F.expr("sum(booked_attendances) / sum(attendances) AS booked_rate"),
        )
        .where(F.col("months") >= MIN_MONTHS)
        .drop("months")
    )


def fit_peer_model(features_df: DataFrame) -> DataFrame:
    """Fit k-means and return one row with the standardisation ``means`` and ``weights`` and the cluster ``centres``."""
    scaling_stats = features_df.select(
        F.count("*").alias("providers"),
        F.array(*map(F.avg, FEATURES)).alias("means"),
        F.array(
            *(
                F.expr(f"if(min({f}) < max({f}), 1 / stddev_pop({f}), 0)")
                for f in FEATURES
            )
        ).alias("weights"),
    ).first()
    model_columns = {
        name: F.lit(scaling_stats[name]).cast("array<double>")
        for name in ("means", "weights")
    }
    centres = []
    if scaling_stats.providers:
        training_df = features_df.withColumns(model_columns).select(
            array_to_vector(F.expr(_STANDARDISED_FEATURES_SQL)).alias("features")
        )
        fit_tasks = (
            partial(
                KMeans(k=NUM_GROUPS, seed=seed, maxIter=30, tol=1e-2).fit, training_df
            )
            for seed in range(_NUM_RESTARTS)
        )
        best_model = min(
            run_concurrently(features_df.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    model_columns["centres"] = F.lit(centres).cast("array<array<double>>")
    return (
        features_df.sparkSession.range(1, numPartitions=1)
        .withColumns(model_columns)
        .drop("id")
    )


def assign_peer_groups(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the ``peer_group`` with the nearest cluster centre. Also works for providers not seen in training."""
    distances_sql = "transform(centres, c -> aggregate(zip_with(point, c, (x, y) -> pow(x - y, 2)), 0d, (s, d) -> s + d))"
    return (
        features_df.withColumn("model", model_df.select(F.struct("*")).scalar())
        .select(*features_df.columns, "model.*")
        .withColumn("point", F.expr(_STANDARDISED_FEATURES_SQL))
        .withColumn("distances", F.expr(distances_sql))
        .selectExpr(
            *features_df.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS peer_group",
        )
    )


def provider_peer_groups(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    stored_model: bool = False,
) -> DataFrame:
    """Cluster providers by size and case mix, so that each can be compared with its peers.

    With ``stored_model``, providers are assigned to the warehouse's existing groups.
    """
    monthly_df = read_provider_months(
        spark, data_dir, warehouse, "attendances", "booked_attendances", "admissions"
    )
    features_df = materialize(build_provider_features(monthly_df))
    warehouse = warehouse or Warehouse.scratch(spark)
    if not stored_model:
        warehouse.replace(PEER_MODEL, fit_peer_model(features_df))
    return assign_peer_groups(features_df, warehouse.read(PEER_MODEL))

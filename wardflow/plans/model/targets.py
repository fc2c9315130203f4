"""Compare the dev and prod targets to preview what rebuilding prod would change."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.model.incremental import DEFAULT_CUTOFF
from wardflow.plans.model.marts import DIM_ORG, publish_marts
from wardflow.plans.model.staging import read_cleaned
from wardflow.session import run_concurrently
from wardflow.sources.warehouse import Warehouse


def dimension_changes(dev: DataFrame, prod: DataFrame) -> DataFrame:
    """Return the providers that are new or changed in the dev dimension compared with prod."""

    def prefix_columns(dimension: DataFrame, target: str) -> DataFrame:
        return dimension.selectExpr(
            "org_code",
            f"current_org_name AS {target}_org_name",
            f"current_parent_org AS {target}_parent_org",
        )

    is_renamed = F.expr("dev_org_name IS DISTINCT FROM prod_org_name")
    is_reassigned = F.expr("dev_parent_org != prod_parent_org")
    change_type = (
        F.when(F.col("prod_parent_org").isNull(), "added")
        .when(is_renamed & is_reassigned, "renamed_and_reassigned")
        .when(is_renamed, "renamed")
        .when(is_reassigned, "reassigned")
    )
    return (
        prefix_columns(dev, "dev")
        .join(prefix_columns(prod, "prod"), "org_code", "left")
        .withColumn("change", change_type)
        .select(
            "org_code",
            "change",
            "prod_org_name",
            "dev_org_name",
            "prod_parent_org",
            "dev_parent_org",
        )
        .where("change IS NOT NULL")
    )


def compare_dev_prod(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the differences between the dev and prod provider dimensions.

    If ``data_dir`` is given, dev is first rebuilt from it, and a missing prod dimension is initialized
    from the rows that landed before ``cutoff``. An existing prod dimension is never modified.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    dev = warehouse.for_target("dev")
    prod = warehouse.for_target("prod")
    if data_dir is not None:
        cleaned = read_cleaned(spark, data_dir, warehouse)
        builds = [lambda: publish_marts(cleaned, dev, [DIM_ORG])]
        if not prod.exists(DIM_ORG):
            builds.append(
                lambda: publish_marts(
                    cleaned.where(F.col("landed_at") < cutoff), prod, [DIM_ORG]
                )
            )
        run_concurrently(spark, *builds)
    return dimension_changes(dev.read(DIM_ORG), prod.read(DIM_ORG))

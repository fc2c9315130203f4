"""Provider reporting history: data vintages, revisions, churn and provider code lineage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.periods import month_number, month_start, utc_date
from wardflow.functions.text import ascii_lower
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.operators.versions import get_latest_records
from wardflow.plans.model.monthly import figure
from wardflow.plans.model.staging import read_cleaned, filter_dated_rows
from wardflow.schema import MEASURES, RETURN_KEY, VERSION_ORDER
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

PROVIDER_LINEAGE = "provider_lineage"


def compute_admission_vintages(cleaned_df: DataFrame) -> DataFrame:
    """Compute each period's total admissions as of the end of every month in which rows for it landed.

    Each version of a return contributes its delta from the previous version. A cumulative sum of the
    deltas gives every vintage without joining returns to vintages.
    """
    known_month = F.trunc(utc_date("landed_at"), "month").alias("known_month")
    versions_df = filter_dated_rows(cleaned_df).select(
        *RETURN_KEY, known_month, *VERSION_ORDER, figure("admissions")
    )
    previous_admissions = F.lag("admissions").over(
        Window.partitionBy(*RETURN_KEY).orderBy("known_month")
    )
    deltas_df = (
        get_latest_records(versions_df, [*RETURN_KEY, "known_month"], VERSION_ORDER)
        .withColumn("replaced", previous_admissions)
        .groupBy("period_date", "known_month")
        .agg(
            F.expr("count_if(replaced IS NULL) AS joined"),
            F.expr("sum(admissions - coalesce(replaced, 0)) AS step"),
        )
    )
    cumulative_window = Window.partitionBy("period_date").orderBy("known_month")
    return deltas_df.select(
        "period_date",
        "known_month",
        F.sum("joined").over(cumulative_window).alias("providers"),
        F.sum("step").over(cumulative_window).alias("admissions"),
        F.when(F.row_number().over(cumulative_window) > 1, F.col("step")).alias(
            "change"
        ),
    )


def revision_sizes(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate the changes between each return's first and latest version, by revising feed and measure.

    A change to or from null also counts as a revision, with null treated as 0 in the difference.
    """
    version_sql = f"struct({', '.join(VERSION_ORDER)}, feed_id, array({', '.join(MEASURES)}) AS figures)"
    return (
        filter_dated_rows(cleaned_df)
        .selectExpr(*RETURN_KEY, f"{version_sql} AS version")
        .groupBy(*RETURN_KEY)
        .agg(F.min("version").alias("original"), F.max("version").alias("revised"))
        .where("original.figures != revised.figures")
        .select("*", F.posexplode(F.lit(list(MEASURES))).alias("index", "measure"))
        .where("original.figures[index] IS DISTINCT FROM revised.figures[index]")
        .withColumn(
            "change",
            F.expr(
                "coalesce(revised.figures[index], 0) - coalesce(original.figures[index], 0)"
            ),
        )
        .groupBy("revised.feed_id", "measure")
        .agg(
            F.expr("count(*) AS revised_returns"),
            F.expr("sum(change) AS net_change"),
            F.expr("sum(abs(change)) AS absolute_change"),
            F.expr("max(abs(change)) AS largest_change"),
        )
    )


def compute_provider_churn(cleaned_df: DataFrame) -> DataFrame:
    """Count the providers that reported, started, resumed, paused and stopped in each month of the data's range."""
    provider_window = Window.partitionBy("org_code").orderBy("month")
    reports_df = (
        filter_dated_rows(cleaned_df)
        .select(*RETURN_KEY)
        .distinct()
        .withColumn("month", month_number())
        .withColumns(
            {
                "previous": F.lag("month").over(provider_window),
                "following": F.lead("month").over(provider_window),
            }
        )
    )
    reporting_conditions = {
        "reporting": "true",
        "started": "previous IS NULL",
        "resumed": "previous < month - 1",
    }
    churn_conditions = {
        "paused": "following > month + 1",
        "stopped": "following IS NULL",
    }
    counts_sql = ", ".join(
        f"count_if({condition}) AS {name}"
        for name, condition in (reporting_conditions | churn_conditions).items()
    )
    # The map stays small, with one entry per month. Pauses and stops count in the month after the last return.
    calendar_df = (
        reports_df.groupBy("month")
        .agg(F.expr(f"struct({counts_sql}) AS counts"))
        .selectExpr(
            "map_from_entries(collect_list(struct(month, counts))) AS counts",
            "sequence(min(month), max(month)) AS months",
        )
    )
    return calendar_df.withColumn("month", F.explode("months")).select(
        month_start("month").alias("period_date"),
        *(
            F.expr(f"coalesce(counts[month].{name}, 0) AS {name}")
            for name in reporting_conditions
        ),
        *(
            F.expr(f"coalesce(counts[month - 1].{name}, 0) AS {name}")
            for name in churn_conditions
        ),
    )


def build_provider_lineage(cleaned_df: DataFrame) -> DataFrame:
    """Group provider codes into connected components, linking codes that share a name within a feed."""
    raw_names_df = cleaned_df.select("feed_id", "org_code", "org_name").distinct()
    names_df = materialize(
        raw_names_df.select(
            "feed_id", "org_code", ascii_lower(F.trim("org_name")).alias("name")
        )
    )
    valid_names_df = names_df.where("name != ''")
    # Link each code only to the smallest code with the same name, to avoid generating all pairs.
    min_codes_df = valid_names_df.groupBy("feed_id", "name").agg(
        F.min("org_code").alias("b"), F.count("*").alias("uses")
    )
    edges_df = lookup_join(
        valid_names_df, min_codes_df.where("uses > 1"), ["feed_id", "name"]
    ).selectExpr("org_code AS a", "b")
    components_df = connected_components(edges_df).selectExpr(
        "node AS org_code", "root AS lineage_code"
    )
    sizes_df = components_df.groupBy("lineage_code").agg(
        (F.count("*") + 1).alias("lineage_size")
    )
    lineage_df = lookup_join(components_df, sizes_df, ["lineage_code"]).unionByName(
        sizes_df.withColumn("org_code", F.col("lineage_code"))
    )
    return (
        names_df.select("org_code")
        .distinct()
        .join(lineage_df, "org_code", "left")
        .selectExpr(
            "org_code",
            "coalesce(lineage_code, org_code) AS lineage_code",
            "coalesce(lineage_size, 1) AS lineage_size",
        )
    )


def admissions_vintages(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconstruct how each month's admissions total changed as late and revised files arrived.

    Shows how long a monthly total takes to stabilize. Returns one row per reporting month and landing month.
    """
    return compute_admission_vintages(read_cleaned(spark, data_dir, warehouse))


def summarize_revisions(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize how much the originally reported values were revised.

    Returns one row per feed and revised measure, with the number of revised returns and the size of the changes.
    """
    return revision_sizes(read_cleaned(spark, data_dir, warehouse))


def provider_churn(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report provider churn, to distinguish changes in activity from changes in reporting coverage.

    Returns one row per month in the data's range, with counts of the providers that reported, started, resumed,
    paused and stopped.
    """
    return compute_provider_churn(read_cleaned(spark, data_dir, warehouse))


def provider_lineage(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``provider_lineage`` table, which maps all of a provider's codes to one grouping key.

    Returns one row per code, with the smallest code and the number of codes in its lineage.
    """
    lineage_df = build_provider_lineage(read_cleaned(spark, data_dir, warehouse))
    return (warehouse or Warehouse.scratch(spark)).store(PROVIDER_LINEAGE, lineage_df)

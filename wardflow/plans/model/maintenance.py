"""Warehouse maintenance between pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.warehouse import Warehouse


def maintain_warehouse(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse,
    *,
    retained_versions: int = 5
) -> DataFrame:
    """Compact tables fragmented by appends and list the folders that can be deleted.

    Returns one row per folder not referenced by its table's last ``retained_versions`` versions. Nothing is deleted:
    pass the list to your storage tooling. Run only when no other job is writing to the target.
    """
    expired_folders = []
    for table in warehouse.names():
        if warehouse.is_fragmented(table):
            warehouse.compact(table)
        expired_folders += [
            (table, folder)
            for folder in warehouse.unused_folders(table, retained_versions)
        ]
    return spark.createDataFrame(expired_folders, "table_name string, folder string")

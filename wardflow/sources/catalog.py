"""Register warehouse tables in the Spark catalog for SQL and dashboard tools.

Each table is exposed as a view over an external table whose partitions are the written folders.
Replacing the view atomically switches all readers to the new version.
"""

import hashlib
import json

from pyspark.sql import SparkSession

from wardflow.sources.manifest import NULL_PARTITION, WRITE_ID, Manifest


class Catalog:
    """Registers the tables stored under ``folder`` in the catalog database ``database``."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self._spark = spark
        self._database = database
        self._folder = folder

    def qualified(self, name: str) -> str:
        return f"{self._database}.{quoted(name)}"

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(name))

    def register_view(self, name: str, query: str) -> None:
        self._create_database()
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def register_table(self, name: str, manifest: Manifest) -> None:
        location = f"{self._folder}/{name}"
        # Hash the layout into the name so that a schema change creates a new external table.
        layout_hash = hashlib.sha256(
            repr((location, manifest.columns, manifest.by_month)).encode()
        ).hexdigest()[:8]
        external_table = self.qualified(f"{name}_files_{layout_hash}")
        partition_columns = WRITE_ID
        partition_path_sql = f"'{WRITE_ID}=' || {WRITE_ID}"
        if manifest.by_month:
            partition_columns += ", period_date"
            partition_path_sql += f" || '/period_date=' || coalesce(string(period_date), '{NULL_PARTITION}')"

        self._create_database()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({get_schema_ddl(manifest)}, {WRITE_ID} string) USING parquet "
            f"PARTITIONED BY ({partition_columns}) LOCATION {_to_string_literal(location)}"
        )
        partition_filter = "false"
        if manifest.folders:
            self._spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(map(_build_partition_clause, manifest.folders))}"
            )
            partition_filter = f"{partition_path_sql} IN ({', '.join(map(_to_string_literal, manifest.folders))})"
        self.register_view(
            name,
            f"SELECT {', '.join(map(quoted, manifest.columns))} FROM {external_table} WHERE {partition_filter}",
        )

    def _create_database(self) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {_to_string_literal(self._folder)}"
        )


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_schema_ddl(manifest: Manifest) -> str:
    return ", ".join(
        f"{quoted(column)} {data_type}"
        for column, data_type in manifest.columns.items()
    )


def _to_string_literal(value: str) -> str:
    return json.dumps(value, ensure_ascii=False)


def _build_partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    assignments = (
        f"{key} = {'NULL' if value == NULL_PARTITION else _to_string_literal(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"

"""Named Parquet tables and views in a dev or a prod target.

Files are immutable and writes are atomic: a reader sees a table either before or after a write,
and a failed write changes nothing. Concurrent writes to the same table are not supported.
"""

import dataclasses
import re
from collections.abc import Callable, Collection
from datetime import date
from itertools import filterfalse
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import MissingInputError
from wardflow.sources.catalog import Catalog, quoted, get_schema_ddl
from wardflow.sources.filesystem import Location, UniqueFolder
from wardflow.sources.manifest import (
    NULL_PARTITION,
    WRITE_ID,
    Batch,
    Manifest,
    ManifestLog,
)
from wardflow.sources.scratch import create_scratch_folder

TARGETS = ("dev", "prod")

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


class Warehouse:
    """Read and write the tables and views stored under ``<root>/<target>``.

    They are also registered in Spark's catalog, in the database ``<name>_<target>``. Without a ``name``,
    only views are registered, as temporary views named ``scratch_<view>``.

    Writes accept an optional ``batch`` for idempotency: a batch already committed to the table is skipped.
    ``by_month`` partitions a table by ``period_date``, which enables partition pruning by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = "dev",
        name: str | None = "ae",
    ):
        if target not in TARGETS:
            raise ValueError(f"The target must be one of {TARGETS}, not {target!r}.")
        self.spark = spark
        self.root = Location(spark, root).uri
        self.target = target
        self.name = name
        self.folder = f"{self.root}/{target}"
        self._catalog = (
            Catalog(spark, f"{_validate_name(name)}_{target}", self.folder)
            if name
            else None
        )
        self._manifests: dict[str, ManifestLog] = {}
        self._scans: dict[str, tuple[int, DataFrame]] = {}
        self._written: dict[UniqueFolder, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary dev warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), name=None)

    def for_target(self, target: str) -> "Warehouse":
        return Warehouse(self.spark, self.root, target, self.name)

    def exists(self, table: str) -> bool:
        return self._current(table).number > 0

    def names(self) -> list[str]:
        """List the names of the tables and views in this target."""
        candidates = (
            name
            for name in Location(self.spark, self.folder).names()
            if _NAME_PATTERN.fullmatch(name)
        )
        return [
            name
            for name in candidates
            if self._current(name).columns or self._current(name).query
        ]

    def attach(self) -> "Warehouse":
        """Register existing tables and views in this session's catalog for SQL queries. No files are modified."""
        for name in self.names():
            self._announce(name, self._current(name))
        return self

    def months(self, table: str) -> set[date]:
        """Return the months of a month-partitioned table from its manifest, without scanning data."""
        partition_values = {
            folder.rpartition("=")[2] for folder in self._current(table).folders
        }
        return set(map(date.fromisoformat, partition_values - {NULL_PARTITION}))

    def last_batch(self, table: str, source: str) -> int | None:
        """Return the number of the last batch committed to ``table`` from ``source``, if any."""
        return self._current(table).batches.get(source)

    def read(self, table: str, or_empty: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table or view; later writes don't change the result.

        If the table is missing, return an empty DataFrame with the schema of ``or_empty`` when provided,
        and raise ``MissingInputError`` otherwise.
        """
        manifest = self._current(table)
        if manifest.number == 0:
            if or_empty is None:
                raise MissingInputError(
                    f"{self.folder} has no table {table}; run the job that builds it first."
                )
            return or_empty.limit(0)
        if manifest.query:
            return self.query(manifest.query)
        # Creating a scan triggers a file listing, so cache it per table version.
        cached_version, scan = self._scans.get(table, (0, None))
        if cached_version != manifest.number:
            scan = self._scan(table, manifest)
            self._scans[table] = manifest.number, scan
        return scan

    def query(self, query: str) -> DataFrame:
        """Run Spark SQL that refers to this target's tables as ``{table}``."""
        return self.spark.sql(
            query, **{name: self.read(name) for name in _get_referenced_tables(query)}
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        by_month: bool = False,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the table with ``df`` and reset its batch history."""
        self._write(table, df, by_month, batch, keep=None)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.replace(table, df)
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        by_month: bool = False,
        batch: Batch | None = None,
    ) -> None:
        """Append ``df`` to the table."""
        self._write(table, df, by_month, batch, keep=lambda folder: True)

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        months: Collection[date | None],
        *,
        batch: Batch | None = None,
    ) -> None:
        """Drop the partitions for ``months`` and append ``df``. Other partitions aren't rewritten."""
        replaced_suffixes = tuple(
            f"/period_date={month or NULL_PARTITION}" for month in months
        )
        self._write(
            table,
            df,
            True,
            batch,
            keep=lambda folder: not folder.endswith(replaced_suffixes),
        )

    def is_fragmented(self, table: str) -> bool:
        """Return whether any partition (or the whole table, if unpartitioned) spans multiple writes."""
        partitions = [
            folder.partition("/")[2] for folder in self._current(table).folders
        ]
        return len(set(partitions)) < len(partitions)

    def compact(self, table: str) -> None:
        """Compact a fragmented table into evenly sized files, preserving its batch history."""
        by_month = self._current(table).by_month
        rebalanced_df = self.read(table).hint(
            "rebalance", *(["period_date"] if by_month else [])
        )
        self._write(table, rebalanced_df, by_month, None, keep=lambda folder: False)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. It always reflects the current version of its source tables."""
        self._commit(name, Manifest(self._current(name).number + 1, query=query))

    def note(self, name: str, batch: Batch) -> None:
        """Mark ``batch`` as committed for ``name`` without writing data. ``name`` need not be a table."""
        current = self._current(name)
        updated = dataclasses.replace(
            current, number=current.number + 1, batches=current.batches | dict([batch])
        )
        self._manifests_of(name).add(updated)

    def unused_folders(self, table: str, versions: int = 1) -> list[str]:
        """List folders not referenced by the table's last ``versions`` versions, for its owner to clean up."""
        referenced = self._used_writes(table, versions)
        write_folders = [
            name
            for name in self._location(table).names()
            if name.startswith(f"{WRITE_ID}=")
        ]
        return [
            f"{self.folder}/{table}/{name}"
            for name in write_folders
            if name not in referenced
        ]

    def release_superseded(self) -> list[UniqueFolder]:
        """Return and stop tracking the folders this instance wrote that their tables no longer reference."""
        referenced = {
            table: self._used_writes(table) for table in set(self._written.values())
        }
        superseded = [
            folder
            for folder, table in self._written.items()
            if folder.name not in referenced[table]
        ]
        for folder in superseded:
            del self._written[folder]
        return superseded

    def _write(
        self,
        table: str,
        df: DataFrame,
        by_month: bool,
        batch: Batch | None,
        keep: Callable[[str], bool] | None,
    ) -> None:
        current = self._current(table)
        if batch and current.holds(batch):
            return
        columns = dict(df.dtypes)
        folders, batches = (
            (list(filter(keep, current.folders)), current.batches) if keep else ([], {})
        )
        if folders and (columns, by_month) != (current.columns, current.by_month):
            raise ValueError(
                f"The rows don't have the columns and partitioning of the table {table}."
            )

        folder = UniqueFolder(self._location(table), f"{WRITE_ID}=")
        try:
            df.write.parquet(
                folder.uri,
                mode="append",
                partitionBy="period_date" if by_month else None,
            )
        except Exception:
            folder.remove()
            raise
        if by_month:
            folders += [
                f"{folder.name}/{month}"
                for month in folder.names()
                if month.startswith("period_date=")
            ]
        else:
            folders.append(folder.name)
        batches = batches | dict([batch] if batch else [])
        self._commit(
            table, Manifest(current.number + 1, columns, folders, by_month, batches)
        )
        self._written[folder] = table

    def _commit(self, table: str, manifest: Manifest) -> None:
        self._manifests_of(table).add(manifest)
        self._announce(table, manifest)

    def _announce(self, table: str, manifest: Manifest) -> None:
        if self._catalog:
            self._register(table, manifest)
        elif manifest.query:
            self.read(table).createOrReplaceTempView(f"scratch_{table}")

    def _register(self, table: str, manifest: Manifest) -> None:
        if manifest.query:
            sources = {
                name: self._catalog.qualified(name)
                for name in _get_referenced_tables(manifest.query)
            }
            for name in filterfalse(self._catalog.has, sources):
                self._register(name, self._current(name))
            self._catalog.register_view(table, manifest.query.format(**sources))
        else:
            self._catalog.register_table(table, manifest)

    def _scan(self, table: str, manifest: Manifest) -> DataFrame:
        reader = self.spark.read.schema(get_schema_ddl(manifest))
        if manifest.by_month:
            reader = reader.option("basePath", f"{self.folder}/{table}")
        paths = [f"{self.folder}/{table}/{folder}" for folder in manifest.folders]
        return reader.parquet(*paths).selectExpr(*map(quoted, manifest.columns))

    def _location(self, table: str) -> Location:
        return Location(self.spark, f"{self.folder}/{_validate_name(table)}")

    def _manifests_of(self, table: str) -> ManifestLog:
        if table not in self._manifests:
            self._manifests[table] = ManifestLog(self._location(table))
        return self._manifests[table]

    def _current(self, table: str) -> Manifest:
        return self._manifests_of(table).current()

    def _used_writes(self, table: str, versions: int = 1) -> set[str]:
        manifests = self._manifests_of(table).last(versions)
        return {
            folder.partition("/")[0]
            for manifest in manifests
            for folder in manifest.folders
        }


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a usable name: letters, digits and inner underscores only."
        )
    return name


def _get_referenced_tables(query: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(query) if name}

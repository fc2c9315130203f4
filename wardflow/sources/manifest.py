"""Versioned manifests that track which folders make up a table.

Spark's overwrite mode deletes a table before writing the new data, so a failed job would leave
nothing to read. Instead, each write goes to a new folder and is committed by a small JSON manifest
that lists the active folders::

    <table>/write_id=<id>/[period_date=<month>/]part-*.parquet
    <table>/_manifests/<number>.json
"""

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from wardflow.sources.filesystem import Location

WRITE_ID = "write_id"
# The partition value Spark uses for rows with a null month.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Identifies an input batch. A table tracks the last batch number committed from each source."""

    source: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table (its schema and Parquet folders) or a view (its query)."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    by_month: bool = False
    batches: dict[str, int] = field(default_factory=dict)
    query: str | None = None

    def holds(self, batch: Batch) -> bool:
        return (
            batch.source in self.batches and self.batches[batch.source] >= batch.number
        )


class ManifestLog:
    """A table's commit log. The manifest with the highest version number is the current one."""

    def __init__(self, table_folder: Location):
        self.table_folder = table_folder
        self._folder = table_folder / "_manifests"
        file_names = [name for name in self._folder.names() if name.endswith(".json")]
        self._known = (
            self._load(self._folder / file_names[-1]) if file_names else Manifest()
        )

    def current(self) -> Manifest:
        manifest = self._known
        while (next_file := self._file(manifest.number + 1)).exists():
            manifest = self._known = self._load(next_file)
        return manifest

    def last(self, count: int) -> list[Manifest]:
        """Return the current manifest, followed by up to ``count - 1`` previous versions."""
        current = self.current()
        previous_versions = range(max(current.number - count + 1, 1), current.number)
        return [
            current,
            *(self._load(self._file(version)) for version in previous_versions),
        ]

    def add(self, manifest: Manifest) -> None:
        """Commit ``manifest``. Fails if another writer has already committed the same version."""
        self._file(manifest.number).create_text(json.dumps(asdict(manifest)))
        self._known = manifest

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010}.json"

    @staticmethod
    def _load(file: Location) -> Manifest:
        return Manifest(**json.loads(file.read_text()))

"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and covers one table only.
Here every write goes to a new directory, and a small manifest, written last, lists the current
directories::

    <location>/reviews/0000000002-9f3c.../part-*.parquet
    <location>/_versions/0000000002.json
    <location>/_current.json

``_current.json`` is a copy of the latest manifest, giving external tools a fixed entry point.
A failed or rejected job publishes nothing, so readers continue to see the previous version.
Superseded directories are left to the owner's retention policy; this module never deletes them.
"""

import json
import uuid
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starsift.errors import ConcurrentWriteError, MissingInputError
from starsift.schemas import Schema, to_ddl
from starsift.sources.filesystem import Location
from starsift.sources.formats import build_reader, write_new

# Partition column that separates revisions within each partition of an export.
REVISION = "revision"

_DATA_FOLDERS = (f"*/{'[0-9]' * 10}-*", f"*/*=*/*=*/{REVISION}=*")


@dataclass
class Table:
    """A table's manifest entry. ``folders`` are relative to the output root, unless adopted."""

    file_format: str
    schema: dict[str, str]
    folders: list[str]


class Snapshot:
    """The current version of an output. Other readers see no changes until :meth:`publish`.

    Besides ``tables``, a version has free-form metadata in ``notes``, and ``attachments``: other
    directories that it depends on, such as a trained model.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        manifest = self._newest_manifest()
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.attachments: list[str] = manifest.get("attachments", [])
        self.tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def paths(self, name: str) -> list[str]:
        """Return a table's data paths, for tools that read the files directly."""
        if name not in self.tables:
            raise MissingInputError(
                f"No table '{name}' has been published at {self.location}."
            )
        return [
            f"{self.location}/{folder}" if folder.startswith(f"{name}/") else folder
            for folder in self.tables[name].folders
        ]

    def live_folders(self) -> list[str]:
        """Return the data directories referenced by this version. All others are superseded."""
        folders = [path for name in self.tables for path in self.paths(name)]
        folders += [f"{self.location}/{folder}" for folder in self.attachments]
        if not folders:
            raise MissingInputError(f"No data has been published at {self.location}.")
        return folders

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data directories for a retention job to delete.

        Uncommitted directories of the next version are excluded, as a job may be writing to them.
        """
        referenced = {
            folder for table in self.tables.values() for folder in table.folders
        }
        referenced.update(self.attachments)
        superseded = []
        for pattern in _DATA_FOLDERS:
            for path in Location(self.spark, self.location).matches(pattern):
                folder = "/".join(path.split("/")[-len(pattern.split("/")) :])
                version = int(
                    folder.rpartition("/")[2].removeprefix(f"{REVISION}=")[:10]
                )
                if folder not in referenced and version <= self.version:
                    superseded.append(f"{self.location}/{folder}")
        return superseded

    def read(self, name: str, newest: int | None = None) -> DataFrame:
        """Read a table, optionally limited to its last ``newest`` appends."""
        paths = self.paths(name)[-newest:] if newest else self.paths(name)
        table = self.tables[name]
        return (
            build_reader(self.spark, table.file_format)
            .schema(to_ddl(table.schema))
            .load(paths)
        )

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace a table's contents with ``df``."""
        folder = self.write_folder(name, df, file_format)
        self.tables[name] = Table(file_format, dict(df.dtypes), [folder])

    def append(self, name: str, df: DataFrame, superseding: int = 0) -> None:
        """Append ``df`` to a table, replacing its last ``superseding`` appends."""
        table = self.tables.setdefault(name, Table("parquet", dict(df.dtypes), []))
        retained_folders = (
            table.folders[:-superseding] if superseding else table.folders
        )
        table.folders = [
            *retained_folders,
            self.write_folder(name, df, table.file_format),
        ]

    def adopt(self, name: str, parquet_path: str, schema: Schema) -> None:
        """Register existing Parquet files as a table. They are never copied or modified."""
        paths = Location(self.spark, parquet_path).matches()
        if not paths:
            raise MissingInputError(f"Missing input {parquet_path}.")
        self.tables[name] = Table("parquet", dict(schema), paths)

    def new_revision(self) -> str:
        """Return a directory name unique to this write attempt for the next version."""
        return f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def new_folder(self, name: str) -> str:
        """Return the relative path for a new revision of ``name``."""
        return f"{name}/{self.new_revision()}"

    def write_folder(self, name: str, df: DataFrame, file_format: str) -> str:
        """Write ``df`` to a new directory under the output root and return its relative path."""
        folder = self.new_folder(name)
        write_new(df, f"{self.location}/{folder}", file_format)
        return folder

    def publish(self) -> None:
        """Commit all changes atomically, failing if another job has published in the meantime."""
        version = self.version + 1
        manifest = {
            "version": version,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "attachments": self.attachments,
            "notes": self.notes,
        }
        manifest_json = json.dumps(manifest, indent=1)
        if not self._manifest(version).create_text(manifest_json):
            raise ConcurrentWriteError(
                f"Another job changed {self.location}; run this one again."
            )
        self.version = version
        self._pointer().rewrite_text(manifest_json)

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/_versions/{version:010d}.json")

    def _pointer(self) -> Location:
        return Location(self.spark, f"{self.location}/_current.json")

    def _newest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest, listing versions if the pointer is absent, partial or stale."""
        pointer = self._pointer()
        with suppress(ValueError, Py4JJavaError):
            manifest = json.loads(pointer.read_text()) if pointer.exists() else None
            if manifest and not self._manifest(manifest["version"] + 1).exists():
                return manifest
        latest_path = Location(self.spark, self.location).last_match("_versions/*.json")
        return (
            json.loads(Location(self.spark, latest_path).read_text())
            if latest_path
            else {}
        )

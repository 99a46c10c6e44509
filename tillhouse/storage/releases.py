"""Publish several tables atomically, so that readers see either the old set or the new one.

Releases alternate between blue and green folders. The next release is staged in the inactive folder
and goes live when an empty marker file is created. No folder is renamed, which also suits object
stores, and at most two copies are kept. Assumes a single writer.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage import files
from tillhouse.storage.tables import Table

SLOTS = ("blue", "green")
_LOAD_ID_PATTERN = r"[A-Za-z0-9_.-]+"
_MARKER_PATTERN = re.compile(rf"(\d+)-({_LOAD_ID_PATTERN})")


@dataclass(frozen=True)
class Release:
    """A versioned set of tables written by a single load."""

    spark: SparkSession
    folder: str
    file_format: str
    number: int
    load_id: str

    def table(self, name: str) -> Table:
        """Return a handle to the named table in this release's folder."""
        return Table(self.spark, f"{self.folder}/{name}", self.file_format)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table unless a previous attempt of the same load already completed it."""
        return self.table(name).write_once(df, self.load_id)

    def has(self, name: str) -> bool:
        """Return whether the table belongs to this release. Stale tables from older releases don't count."""
        return self.table(name).holds(self.load_id)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, raising ``LookupError`` if it isn't part of this release."""
        if not self.has(name):
            raise LookupError(f"release {self.number} has no table {name}")
        return self.table(name).read(schema)


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases under one root folder."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def live(self) -> Release | None:
        """Return the latest committed release, if any."""
        names = files.list_names(self.spark, f"{self.root}/_releases")
        markers = [
            (int(match[1]), match[2])
            for match in map(_MARKER_PATTERN.fullmatch, names)
            if match
        ]
        return self._release(*max(markers)) if markers else None

    def stage(self, load_id: str) -> Release:
        """Return the next release, which is invisible to readers until ``commit``."""
        live = self.live()
        return self._release(live.number + 1 if live else 0, validate_load_id(load_id))

    def commit(self, release: Release) -> None:
        """Publish a staged release as the live one."""
        files.create_marker(
            self.spark, f"{self.root}/_releases/{release.number:010d}-{release.load_id}"
        )

    def leftovers(self, exclude: Collection[str]) -> list[Table]:
        """Return tables completed by previous or interrupted loads in either slot, except those in ``exclude``."""
        folders = [f"{self.root}/{slot}" for slot in SLOTS]
        entries = [
            (folder, name)
            for folder in folders
            for name in files.list_names(self.spark, folder, "[!_.]*")
        ]
        tables = [
            Table(self.spark, f"{folder}/{name}", self.file_format)
            for folder, name in entries
            if name not in exclude
        ]
        return [table for table in tables if table.load_id()]

    def _release(self, number: int, load_id: str) -> Release:
        folder = f"{self.root}/{SLOTS[number % len(SLOTS)]}"
        return Release(self.spark, folder, self.file_format, number, load_id)


def validate_load_id(load_id: str) -> str:
    """Validate that the load ID is safe to use in a file name and return it."""
    if not re.fullmatch(_LOAD_ID_PATTERN, load_id):
        raise ValueError(
            f"a load id may hold letters, digits, '_', '.' and '-' only: {load_id!r}"
        )
    return load_id

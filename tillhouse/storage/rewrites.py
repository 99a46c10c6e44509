"""Crash-safe overwrite of a table with rows derived from that same table.

An overwrite first clears the target folder, so the new rows are kept in a staging table until the
overwrite completes. The staging table is marked with the ID of the load being replaced.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.storage.tables import Table

_UNMARKED = "unmarked"


@dataclass(frozen=True)
class StagedRewrite:
    """Rewrites ``table`` through the Parquet staging table ``spare``."""

    table: Table
    spare: Table

    def run(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Call ``resume`` before reading the table to build ``df``."""
        self.stage(df)
        self.commit()

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage the new rows and return them, readable until ``commit``. ``resume`` ignores uncommitted rows."""
        return self.spare.write(df)

    def commit(self) -> None:
        """Overwrite the table with the staged rows."""
        self.spare.mark(self.table.load_id() or _UNMARKED)
        self.resume()

    def resume(self) -> None:
        """Finish an interrupted rewrite unless a later load replaced the table, then clear the staging table."""
        replaced_load_id = self.spare.load_id()
        if replaced_load_id is None:
            return
        if self.table.load_id() in (None, replaced_load_id):
            self.table.write_once(self.spare.read(), f"rewrite-{uuid.uuid4().hex}")
        self.spare.write(self.spare.spark.range(0))

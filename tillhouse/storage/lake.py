"""The folder layout of the bronze, silver and gold layers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import CLEANED_TYPES, INGEST_METADATA_TYPES
from tillhouse.storage.releases import ReleaseStore
from tillhouse.storage.tables import Table
from tillhouse.storage.workspace import make_unique_path

BRONZE_TABLE = "retail_sales"
SILVER_TABLE = "cleaned_sales"


@dataclass(frozen=True)
class Lake:
    """A data lake with tables under ``<root>/<layer>/<name>``, all in one file format."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> "Lake":
        """Return a new, empty lake in the cluster's shared folder."""
        return cls(spark, make_unique_path(spark, "lake"), file_format)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return a standalone table that is overwritten independently of the others."""
        return Table(self.spark, self.path(layer, name), self.file_format)

    @property
    def bronze(self) -> Table:
        """The raw table, with every input row as received."""
        return self.table("bronze", BRONZE_TABLE)

    @property
    def silver(self) -> Table:
        """The cleaned table, with one row per order."""
        return self.table("silver", SILVER_TABLE)

    @property
    def gold(self) -> ReleaseStore:
        """The star schema, whose tables are published together atomically."""
        return ReleaseStore(self.spark, self.path("gold", "star"), self.file_format)

    def read_tables(self, gold_names: Iterable[str]) -> dict[str, DataFrame]:
        """Read bronze, silver and the requested gold tables found in the live release, with typed columns."""
        live = self.gold.live()
        gold_dfs = {
            name: live.table(name).read_typed(CLEANED_TYPES)
            for name in gold_names
            if live and live.has(name)
        }
        upstream_dfs = {
            BRONZE_TABLE: self.bronze.read_typed(INGEST_METADATA_TYPES),
            SILVER_TABLE: self.silver.read_typed(CLEANED_TYPES),
        }
        return upstream_dfs | gold_dfs

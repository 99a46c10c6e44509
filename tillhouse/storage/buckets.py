"""Parquet tables bucketed and sorted by a key, so that joins on that key don't shuffle them.

Spark only tracks bucketing in its catalog, so a folder is temporarily registered as an external table
to write it or plan a scan. The bucket count is stored in a marker file in the folder, so any session
can read the table regardless of its catalog or shuffle partition count.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.parallel import shuffle_partitions
from tillhouse.storage import files
from tillhouse.storage.tables import Table

_BUCKETS_MARKER = "_BUCKETS_"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A table with one bucket per shuffle partition of the session that wrote it. The key must not be skewed."""

    key: str

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table, falling back to a plain read if it was written without bucketing."""
        markers = files.list_names(self.spark, self.path, f"{_BUCKETS_MARKER}*")
        if not markers:
            return super().read(schema)
        schema_ddl = (schema or super().read().schema).toDDL()
        num_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        bucket_spec = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {num_buckets} BUCKETS"
        with self._catalog_name() as table_name:
            ddl = f"CREATE TABLE {table_name} ({schema_ddl}) USING {self.file_format} {bucket_spec} LOCATION :folder"
            self.spark.sql(ddl, {"folder": files.qualify_path(self.spark, self.path)})
            return self.spark.table(table_name)

    def _save(
        self, df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        if partition_by:
            raise ValueError("a bucketed table has no partition folders")
        num_buckets = min(
            shuffle_partitions(self.spark),
            int(self.spark.conf.get(_MAX_BUCKETS_SETTING)),
        )
        # Bucketing and shuffling use the same hash function, so each task writes one file.
        writer = (
            df.repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name,
                self.file_format,
                "overwrite",
                path=files.qualify_path(self.spark, path),
            )
        files.create_marker(self.spark, f"{path}/{_BUCKETS_MARKER}{num_buckets}")

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"spark_catalog.default.tillhouse_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            # The table is external, so dropping it doesn't delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Parquet tables updated in numbered batches that commit atomically across all tables of a job.

A batch writes one new folder per table and then creates a commit marker. Readers only see committed
batches, so a partially written batch is invisible and safe to retry, and an already committed batch
is skipped. A batch never rewrites committed files. Assumes a single writer.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lead, lit
from pyspark.sql.types import LongType, StructType

from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    prefilter_by_key_ranges,
    semi_join,
    bucketed_semi_join,
    bucketed_anti_join,
)
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.sieve import single_bit_mask
from tillhouse.schemas import extend_schema
from tillhouse.storage import files
from tillhouse.storage.buckets import BucketedTable
from tillhouse.storage.releases import Release, ReleaseStore
from tillhouse.storage.tables import Table

COMPACT_EVERY = 64
# Maximum number of consecutive batches in a bitmask, at one bit each in a positive long.
MASK_BATCHES = 62

# A filter that evaluates each row independently of the others.
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchLog:
    """Commit log for the tables under one root folder."""

    spark: SparkSession
    root: str

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name)
            for name in files.list_names(self.spark, f"{self.root}/_commits")
            if name.isdigit()
        )

    def apply(
        self, write_tables: Callable[[int], object], batch: int | None = None
    ) -> bool:
        """Write and commit a batch, by default the next one. Return False if it is already committed.

        ``write_tables`` receives the batch ID and must write every table tracked by the log.
        """
        committed = self.committed()
        if batch is None:
            batch = committed[-1] + 1 if committed else 0
        elif batch in committed:
            return False
        write_tables(batch)
        files.create_marker(self.spark, f"{self.root}/_commits/{batch:012d}")
        return True


@dataclass(frozen=True)
class AppendTable:
    """An append-only table made up of all committed batches."""

    log: BatchLog
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch's rows and return them. They become visible to ``read`` once the batch is committed."""
        return Table(self.log.spark, self.folder(batch)).write(df.to(self.schema))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            self.folder(batch)
            for batch in (self.log.committed() if batches is None else batches)
        ]
        if not folders:
            return literal_rows(self.log.spark, [], self.schema)
        return self.log.spark.read.schema(self.schema).parquet(*folders)

    def latest(self) -> DataFrame:
        """Read the last committed batch. Intended for small tables that every batch writes in full."""
        return self.read(self.log.committed()[-1:])

    def folder(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.log.root}/{self.name}/batch={batch}"


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed rows, and reads merge them with the base (the first batch or
    the latest snapshot). A new snapshot is taken every ``compact_every`` batches. Files are sorted
    by the last key column to enable data skipping on key lookups.
    """

    def __init__(
        self,
        log: BatchLog,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.log = log
        self.keys = list(keys)
        self.compact_every = compact_every
        self._batches = AppendTable(log, name, extend_schema(schema, _batch=LongType()))
        self._snapshots = ReleaseStore(log.spark, f"{log.root}/{name}_snapshots")

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Upsert a batch's rows, which must be unique by key, and return them."""
        batch_df = df.withColumn("_batch", lit(batch).cast("bigint")).to(
            self._batches.schema
        )
        committed = self.log.committed()
        folder = self._batches.folder(batch)
        table = Table(self.log.spark, folder) if committed else self._base_table(folder)
        stored_df = table.write(batch_df.sortWithinPartitions(self.keys[-1]))
        if (
            len(_get_batches_after_base(self._snapshots.live(), committed))
            >= self.compact_every
        ):
            self.compact()
        return stored_df.drop("_batch")

    def read(
        self, pending_batch: int | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the current row per key, including the written but uncommitted ``pending_batch`` if given.

        ``row_filter`` filters the result. It is applied to the base before the merge to reduce the join input.
        """
        return self._current(pending_batch, row_filter).drop("_batch")

    def versions(self, batches: range) -> DataFrame:
        """Return each row version that was current after any of up to ``MASK_BATCHES`` consecutive batches.

        Each version appears once. Bit ``i`` of ``current_in`` is set if it was current after ``batches[i]``.
        """
        if len(batches) > MASK_BATCHES:
            raise ValueError(f"at most {MASK_BATCHES} batches can be read at once")
        snapshot = self._snapshots.live()
        batch_ids = [batch for batch in self.log.committed() if batch < batches.stop]
        if snapshot and int(snapshot.load_id) <= batches.start:
            base_df = snapshot.table("rows").read(self._batches.schema)
            df = base_df.unionByName(
                self._batches.read(_get_batches_after_base(snapshot, batch_ids))
            )
        else:
            df = self._batches.read(batch_ids)

        def bitmask_before(batch: Column) -> Column:
            return single_bit_mask(greatest(batch - batches.start, lit(0))) - 1

        replaced_in = lead("_batch", default=batches.stop).over(
            Window.partitionBy(*self.keys).orderBy("_batch")
        )
        df = df.withColumn(
            "current_in", bitmask_before(replaced_in) - bitmask_before(col("_batch"))
        )
        return df.filter("current_in != 0").drop("_batch")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        if not self.log.committed():
            return self.read()
        base_df, delta_batches = self._parts()
        stored_df = (
            base_df.unionByName(self._batches.read(delta_batches))
            if delta_batches
            else base_df
        )
        versions_df = self._with_keys(
            prefilter_by_keys(
                prefilter_by_key_ranges(stored_df, keys_df, self.keys[-1]),
                keys_df,
                self.keys,
            ),
            keys_df,
        )
        return (
            keep_last(versions_df, self.keys, "_batch")
            if delta_batches
            else versions_df
        ).drop("_batch")

    def compact(self) -> None:
        """Compact the committed batches into a snapshot. Batch folders are retained as table history."""
        delta_batches = _get_batches_after_base(
            self._snapshots.live(), self.log.committed()
        )
        if delta_batches:
            snapshot = self._snapshots.stage(str(delta_batches[-1]))
            current_df = self._current().sortWithinPartitions(self.keys[-1])
            self._base_table(snapshot.table("rows").path).write_once(
                current_df, snapshot.load_id
            )
            self._snapshots.commit(snapshot)

    def _parts(self, pending_batch: int | None = None) -> tuple[DataFrame, list[int]]:
        """Return the base rows and the IDs of the batches written after the base."""
        snapshot = self._snapshots.live()
        batches = self.log.committed() + (
            [] if pending_batch is None else [pending_batch]
        )
        if not batches:
            return self._batches.read([]), []
        folder = (
            snapshot.table("rows").path
            if snapshot
            else self._batches.folder(batches[0])
        )
        return self._base_table(folder).read(
            self._batches.schema
        ), _get_batches_after_base(snapshot, batches)

    def _current(
        self, pending_batch: int | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        base_df, delta_batches = self._parts(pending_batch)
        base_df = row_filter(base_df) if row_filter else base_df
        if not delta_batches:
            return base_df
        changes_df = self._batches.read(delta_batches)
        unchanged_df = self._without_keys(base_df, changes_df)
        latest_changes_df = (
            keep_last(changes_df, self.keys, "_batch")
            if len(delta_batches) > 1
            else changes_df
        )
        return unchanged_df.unionByName(
            row_filter(latest_changes_df) if row_filter else latest_changes_df
        )

    def _base_table(self, folder: str) -> Table:
        return Table(self.log.spark, folder)

    def _with_keys(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return semi_join(stored_df, keys_df, self.keys)

    def _without_keys(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return null_safe_join(
            stored_df, keys_df.select(*self.keys), self.keys, "left_anti"
        )


class BucketedKeyedTable(KeyedTable):
    """A large keyed table whose base is bucketed by its single key column.

    Merges and reads shuffle only the changed keys, even when there are too many to broadcast.
    """

    def _base_table(self, folder: str) -> Table:
        (key,) = self.keys
        return BucketedTable(self.log.spark, folder, key=key)

    def _with_keys(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return bucketed_semi_join(stored_df, keys_df, *self.keys)

    def _without_keys(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return bucketed_anti_join(stored_df, keys_df, *self.keys)


def _get_batches_after_base(
    snapshot: Release | None, committed: list[int]
) -> list[int]:
    # A snapshot's load ID is the ID of the last batch it includes.
    return (
        [batch for batch in committed if batch > int(snapshot.load_id)]
        if snapshot
        else committed[1:]
    )

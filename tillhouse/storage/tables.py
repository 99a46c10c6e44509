"""Tables stored as folders of Parquet or CSV files."""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StringType, StructType

from tillhouse.operators.task_size import ROW_GROUP_BYTES
from tillhouse.schemas import build_schema
from tillhouse.storage import files

# Use RFC 4180 for reads and writes. Spark's defaults trim whitespace, escape with a backslash and
# truncate timestamps to milliseconds, so values would not round-trip.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files can't be split across tasks, so keep them small.
    "maxRecordsPerFile": 2_000_000,
}
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}
FORMAT_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": CSV_OPTIONS}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOAD_MARKER = "_LOAD_"
# Expected contents of a table folder: data files, partition folders, markers and checksums.
_TABLE_FILE_PATTERNS = ("part-*", "*=*", "_*", ".*.crc", ".spark-staging-*")


def is_in_dates(column: str, dates: Collection[dt.date | None]) -> Column:
    """Build a null-safe IN predicate for a date column. ``dates`` may include None; the result is never null."""
    date_literals = ", ".join(f"DATE'{date.isoformat()}'" for date in dates if date)
    predicates = (
        [f"`{column}` IS NOT NULL AND `{column}` IN ({date_literals})"]
        if date_literals
        else []
    )
    if None in dates:
        predicates.append(f"`{column}` IS NULL")
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class Table:
    """A table stored in a single folder."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(f"file_format must be one of {sorted(FORMAT_OPTIONS)}")

    @property
    def single_file(self) -> str:
        """The file name used when the table is exported as a single file."""
        return f"{self.path.rstrip('/').rpartition('/')[2]}.{self.file_format}"

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. CSV columns are strings unless a schema is provided."""
        reader = self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return (reader.schema(schema) if schema else reader).load(self.path)

    def read_typed(self, column_types: Mapping[str, DataType]) -> DataFrame:
        """Read the table. CSV columns come from the header and are strings unless listed in ``column_types``."""
        df = self.read()
        if self.file_format != "csv":
            return df
        return self.read(
            build_schema(
                **{name: column_types.get(name, StringType()) for name in df.columns}
            )
        )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return the stored rows. Fails if the folder contains unrelated files."""
        if not files.contains_only(
            self.spark, self.path, [*_TABLE_FILE_PATTERNS, self.single_file]
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not part of a table"
            )
        self._save(df, self.path, partition_by, "static")
        return self.read(df.schema).select(df.columns)

    def create(self, df: DataFrame) -> None:
        """Write a new table. Fails if the folder already exists."""
        df.write.save(
            self.path,
            self.file_format,
            "errorifexists",
            **FORMAT_OPTIONS[self.file_format],
        )

    def replace_dates(
        self, df: DataFrame, column: str, dates: Collection[dt.date | None]
    ) -> None:
        """Overwrite the given partitions of a date-partitioned table, leaving the others unchanged.

        Dynamic partition overwrite only replaces partitions that receive rows, so an existing
        partition in ``dates`` that receives none is overwritten with an empty file.
        """
        incoming_dates = {row[0] for row in df.select(column).distinct().collect()}
        if not incoming_dates <= set(dates):
            raise ValueError(
                f"rows lie outside the partitions to replace: {incoming_dates - set(dates)}"
            )
        if incoming_dates:
            self._save(df, self.path, [column], "dynamic")
        existing_names = files.list_names(self.spark, self.path)
        for date in set(dates) - incoming_dates:
            partition_name = f"{column}={date.isoformat() if date else NULL_PARTITION}"
            if partition_name in existing_names:
                empty_df = self.spark.range(0).select(
                    [
                        lit(None).cast(field.dataType).alias(field.name)
                        for field in df.drop(column).schema
                    ]
                )
                self._save(empty_df, f"{self.path}/{partition_name}", (), "static")

    def holds(self, load_id: str) -> bool:
        """Return whether the table contains the complete output of the given load."""
        return files.exists(self.spark, self._marker(load_id))

    def load_id(self) -> str | None:
        """Return the load ID from the table's completion marker, if any."""
        markers = files.list_names(self.spark, self.path, f"{_LOAD_MARKER}*")
        return markers[0].removeprefix(_LOAD_MARKER) if markers else None

    def write_once(
        self, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` idempotently per load ID and return the stored rows.

        The completion marker is created inside the table folder after the write commits, so partial
        output never has one and the next overwrite removes it.
        """
        if self.holds(load_id):
            return self.read(df.schema)
        stored_df = self.write(df, partition_by)
        self.mark(load_id)
        return stored_df

    def mark(self, load_id: str) -> None:
        """Create the completion marker for the given load."""
        files.create_marker(self.spark, self._marker(load_id))

    def _marker(self, load_id: str) -> str:
        return f"{self.path}/{_LOAD_MARKER}{load_id}"

    def _save(
        self, df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        if partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            df = df.hint("rebalance", *partition_by)
        options = {
            **FORMAT_OPTIONS[self.file_format],
            "partitionOverwriteMode": overwrite_mode,
        }
        df.write.save(
            path, self.file_format, "overwrite", list(partition_by) or None, **options
        )

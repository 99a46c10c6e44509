"""Read a folder of text files as numbered lines, and write archived lines to a landing folder.

A folder may contain plain files, or files delivered in chunks under
``file_name=<name>/first_line=<n>/``. Chunking lets multiple tasks write one large file in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from tillhouse.operators.literals import literal_rows
from tillhouse.operators.parallel import shuffle_partitions
from tillhouse.sources.csv_spans import join_quoted_lines
from tillhouse.sources.landing import create_landing_reader
from tillhouse.storage.tables import NULL_PARTITION
from tillhouse.storage.workspace import materialize

# Files with at most this many lines are never chunked.
MIN_CHUNK_LINES = 10_000
_TEXT_SCHEMA = "line string"
_CHUNK_PATH_PATTERN = r"/file_name=([^/]*)/first_line=(-?[0-9]+)/[^/]*\z"
_SPLIT_KEYS = ["_path", "_start"]
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# Chunks escape an embedded LF as a byte that is invalid in UTF-8, so it isn't read as a line terminator.
_EMBEDDED_LF_PLACEHOLDER = "string(X'FF')"


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read all lines under a folder, adding ``file_name``, ``line_no`` and ``ingest_seq``.

    ``ingest_seq`` orders lines by file name, then line number. Lines end with LF, CR or CRLF
    unless ``line_end`` is set. A first pass counts the lines in each split, so they can be numbered
    on read without materializing a copy.
    """
    lines = _with_row_ids(_scan_in_fixed_splits(spark, folder, line_end))
    # This unpartitioned window has only one row per file split, a list Spark already holds to plan the scan.
    split_window = Window.orderBy("file_name", "_first_line", *_SPLIT_KEYS)
    splits = materialize(
        _summarize_splits(lines).withColumn(
            "_first_seq", F.sum("_lines").over(split_window) - col("_lines") + 1
        )
    )
    files_changed_error = raise_error(
        lit("the files changed after their lines were counted")
    )
    validated_id = when(
        expr("_id - _first_id BETWEEN 0 AND _lines - 1"), col("_id")
    ).otherwise(files_changed_error)
    ingest_seq = expr("_first_seq + _id - _first_id").alias("ingest_seq")
    numbered = lines.join(splits, _SPLIT_KEYS, "left").withColumn("_id", validated_id)
    return numbered.select(ingest_seq, "file_name", _line_no(), "line")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read files like ``read_lines``, allowing multiline quoted values. Records end with LF or CRLF.

    File splits are still read in parallel, and only lines of the same record are grouped together.
    Each record takes the number of its first line. A bare quote in an unquoted value is treated
    as a literal, and an unclosed quote invalidates only its own line.
    """
    return join_quoted_lines(materialize(read_lines(spark, folder, line_end="\n")))


def watch_lines(
    spark: SparkSession,
    folder: str,
    line_end: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the lines of each new file. Pass every micro-batch through ``with_line_numbers``."""
    reader = create_landing_reader(spark, _TEXT_SCHEMA, files_per_batch)
    return _with_split_metadata(
        reader.text(folder, lineSep=line_end, recursiveFileLookup=True)
    )


def with_line_numbers(batch: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` to a ``watch_lines`` micro-batch, whose splits are already fixed."""
    lines = _with_row_ids(batch)
    return lines.join(materialize(_summarize_splits(lines)), _SPLIT_KEYS).select(
        "file_name", _line_no(), "line"
    )


def write_landing_files(
    lines: DataFrame, folder: str, min_piece_lines: int = MIN_CHUNK_LINES
) -> None:
    """Append archived lines to a landing folder as LF-terminated files, preserving content and order.

    Chunk size is capped at a quarter of the lines per task or ``min_piece_lines``, whichever is larger.
    """
    lines_per_chunk = max(
        min_piece_lines, lines.count() // (4 * shuffle_partitions(lines.sparkSession))
    )
    chunk_window = Window.partitionBy(
        "file_name", floor((col("line_no") - 1) / lines_per_chunk)
    )
    (
        lines.withColumn("first_line", F.min("line_no").over(chunk_window))
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .select(
            "file_name",
            "first_line",
            replace("line", lit("\n"), expr(_EMBEDDED_LF_PLACEHOLDER)).alias("line"),
        )
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "first_line")
        .text(folder, lineSep="\n")
    )


def _scan_in_fixed_splits(
    spark: SparkSession, folder: str, line_end: str | None
) -> DataFrame:
    """Scan in a cloned session to pin split boundaries, which depend on the current config and core count."""
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    min_splits = (
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    scan_session.conf.set(_MIN_SPLITS_SETTING, min_splits)
    lines = _with_split_metadata(
        scan_session.read.schema(_TEXT_SCHEMA).text(
            folder, lineSep=line_end, recursiveFileLookup=True
        )
    )
    # A union uses the session of its left input, so this binds the result to the caller's session.
    return literal_rows(spark, [], lines.schema).union(lines)


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    is_escaped = col("line").contains(expr(_EMBEDDED_LF_PLACEHOLDER)) & col(
        "_metadata.file_path"
    ).rlike(_CHUNK_PATH_PATTERN)
    line = when(
        is_escaped, replace("line", expr(_EMBEDDED_LF_PLACEHOLDER), lit("\n"))
    ).otherwise(col("line"))
    return lines.withColumn("line", line).selectExpr(
        "line", "_metadata.file_path AS _path", "_metadata.file_block_start AS _start"
    )


def _with_row_ids(lines: DataFrame) -> DataFrame:
    # When assigned directly after the scan, IDs are consecutive within a split, even on task retries.
    return lines.withColumn("_id", monotonically_increasing_id())


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per file split with its file name, line count and first line number."""
    path = col("_path")
    chunk_start = regexp_extract(path, _CHUNK_PATH_PATTERN, 2).try_cast("bigint")
    # A file name in a chunk path is escaped twice: as a partition value, then as part of a URI.
    chunk_file_name = replace(
        _percent_decode(regexp_extract(path, _CHUNK_PATH_PATTERN, 1)),
        lit(NULL_PARTITION),
    )
    file_name = when(chunk_start.isNotNull(), chunk_file_name).otherwise(
        substring_index(path, "/", -1)
    )
    preceding_splits = (
        Window.partitionBy("_path")
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line = coalesce(chunk_start, lit(1)) + zeroifnull(
        F.sum("_lines").over(preceding_splits)
    )
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("_id").alias("_first_id"), count("*").alias("_lines")
    )
    return split_stats.withColumns(
        {"file_name": _percent_decode(file_name), "_first_line": first_line}
    )


def _line_no() -> Column:
    return expr("_first_line + _id - _first_id").alias("line_no")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))

"""Replay archived data through a streaming job, for example to rebuild its tables.

The archive is written to the landing directory in two chunks, and the job is restarted between them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.sources.csv_files import write_landing_files, watch_lines
from tillhouse.streaming.job import StreamJob, watch_messages


def replay_messages(job: StreamJob, messages: DataFrame, landing_dir: str) -> DataFrame:
    """Replay all messages in two chunks split by ``batch_date``, earlier dates first, and return the job's table."""
    batch_dates = sorted(
        row.batch_date for row in messages.select("batch_date").distinct().collect()
    )
    split_date = batch_dates[(len(batch_dates) - 1) // 2] if batch_dates else None
    in_first_chunk = col("batch_date") <= lit(split_date)
    for chunk_filter in (in_first_chunk, ~in_first_chunk):
        messages.filter(chunk_filter).write.mode("append").parquet(landing_dir)
        job.catch_up(watch_messages(job.spark, landing_dir))
    return job.read()


def replay_files(job: StreamJob, lines: DataFrame, landing_dir: str) -> DataFrame:
    """Replay all archived CSV files, about half of them at a time, and return the job's table."""
    in_first_chunk = xxhash64("file_name") < 0
    for chunk_filter in (in_first_chunk, ~in_first_chunk):
        write_landing_files(lines.filter(chunk_filter), landing_dir)
        job.catch_up(watch_lines(job.spark, landing_dir, line_end="\n"))
    return job.read()

"""Base classes for streaming jobs, providing a root folder for checkpoints and tables, and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.parallel import run_in_parallel
from tillhouse.schemas import ORDER_UPDATES_SCHEMA
from tillhouse.sources.landing import create_landing_reader
from tillhouse.storage.batches import AppendTable, BatchLog
from tillhouse.storage.tables import Table


def watch_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream order messages from the Parquet files in a landing folder."""
    return create_landing_reader(spark, ORDER_UPDATES_SCHEMA, files_per_batch).parquet(
        folder
    )


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to their tables exactly once.

    After a failure, Spark replays a micro-batch with the same batch ID. The batch log commits each ID
    once, atomically across all of the job's tables. No state is kept in memory, so a new instance with
    the same root folder resumes where the previous one stopped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.log = BatchLog(spark, root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations needed before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, df: DataFrame, batch: int) -> None:
        """Write one micro-batch to all of the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's main table as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if no interval is given."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        writer_with_trigger = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.option(
            "checkpointLocation", f"{self.log.root}/_progress"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and stop."""
        self.start(stream_df).awaitTermination()

    def commit(self, df: DataFrame, batch: int) -> None:
        """Process and commit a micro-batch, skipping replays of already committed batches."""
        if not self.log.apply(lambda batch_id: self.process(df, batch_id), batch):
            # Stateful operators only commit their state when their output is consumed.
            df.write.format("noop").mode("append").save()

    def write_together(
        self, batch: int, *outputs: tuple[AppendTable, DataFrame]
    ) -> None:
        """Write a batch's independent tables in parallel."""
        run_in_parallel(
            self.spark, lambda output: output[0].write(output[1], batch), outputs
        )


class MessageJob(StreamJob):
    """A job that deduplicates messages by ``update_seq``, no matter how often or how late they arrive.

    Seen messages are tracked in Spark's state store. The state never expires, because a watermark
    would also drop late messages.
    """

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
        deduplicated_df = timestamped_df.groupBy("update_seq").agg(
            first(struct(*stream_df.columns)).alias("message"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        return deduplicated_df.filter("is_new").select("message.*")

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that it can be reused without rerunning the stateful operator."""
        return Table(self.spark, f"{self.log.root}/staged_messages").write(df)

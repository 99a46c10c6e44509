"""Stream new files from a landing folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, Spark skips new files whose modification time is over a week older than the latest
# file's, which would drop deliveries copied in from an archive.
MAX_FILE_AGE = "36500d"


def create_landing_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file once. Files must appear atomically, e.g. via a rename."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

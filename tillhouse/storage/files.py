"""File operations that the DataFrame API doesn't provide, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def contains_only(spark: SparkSession, folder: str, patterns: Sequence[str]) -> bool:
    """Return whether every entry in a folder matches one of the glob patterns. True for a missing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join(patterns) + "}"
    )
    return len(fs.listStatus(hadoop_path, glob_filter)) == len(
        fs.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")

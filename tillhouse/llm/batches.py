"""Run Python functions on the executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.workspace import make_unique_path

# Intermediate arrays use dozens of bytes per byte of text. A text above this size gets its own slice.
SLICE_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Call ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    schema, arrow_schema = _resolve_schemas(schema)
    _ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _batch(columns, arrow_schema) for columns in transform(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``applyInArrow`` with a function returning columns in ``schema`` order. Callers must bound group sizes."""
    schema, arrow_schema = _resolve_schemas(schema)
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([_batch(transform(group), arrow_schema)]),
        schema,
    )


def append_derived_columns(
    df: DataFrame, column: str, derive: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Append the columns that ``derive`` computes from a string or array column, treating nulls as empty."""
    derived_schema = StructType.fromDDL(schema)
    derived_names = {name.lower() for name in derived_schema.names}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in derived_names
    ]
    source_index = df.columns.index(column)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches, source_index):
            values = chunk.column(source_index)
            fill_value = [] if pa.types.is_list(values.type) else ""
            yield [
                *(chunk.column(index) for index in passthrough_indices),
                *derive(values.fill_null(fill_value)),
            ]

    # Positional column names avoid collisions and need no quoting.
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    result = map_batches(
        renamed,
        transform,
        StructType(
            [*(renamed.schema[index] for index in passthrough_indices), *derived_schema]
        ),
    )
    return result.toDF(
        *(df.columns[index] for index in passthrough_indices), *derived_schema.names
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in the given column."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, stop in zip(split_points, [*split_points[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes, and its start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one zstd frame, downcasting integers to the smallest type that fits."""
    stream = io.BytesIO()
    for values in arrays:
        if values.dtype.kind == "i":
            values = values.astype(
                np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
            )
        np.save(stream, values, allow_pickle=False)
    return zstandard.compress(stream.getbuffer(), level=1)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``, upcasting signed integers to int64."""
    data = zstandard.decompress(packed)
    stream, arrays = io.BytesIO(data), []
    while stream.tell() < len(data):
        arrays.append(np.load(stream))
    return [
        values.astype(np.int64) if values.dtype.kind == "i" else values
        for values in arrays
    ]


def _resolve_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return schema, to_arrow_schema(schema)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{make_unique_path(spark, package_dir.name)}.zip"
    )
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(archive.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())

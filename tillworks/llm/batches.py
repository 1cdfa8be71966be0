"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import FileSystem
from tillworks.sources.scratch import get_application_dir

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[object]

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, including on executors added later."""
    package = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already distributed with the application.
    if spark.sparkContext.applicationId in _shipped_to or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_dir(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext.applicationId)


def release_freed_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and libc both retain freed memory, and Spark reuses Python workers. Without this, every
    worker would stay at its peak memory usage, even when idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It must yield columns in schema order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``transform`` to batch slices containing about ``slice_bytes`` of ``text`` each."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from map(transform, slice_by_text_bytes(batch, slice_bytes))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform(batch, bounds)`` to batches of whole groups, each sorted by ``order_by``.

    Group ``i`` is rows ``bounds[i]:bounds[i + 1]``. Unlike ``applyInArrow``, this has no per-group
    overhead, so it scales to millions of small groups. The caller must limit group size. ``keys``
    must be non-null numeric columns.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            find_run_starts(*columns_to_numpy(batch, *keys)), batch.num_rows
        )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = find_group_bounds(batch)[:-1]
            if bounds[-1]:
                yield transform(batch.slice(0, bounds[-1]), bounds)
            pending = [batch.slice(bounds[-1])]
        for batch in pending:
            yield transform(batch, find_group_bounds(batch))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def slice_by_text_bytes(batch: pa.RecordBatch, slice_bytes: int) -> Batches:
    """Split ``batch`` by row so that all texts in a slice start within a ``slice_bytes`` range."""
    _, offsets = byte_view(batch["text"])
    starts = find_run_starts(offsets[:-1] // slice_bytes)
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, along with their offsets."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    offsets = offsets.astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item ``lengths`` to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums

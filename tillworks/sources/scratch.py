"""Shared scratch space accessible to all executors.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
Each application uses its own subdirectory, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_local
from tillworks.sources.filesystem import FileSystem

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def get_application_dir(spark: SparkSession) -> str:
    """Get or create the application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_dirs:
        app_dir = f"{checkpoint_dir}/tillworks-{uuid.uuid4().hex}"
        fs = FileSystem(spark, app_dir)
        fs.make_folder(app_dir)
        fs.remove_on_exit(app_dir)
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path without creating it."""
    parent_dir = _scope_dir.get() or get_application_dir(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running jobs."""
    scope_path = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        FileSystem(spark, scope_path).remove(scope_path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer the table's actual size, so later joins
    broadcast it only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""SparkSession setup, parallelism tuning and concurrent job execution."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_COALESCE_ENABLED_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_COALESCED_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_PARALLELISM_FIRST_KEY = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SCAN_PARALLELISM_KEY = "spark.sql.leafNodeDefaultParallelism"

# Each size corresponds to about 400,000 order lines, or roughly 80 MB in a hash table.
_PARQUET_BYTES_PER_TASK = 4 << 20
_TEXT_BYTES_PER_TASK = 32 << 20
# Above this task count, the overhead of tiny shuffle blocks outweighs the cost of spilling.
_MAX_TASKS = 10_000

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


class _FileTable(NamedTuple):
    rows: DataFrame
    size: int
    is_parquet: bool


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Get or create a session for the CLI. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_local_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200."""
    if not is_local(spark):
        return {}
    return {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution (AQE) coalescing."""
    keys = (SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY)
    return max(int(spark.conf.get(key) or 0) for key in keys)


def tune_parallelism(df: DataFrame) -> int:
    """Scale scan and shuffle parallelism to the input size of ``df`` and return the task count.

    By default, a task reads up to 128 MB of files and a fixed share of each shuffle. Order lines
    are twenty times larger in memory than in Parquet, so aggregating them would spill to disk.

    Plans only read these settings at execution time, so they are left set on the session. They are
    never lowered, and AQE still coalesces the partitions of small shuffles.
    """
    spark = df.sparkSession
    estimated_tasks = sum(
        table.size
        / (_PARQUET_BYTES_PER_TASK if table.is_parquet else _TEXT_BYTES_PER_TASK)
        for table in _iter_file_tables(df)
    )
    num_tasks = min(math.ceil(estimated_tasks), _MAX_TASKS)
    with _settings_lock:
        scan_partitions = spark.conf.get(
            _MIN_SCAN_PARTITIONS_KEY, None
        ) or spark.conf.get(_SCAN_PARALLELISM_KEY, None)
        if num_tasks > int(scan_partitions or spark.sparkContext.defaultParallelism):
            spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, num_tasks)
        shuffle_config_key = _get_shuffle_config_key(spark)
        if num_tasks > int(
            spark.conf.get(shuffle_config_key) or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        ):
            spark.conf.set(
                shuffle_config_key, max(num_tasks, get_shuffle_partitions(spark))
            )
    return num_tasks


def _get_shuffle_config_key(spark: SparkSession) -> str:
    """Return the config key that controls the shuffle partition count.

    With AQE coalescing enabled, ``initialPartitionNum`` takes precedence when set, even if it is
    lower than ``spark.sql.shuffle.partitions``. Otherwise it is ignored.
    """
    coalescing_enabled = all(
        spark.conf.get(key).lower() == "true"
        for key in (_AQE_ENABLED_KEY, _COALESCE_ENABLED_KEY)
    )
    return _INITIAL_PARTITIONS_KEY if coalescing_enabled else SHUFFLE_PARTITIONS_KEY


def limit_coalescing(spark: SparkSession, min_partitions: int) -> None:
    """Prevent AQE from coalescing a large shuffle below ``min_partitions`` partitions.

    AQE coalesces by compressed size, which is a poor estimate of the memory an aggregation needs.
    The setting stays on the session and is never lowered. Partitions under 1 MB are still coalesced.
    """
    with _settings_lock:
        parallelism_first = spark.conf.get(_PARALLELISM_FIRST_KEY).lower() == "true"
        default = spark.sparkContext.defaultParallelism if parallelism_first else 1
        if min_partitions > int(
            spark.conf.get(_MIN_COALESCED_PARTITIONS_KEY, None) or default
        ):
            spark.conf.set(_MIN_COALESCED_PARTITIONS_KEY, min_partitions)


def get_max_split_rows(df: DataFrame) -> int:
    """Return the maximum rows per scan task over the large Parquet inputs of ``df``, or 0 if none.

    A row group is read by a single task however finely its file is split. This check reads no data
    columns and skips files small enough for one task.
    """
    partition_count_dfs = (
        table.rows.filter(
            table.rows.metadataColumn("_metadata").file_size > _PARQUET_BYTES_PER_TASK
        )
        .groupBy(F.spark_partition_id())
        .count()
        for table in _iter_file_tables(df)
        if table.is_parquet and table.size > _PARQUET_BYTES_PER_TASK
    )
    return max(
        (
            counts_df.agg(F.max("count")).first()[0] or 0
            for counts_df in partition_count_dfs
        ),
        default=0,
    )


def _iter_file_tables(df: DataFrame) -> Iterator[_FileTable]:
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                table_df = DataFrame(
                    spark._jsparkSession.baseRelationToDataFrame(relation), spark
                )
                yield _FileTable(
                    table_df, relation.sizeInBytes(), relation.toString() == "parquet"
                )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session.

    Contexts may overlap across threads. Each default is unset when the last context using it exits.
    """
    with _settings_lock:
        acquired_keys = [
            key
            for key in defaults
            if (spark, key) in _setting_ref_counts or _is_unset(spark, key)
        ]
        for key in acquired_keys:
            if (spark, key) not in _setting_ref_counts:
                spark.conf.set(key, defaults[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def _is_unset(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, None) is None


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps the low-parallelism final stages of one job with the highly parallel stages of
    another. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

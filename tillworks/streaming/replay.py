"""Replay of stored data through a streaming job, for backfills and testing."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.archive import StagedFile
from tillworks.sources.filesystem import FileSystem
from tillworks.sources.scratch import new_scratch_path
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.sinks import DRAIN, StreamJob

MICRO_BATCHES = 3

_MAX_CONCURRENT_MOVES = 16


class ReplayWorkspace:
    """Scratch directories for one streaming job's staging, input, output and checkpoint data."""

    def __init__(self, spark: SparkSession):
        base_path = new_scratch_path(spark, "replay")
        self.staging = f"{base_path}/staging"
        self.inbox = f"{base_path}/inbox"
        self.output = f"{base_path}/output"
        self.checkpoint = f"{base_path}/checkpoint"
        self._files = FileSystem(spark, base_path)
        self._files.make_folder(self.inbox)

    @property
    def folders(self) -> tuple[str, str, str]:
        """The input, output and checkpoint paths, in the order that file-based jobs expect."""
        return self.inbox, self.output, self.checkpoint

    def deliver(self, files: Sequence[StagedFile]) -> None:
        """Move ``files`` into the input directory, using arrival times as modification times."""

        def move_file(file: StagedFile) -> None:
            self._files.set_modified(file.path, file.arrived_millis)
            self._files.move(file.path, f"{self.inbox}/{file.name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, files))


def split_into_batches(
    files: Sequence[StagedFile], num_batches: int
) -> list[Sequence[StagedFile]]:
    """Split ``files`` into ``num_batches`` consecutive batches of nearly equal size."""
    boundaries = [len(files) * i // num_batches for i in range(num_batches + 1)]
    return [files[start:end] for start, end in zip(boundaries, boundaries[1:])]


def files_per_batch(
    files: Sequence[StagedFile], num_batches: int = MICRO_BATCHES
) -> int:
    """Return a file limit that yields at least ``num_batches`` batches, given enough files."""
    return max(1, len(files) // num_batches)


def stage_in_order(
    df: DataFrame, order_col: Column, staging_path: str, num_slices: int = MICRO_BATCHES
) -> list[StagedFile]:
    """Write ``df`` as Parquet, partitioned by approximate quantiles of the numeric ``order_col``.

    The slices are of similar size, and the rows are not shuffled.
    """
    percentiles = [i / num_slices for i in range(1, num_slices + 1)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, percentiles, 100)).first()[0] or []
    )
    slice_id = sum(
        (F.when(order_col > boundary, 1).otherwise(0) for boundary in boundaries[:-1]),
        F.lit(0),
    )
    df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(staging_path)
    fs = FileSystem(df.sparkSession, staging_path)
    paths = [
        path
        for n in range(num_slices)
        for path in fs.glob(staging_path, f"slice={n}/part-*")
    ]
    return [
        StagedFile(1000 * n, f"{n}.parquet", path) for n, path in enumerate(paths, 1)
    ]


def replay_table(
    df: DataFrame,
    order_col: Column,
    job: StreamJob,
    num_batches: int = MICRO_BATCHES,
    restart: bool = False,
) -> str:
    """Replay ``df`` through ``job`` in slices ordered by ``order_col`` and return the output path.

    With ``restart``, the job stops before the last files arrive and resumes from its checkpoint.
    """
    workspace = ReplayWorkspace(df.sparkSession)
    files = stage_in_order(df, order_col, workspace.staging, num_batches)
    max_files = files_per_batch(files, num_batches)
    stream_df = watch_parquet(df.sparkSession, workspace.inbox, max_files, df.schema)
    for run_files in [files[:-max_files], files[-max_files:]] if restart else [files]:
        workspace.deliver(run_files)
        job(stream_df, workspace.output, workspace.checkpoint, DRAIN).awaitTermination()
    return workspace.output

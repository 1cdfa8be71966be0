"""Versioned Parquet tables with one numbered commit per micro-batch or batch load.

A commit writes only its own rows, to ``tier=0/version=N``, and becomes visible once its
``_SUCCESS`` marker exists. Commits are therefore atomic and idempotent: readers never see a
partial commit, an interrupted commit is overwritten on retry, and a repeated commit is a no-op.

To limit the number of directories a long-running stream creates, every ``fold_every`` directories
in a tier are compacted into one in the next tier. A table supports one writer at a time.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from tillworks.schemas import build_schema
from tillworks.sources.filesystem import FileSystem

RowFilter = Callable[[DataFrame], DataFrame]
Audit = Callable[[DataFrame], None]

COMPACTION_INTERVAL = 16

_SUCCESS_MARKER_PATTERN = re.compile(r"/tier=(\d+)/version=(-?\d+)/_SUCCESS$")


class _VersionDir(NamedTuple):
    tier: int
    version: int


class VersionedTable:
    """Base class for a table stored as commits. Subclasses define how their rows are merged.

    Args:
        keys: the columns that identify a row, for tables that merge rows.
        cluster_by: the column that readers filter on. Compacted data is sorted by it to
            enable data skipping with Parquet statistics.
        fold_every: the number of directories in a tier that triggers compaction; None disables it.
        write_options: additional options for the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        *,
        cluster_by: str | None = None,
        fold_every: int | None = COMPACTION_INTERVAL,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._cluster_by = cluster_by
        self._fold_every = fold_every
        self._write_options = write_options or {}
        self._files = FileSystem(spark, path)
        self._written: list[_VersionDir] = []

    def versions(self) -> list[int]:
        """Return the sorted versions that still have a tier-0 directory. The latest always does."""
        return sorted(
            directory.version for directory in self._complete() if directory.tier == 0
        )

    def superseded(self) -> list[str]:
        """Return the paths of directories that the table no longer needs.

        A writer deletes only directories it wrote, so those from previous runs remain. They
        can be deleted manually once no readers or downstream tables depend on them.
        """
        committed_dirs = self._complete()
        return sorted(
            map(
                self._location, set(committed_dirs) - set(self._current(committed_dirs))
            )
        )

    def commit(self, df: DataFrame, version: int, audit: Audit | None = None) -> bool:
        """Project ``df`` to the table schema and commit it as ``version``.

        Returns False without writing if ``version`` is already the latest commit. ``audit``
        receives the written rows before they are visible to readers. If it raises, the commit
        is aborted.
        """
        previous_dirs = self._current(self._complete())
        if previous_dirs and previous_dirs[-1].version == version:
            return False
        if previous_dirs and previous_dirs[-1].version > version:
            raise ValueError(
                f"{self.path} is at version {previous_dirs[-1].version}, past {version}"
            )
        self._write(df, _VersionDir(0, version), audit)
        self._tidy(previous_dirs)
        return True

    def commit_next(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version."""
        self.commit(df, max(self.versions(), default=-1) + 1)

    def follow(
        self,
        source: "VersionedTable",
        transform: Callable[[DataFrame], DataFrame],
        audit: Audit | None = None,
    ) -> None:
        """Apply ``transform`` to each unprocessed commit of ``source`` and commit the result.

        If the source uses compaction, call this at least once per compaction interval.
        Raises ValueError if compaction has already removed an unprocessed commit.
        """
        latest_version = max(self.versions(), default=-math.inf)
        source_versions = source.versions()
        if any(
            d.version > latest_version and d.version not in source_versions
            for d in source._complete()
        ):
            raise ValueError(
                f"{source.path} no longer has the commits that {self.path} lacks"
            )
        for version in source_versions:
            if version > latest_version:
                self.commit(transform(source.changes(version)), version, audit)

    def read(self, narrow: RowFilter | None = None) -> DataFrame:
        """Read the table as of its latest commit.

        ``narrow`` filters the stored rows, which include a ``version`` column, before they are
        merged. This keeps the cost of a lookup proportional to the number of keys requested.
        """
        stored_df = self._scan(self._current(self._complete()))
        return self._merge(narrow(stored_df) if narrow else stored_df)

    def changes(self, version: int) -> DataFrame:
        """Read the rows of a single commit listed in :meth:`versions`."""
        return self._scan([_VersionDir(0, version)]).drop("version")

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits into the equivalent rows of a single commit."""
        return stored_df.drop("version")

    def _complete(self) -> list[_VersionDir]:
        markers = self._files.glob(self.path, "tier=*/version=*/_SUCCESS")
        return [
            _VersionDir(*map(int, _SUCCESS_MARKER_PATTERN.search(marker).groups()))
            for marker in markers
        ]

    def _current(self, directories: Sequence[_VersionDir]) -> list[_VersionDir]:
        """Return the ``directories`` not superseded by compaction, oldest first."""
        active_dirs: list[_VersionDir] = []
        for directory in sorted(directories, key=lambda d: (-d.tier, d.version)):
            if not active_dirs or directory.version > active_dirs[-1].version:
                active_dirs.append(directory)
        return active_dirs

    def _location(self, directory: _VersionDir) -> str:
        return f"{self.path}/tier={directory.tier}/version={directory.version}"

    def _scan(self, directories: Sequence[_VersionDir]) -> DataFrame:
        schema = build_schema(
            self._stored_schema, tier=IntegerType(), version=LongType()
        )
        reader = self.spark.read.schema(schema)
        if directories:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._location, directories)).drop("tier")

    def _write(
        self, df: DataFrame, directory: _VersionDir, audit: Audit | None = None
    ) -> None:
        (
            df.to(self._stored_schema)
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", audit is None)
            .options(**self._write_options)
            .parquet(self._location(directory))
        )
        if audit:
            audit(self._scan([directory]).drop("version"))
            self._files.write_bytes(f"{self._location(directory)}/_SUCCESS", b"")
        self._written.append(directory)

    def _tidy(self, previous_dirs: list[_VersionDir]) -> None:
        """Compact full tiers among the directories that precede the latest commit."""

        def get_dirs_to_compact(tier: int) -> list[_VersionDir]:
            directories = [
                directory for directory in previous_dirs if directory.tier == tier
            ]
            return (
                directories
                if self._fold_every and len(directories) >= self._fold_every
                else []
            )

        tier = 0
        if get_dirs_to_compact(tier):
            # Readers of previously compacted directories have had a full interval to finish.
            self._remove_written(keep=[*previous_dirs, self._written[-1]])
        while directories := get_dirs_to_compact(tier):
            tier += 1
            compacted_dir = _VersionDir(tier, directories[-1].version)
            self._write(
                self._clustered(self._merge(self._scan(directories))), compacted_dir
            )
            previous_dirs = self._current([*previous_dirs, compacted_dir])

    def _clustered(self, df: DataFrame) -> DataFrame:
        if self._cluster_by is None:
            return df.hint("rebalance")
        return df.hint("rebalance", self._cluster_by).sortWithinPartitions(
            self._cluster_by
        )

    def _remove_written(self, keep: Sequence[_VersionDir]) -> None:
        """Delete superseded directories, but only those written by this instance."""
        for directory in self._written:
            if directory not in keep:
                self._files.remove(self._location(directory))
        self._written = [directory for directory in self._written if directory in keep]


class AppendTable(VersionedTable):
    """An append-only table containing the rows of all commits."""


class SumTable(VersionedTable):
    """A table of running totals per key. Each commit holds increments to all non-key columns."""

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return stored_df.groupBy(*self.keys).agg(*sum_exprs)


class UpsertTable(VersionedTable):
    """A table that keeps the most recently committed row for each key.

    A row with ``deleted`` set to true is a tombstone that removes its key from the table.
    """

    def read(self, narrow: RowFilter | None = None) -> DataFrame:
        return super().read(narrow).filter("deleted IS NOT TRUE").drop("deleted")

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, deleted=BooleanType())

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._stored_schema.names if name not in self.keys
        ]
        return stored_df.groupBy(*self.keys).agg(
            *(F.max_by(c, "version").alias(c) for c in value_cols)
        )


class SnapshotTable(VersionedTable):
    """A table that exposes only its latest commit.

    The last ``kept_for_readers`` commits are retained so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        kept_for_readers: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._kept_for_readers = kept_for_readers

    def _current(self, directories: Sequence[_VersionDir]) -> list[_VersionDir]:
        return sorted(directories)[-1:]

    def _tidy(self, previous_dirs: list[_VersionDir]) -> None:
        self._remove_written(keep=self._written[-self._kept_for_readers :])


def list_superseded_dirs(spark: SparkSession, output: str) -> list[str]:
    """List the directories superseded by compaction in tables at or under ``output``."""
    fs = FileSystem(spark, output)
    tier_paths = [
        path for depth in range(3) for path in fs.glob(output, "*/" * depth + "tier=0")
    ]
    tables = (
        VersionedTable(spark, path.removesuffix("/tier=0"), StructType())
        for path in tier_paths
    )
    return [directory for table in tables for directory in table.superseded()]

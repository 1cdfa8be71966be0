"""Restore files from an archive table of their lines (file_name, line_no, line).

Files are written by the executors. Large files are split into parts so that no single task has to
write a large share of the archive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.text import has_content
from tillworks.functions.times import to_epoch_millis
from tillworks.schemas import RAW_TRANSACTION
from tillworks.sources.filesystem import FileSystem

LINES_PER_PART = 500_000


class StagedFile(NamedTuple):
    """A file staged at ``path``, to be moved into a stream's input directory as ``name``."""

    arrived_millis: int
    name: str
    path: str


def restore_csv_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore transaction exports to a new ``output_dir``, adding a header to continuation parts."""
    parts_df = _with_part(lines_df, lines_per_part)
    headers_df = (
        parts_df.filter(has_content("line"))
        .select("file_name", "part")
        .distinct()
        .withColumn("first_part", F.min("part").over(Window.partitionBy("file_name")))
        .filter("part > first_part")
        .select(
            "file_name", "part", F.lit(",".join(RAW_TRANSACTION.names)).alias("line")
        )
    )
    _write_parts(parts_df.unionByName(headers_df, allowMissingColumns=True), output_dir)


def stage_arrived_files(
    lines_df: DataFrame, staging_dir: str, lines_per_part: int | None = LINES_PER_PART
) -> list[StagedFile]:
    """Write archived files to a new ``staging_dir`` and return them sorted by ``arrived_at``.

    If ``lines_per_part`` is None, files are not split.
    """
    parts_df = _with_part(lines_df, lines_per_part)
    _write_parts(parts_df, staging_dir)
    arrival_millis = dict(
        parts_df.groupBy(_part_name())
        .agg(to_epoch_millis(F.max("arrived_at")))
        .collect()
    )
    paths = FileSystem(lines_df.sparkSession, staging_dir).glob(
        staging_dir, "name=*/part-*"
    )
    names = (path.split("/")[-2].removeprefix("name=") for path in paths)
    return sorted(
        StagedFile(arrival_millis[name], name, path) for name, path in zip(names, paths)
    )


def archived_name(part_name: ColumnOrName) -> Column:
    """Decode the name of a restored part back to its original file name in the archive."""
    encoded_name = F.regexp_replace(part_name, r"^p-?\d+-", "")
    return F.url_decode(F.translate(encoded_name, "~", "%"))


def _with_part(lines_df: DataFrame, lines_per_part: int | None) -> DataFrame:
    part_index = (
        F.expr(f"(line_no - 1) div {lines_per_part}") if lines_per_part else F.lit(0)
    )
    return lines_df.withColumn("part", part_index)


def _part_name() -> Column:
    """Encode any archived file name as a non-hidden part name that is safe on all file systems."""
    encoded_name = F.expr(
        "replace(replace(url_encode(file_name), '+', '%20'), '*', '%2A')"
    )
    return F.concat(
        F.lit("p"), "part", F.lit("-"), F.translate(encoded_name, "%", "~")
    ).alias("name")


def _write_parts(parts_df: DataFrame, output_dir: str) -> None:
    (
        parts_df.repartition("file_name", "part")
        .select(_part_name(), "line_no", "line")
        .sortWithinPartitions("name", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("name")
        .text(output_dir, compression="none")
    )

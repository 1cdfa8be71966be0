"""Round-trip and commit tests for file sources and stored tables."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.shop import EDGE_CASE_NAMES, INFINITY
from tillworks.cli import main
from tillworks.plans.snapshot import landed_snapshot
from tillworks.schemas import CLEAN_TRANSACTION, PURCHASE
from tillworks.sources import archive, scratch
from tillworks.sources.category_table import read_category_table, replace_category_table
from tillworks.sources.csv import read_raw_csv, read_serving_csv, overwrite_serving_csv
from tillworks.sources.tables import load_table
from tillworks.sources.versioned import (
    AppendTable,
    SnapshotTable,
    SumTable,
    UpsertTable,
)
from tillworks.streaming.replay import replay_table
from tillworks.streaming.sinks import append_to_parquet

COUNTS_SCHEMA = "key int, n long"


def create_single_row_df(spark, key: int, n: int, deleted: bool = False):
    return spark.sql(f"SELECT {key} AS key, {n}L AS n, {deleted} AS deleted")


def list_commit_folders(path: Path) -> list[Path]:
    return list(path.glob("tier=*/version=*"))


def test_csv_restored_in_parts_matches_original(spark, awkward_dir, tmp_path):
    lines_df = load_table(spark, awkward_dir, "transaction_csv_lines")
    expected = sql_rows(awkward_dir, "FROM csv_rows")
    for lines_per_part in (1, 4):
        csv_dir = str(tmp_path / str(lines_per_part))
        archive.restore_csv_files(lines_df, csv_dir, lines_per_part)
        assert_same_rows(collect_rows(read_raw_csv(spark, csv_dir)), expected)


def test_read_raw_csv_tolerates_malformed_lines(spark, tmp_path):
    # Synthetic bad input: far too many fields, an unclosed quote and a comment-like line.
    lines = ["header", "T1" + ",x" * 30_000, 'T2,"open', "   ", "#T3"]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    rows = read_raw_csv(spark, str(tmp_path)).collect()
    assert [row.transaction_id for row in rows] == ["T1", "T2", "#T3"]


def test_staged_parts_preserve_lines_and_archived_names(spark, awkward_dir, tmp_path):
    lines_df = load_table(spark, awkward_dir, "purchase_json_lines")
    files = archive.stage_arrived_files(
        lines_df, str(tmp_path / "staged"), lines_per_part=16
    )
    assert files == sorted(files)
    staged_rows = [
        (name, line)
        for _, name, path in files
        for (line,) in collect_rows(spark.read.text(path))
    ]
    restored_df = spark.createDataFrame(staged_rows, "name string, line string")
    assert_same_rows(
        collect_rows(restored_df.select(archive.archived_name("name"), "line")),
        collect_rows(lines_df.select("file_name", "line")),
    )


def test_serving_csv_round_trips_names_and_values(spark, tmp_path):
    rows = [(name, 1 / 3) for name in [*EDGE_CASE_NAMES, '"', "#", "\t"]]
    rows += [("x", INFINITY), ("y", None)]
    df = spark.createDataFrame(rows, "name string, value double")
    overwrite_serving_csv(df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_serving_csv(spark, str(tmp_path), df.schema)), rows
    )


def test_category_table_round_trips_names_and_prunes_partitions(spark, tmp_path):
    def make_row(category):
        return ("T", "C", "P", category, 2.0, 3, date(2024, 1, 1), 6.0)

    path = str(tmp_path)
    replace_category_table(
        spark.createDataFrame(map(make_row, EDGE_CASE_NAMES), CLEAN_TRANSACTION), path
    )
    category_df = read_category_table(spark, path)
    assert category_df.schema == CLEAN_TRANSACTION
    assert_same_rows(
        collect_rows(category_df), [make_row(name or None) for name in EDGE_CASE_NAMES]
    )
    parquet_df = spark.read.parquet(path).select(*CLEAN_TRANSACTION.names)
    assert_same_rows(collect_rows(parquet_df), list(map(make_row, EDGE_CASE_NAMES)))

    # Corrupt a file in another partition to verify that the reads below never open it.
    next(tmp_path.glob("category_folder=desk lamp/*.parquet")).write_text("not Parquet")
    for name in ("007", "Desk Lamp", "50% off: a/b=c", "Crème", EDGE_CASE_NAMES[-1]):
        assert collect_rows(read_category_table(spark, path, name)) == [make_row(name)]


@pytest.mark.parametrize("folder", ["", "missing"])
def test_snapshot_is_empty_for_empty_or_missing_directory(spark, tmp_path, folder):
    snapshot_df = landed_snapshot(spark, str(tmp_path / folder))
    assert snapshot_df.columns == [*PURCHASE.names, "event_time"]
    assert snapshot_df.isEmpty()


def test_snapshot_reads_only_committed_files(spark, awkward_dir):
    purchases_df = load_table(spark, awkward_dir, "landed_purchases")
    landed_dir = Path(
        replay_table(purchases_df, F.hour("landed_at"), append_to_parquet)
    )
    shutil.copy(next(landed_dir.glob("part-*")), landed_dir / "part-unfinished.parquet")
    assert landed_snapshot(spark, str(landed_dir)).count() == purchases_df.count()
    with pytest.raises(SparkRuntimeException, match="Unparsable timestamp"):
        landed_snapshot(spark, str(landed_dir), strict=True).collect()


def test_commit_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert collect_rows(table.read()) == []
    assert table.commit(create_single_row_df(spark, 1, 10), 0)
    assert not table.commit(create_single_row_df(spark, 1, 99), 0)
    assert collect_rows(table.read()) == [(1, 10)]


def test_commit_rejects_stale_version_from_new_job(spark, tmp_path):
    AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).commit(
        create_single_row_df(spark, 1, 10), 7
    )
    with pytest.raises(ValueError, match="at version 7, past 0"):
        AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).commit(
            create_single_row_df(spark, 1, 99), 0
        )


def test_incomplete_commit_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = SumTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.commit(create_single_row_df(spark, 1, 10), 0)
    table.commit(create_single_row_df(spark, 1, 99), 1)
    (tmp_path / "tier=0/version=1/_SUCCESS").unlink()
    assert collect_rows(table.read()) == [(1, 10)]
    table.commit(create_single_row_df(spark, 1, 5), 1)
    assert collect_rows(table.read()) == [(1, 15)]


def test_compaction_preserves_sums_and_bounds_directory_count(spark, tmp_path):
    table = SumTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], fold_every=2, cluster_by="key"
    )
    for version in range(11):
        table.commit(create_single_row_df(spark, version % 2, 2**version), version)
    assert sorted(collect_rows(table.read())) == [
        (0, 0b10101010101),
        (1, 0b01010101010),
    ]
    assert collect_rows(table.changes(10)) == [(0, 0b10000000000)]
    assert len(list_commit_folders(tmp_path)) <= 5


def test_compaction_preserves_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], fold_every=3)
    changes = [(1, 1), (2, 2), (3, 3), (1, 1, True), (2, 2, True), (2, 20), (4, 4)]
    for version, change in enumerate(changes):
        table.commit(create_single_row_df(spark, *change), version)
    assert sorted(collect_rows(table.read())) == [(2, 20), (3, 3), (4, 4)]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA).commit(
        create_single_row_df(spark, 0, 0), 0
    )
    table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA, kept_for_readers=2)
    for version in range(1, 5):
        table.commit(create_single_row_df(spark, version, 0), version)
    assert collect_rows(table.read()) == [(4, 0)]
    assert table.versions() == [0, 3, 4]
    assert table.superseded() == [
        f"{tmp_path}/tier=0/version={version}" for version in (0, 3)
    ]


def test_deleting_superseded_directories_loses_no_data(spark, tmp_path, capsys):
    def open_table():
        return SumTable(
            spark, str(tmp_path / "totals"), COUNTS_SCHEMA, ["key"], fold_every=2
        )

    for version in range(6):
        open_table().commit(create_single_row_df(spark, 1, 1), version)
    main(["superseded", f"--input={tmp_path}"])
    for superseded_dir in capsys.readouterr().out.splitlines():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    assert len(list_commit_folders(tmp_path / "totals")) == 3 and collect_rows(
        open_table().read()
    ) == [(1, 6)]


def test_follow_raises_when_source_commits_were_compacted(spark, tmp_path):
    source = AppendTable(spark, str(tmp_path / "source"), COUNTS_SCHEMA, fold_every=2)
    for version in range(5):
        source.commit(create_single_row_df(spark, version, 1), version)
    with pytest.raises(ValueError, match="no longer has the commits"):
        AppendTable(spark, str(tmp_path / "copy"), COUNTS_SCHEMA).follow(
            source, lambda df: df
        )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3), "inside")
        assert exists(scoped_df)
    assert exists(unscoped_df) and not exists(scoped_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert scratch.get_checkpoint_dir(configured_spark) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
